"""SparkSession builder with recommended tuning settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so that a long-running session does not fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs start with the same steps; a larger codegen cache lets their generated code be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM's case mapping also supports full Unicode and, unlike ICU, builds no lookup tables on first use.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Invoice lines compress to a few bytes each, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillroll", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session; master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
