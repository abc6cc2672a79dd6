"""File and directory helpers for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Spark readers skip directories whose names start with an underscore.
SUPERSEDED_NAME = "_superseded"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write new contents to; they are available at ``folder`` once the block exits.

    A previous version stays readable until the new one is complete, and survives a failed write. Once replaced, it is
    archived in a sibling ``_superseded`` directory, because jobs never delete existing data at an output location.
    """
    if not exists(spark, folder):
        yield folder
        return
    parent, separator, name = folder.rstrip("/").rpartition("/")
    version_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    archive_path = f"{parent}{separator}{SUPERSEDED_NAME}/{version_id}/{name}"
    staging_path = f"{archive_path}.draft"
    yield staging_path
    rename(spark, folder, archive_path)
    rename(spark, staging_path, folder)
    logger.info("replaced %s; its earlier version is at %s", folder, archive_path)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark readers would interpret as a glob pattern."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
