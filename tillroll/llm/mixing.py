"""Mix sources to target weights using hash thresholds, without sorting or shuffling the documents.

Each source's target consists of full passes over it plus a remainder. Every document gets a sampling hash of its keys
(the ``lot`` column), and the remainder is filled by the documents whose hash is below a threshold. A histogram of sizes
over the leading hash bits locates the bucket containing that threshold. Only that bucket is split on the next bits,
until it holds a single hash value. The hashes do not depend on the targets, so the mix for a larger budget is a
superset of the mix for a smaller one.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.general import as_column
from tillroll.llm.columns import unique_column_name, with_struct_fields, word_count
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import running_totals
from tillroll.workspace import create_small_table, stage, stage_with

SAMPLING_HASH_BITS = 60
BITS_PER_LEVEL = 12
MAX_COPIES = 3

# Weights by source name, or a sequence that is cycled over the sources in code-point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    size: Column | str | None = None,
    source: Column | str = "source",
    keys: Sequence[Column | str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    The budget is ``share`` times the total size of all documents, where size defaults to the word count. It is split
    across sources by weight. No source is sampled more than ``max_copies`` times; any shortfall is redistributed to the
    others by weight. The sampled size of each source is within half a document of its target.

    Null is treated as a regular source, and a source without a weight is not sampled. A null size counts as 0. Rows
    with identical ``keys`` get the same hash and so are sampled as one large document. Empty input gives empty output.
    Existing columns with these four names are overwritten.
    """
    if share < 0 or max_copies < 0:
        raise ValueError("the share and the number of copies cannot be negative")
    sampling_fields = F.struct(
        as_column(source).cast("string").alias("source"),
        F.zeroifnull(word_count("text") if size is None else as_column(size))
        .cast("bigint")
        .alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *keys), 64 - SAMPLING_HASH_BITS
        ).alias("lot"),
    )
    doc_hashes = stage(docs.select(sampling_fields.alias("drawn")).select("drawn.*"))
    source_sizes = stage(
        doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    quotas = _with_thresholds(
        doc_hashes,
        _with_targets(stage(_with_weights(source_sizes, weights)), share, max_copies),
    )

    join_key = unique_column_name(docs, "source_name")
    quota_col = unique_column_name(docs, "quota")
    lookup = Lookup.of(
        quotas.select(F.col("source").alias(join_key), F.struct("*").alias(quota_col)),
        join_key,
        null_safe=True,
    )
    quota = F.col(quota_col)
    copies = quota.passes + (sampling_fields["lot"] < quota.threshold).cast("int")
    output_columns = {
        "size": sampling_fields["size"],
        "source_size": quota.source_size,
        "target": quota.target,
        "copies": copies,
    }
    joined = lookup.join(docs.withColumn(join_key, sampling_fields["source"]))
    return with_struct_fields(
        joined,
        F.struct(*(value.alias(field) for field, value in output_columns.items())),
    ).drop(join_key, quota_col)


def repeat_rows(df: DataFrame, copies: Column | str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times to produce the mixed dataset."""
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), as_column(copies)))
    ).drop(copy_col)


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("there must be a weight, and none can be negative")
    if is_mapping:
        weights_df = create_small_table(
            source_sizes.sparkSession,
            zip(weights, values),
            "source string, weight double",
        )
        return (
            Lookup.of(weights_df, "source", null_safe=True)
            .join(source_sizes)
            .fillna({"weight": 0.0})
        )
    ranked = running_totals(
        source_sizes, [F.col("source").asc_nulls_last()], rank=F.lit(1)
    )
    return ranked.select(
        *source_sizes.columns,
        F.lit(values)[(F.col("rank") - 1) % len(values)].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit weight until uncapped sources absorb the shortfall."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > cap
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * size_per_weight, cap).alias("target"),
            )
        size_per_weight = float(
            (Fraction(share) * total_size - (capped_size or 0))
            / Fraction(uncapped_weight)
        )
        prev_num_capped = num_capped


def _with_thresholds(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full ``passes`` and the hash ``threshold`` below which a document gets one extra copy."""
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    remainder = F.col("target") - passes * F.col("source_size")
    initial_state = {
        "passes": passes,
        "threshold": F.lit(0).cast("bigint"),
        "wanted": remainder,
        "settled": remainder <= 0,
    }
    quotas = targets.withColumns(initial_state)
    for shift in range(SAMPLING_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        refined = _refine_thresholds(doc_hashes, quotas.filter("NOT settled"), shift)
        quotas, metrics = stage_with(
            quotas.filter("settled").unionByName(refined),
            open=F.count_if(~F.col("settled")),
        )
        if not metrics["open"]:
            break
    return quotas.drop("wanted", "settled")


def _refine_thresholds(
    doc_hashes: DataFrame, quotas: DataFrame, shift: int
) -> DataFrame:
    """Split the bucket at each threshold and advance to the sub-bucket where the cumulative size reaches ``wanted``.

    A sub-bucket with a single hash value finalizes the threshold. It is included if that ends closer to the target.
    """
    parent_shift = shift + BITS_PER_LEVEL
    parent_buckets = quotas.withColumn(
        "parent", F.shiftright("threshold", parent_shift)
    )
    bucket_docs = Lookup.of(parent_buckets, "source", "parent", null_safe=True).join(
        doc_hashes.withColumn("parent", F.shiftright("lot", parent_shift)), "inner"
    )
    histogram = bucket_docs.groupBy(
        *quotas.columns, F.shiftright("lot", shift).alias("bucket")
    ).agg(F.sum("size").alias("size"), (F.min("lot") == F.max("lot")).alias("single"))
    # The window partitions are small: each source has at most 2 ** BITS_PER_LEVEL rows here.
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("size")
    boundary_buckets = histogram.withColumn(
        "wanted", F.col("wanted") - preceding_size
    ).filter("wanted > 0 AND wanted <= size")
    include_bucket = (F.col("single") & (2 * F.col("wanted") >= F.col("size"))).cast(
        "int"
    )
    updates = {
        "threshold": F.shiftleft(F.col("bucket") + include_bucket, shift),
        "settled": F.col("single"),
    }
    return boundary_buckets.withColumns(updates).select(*quotas.columns)
