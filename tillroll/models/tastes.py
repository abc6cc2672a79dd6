"""Latent factors for customers and products, fitted on purchase history with ALS."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.customers import rfm
from tillroll.functions.general import all_not_null
from tillroll.functions.numbers import shard
from tillroll.functions.text import normal_code
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import running_totals
from tillroll.schemas import to_ddl
from tillroll.workspace import run_concurrently, create_small_table, stage_with

ENTITY_KEYS = {"customer": "customer_id", "product": "stock_code"}
ENTITY_TYPES = {"entity": "string", "entity_key": "string", "partners": "bigint"}
# Up to this many blocks are used for parallelism. More are added only to limit block size.
PARALLEL_BLOCKS = 12
MAX_PAIRS_PER_BLOCK = 10_000_000


def block_count(num_pairs: int) -> int:
    """Return the number of ALS blocks to use for both customers and products.

    Every iteration shuffles an entity's factors to each block it interacts with, so the count is kept low. The seeded
    initialization depends on the blocks, so the count is derived only from the data.
    """
    return math.ceil(
        max(
            min(math.sqrt(num_pairs / 30_000), PARALLEL_BLOCKS),
            num_pairs / MAX_PAIRS_PER_BLOCK,
        )
    )


def fit_latent_factors(
    lines: DataFrame,
    rank: int = 8,
    iterations: int = 10,
    seed: int = 0,
    partners_per_part: int = 200_000,
) -> DataFrame:
    """Return ``entity``, ``entity_key``, ``partners`` and latent factors for each customer and product with purchases.

    The dot product of a customer's and a product's factors estimates their affinity. Factors are fitted by alternating
    least squares for implicit feedback (Hu, Koren and Volinsky, 2008). Confidence grows with the logarithm of the
    purchase line count, so that resellers do not dominate the model.

    ALS processes all of an entity's interactions in one task. To limit skew, an entity with more than
    ``partners_per_part`` partners (distinct products or buyers) is split into shards that are fitted separately.
    Factors are nearly linear in the interactions, so the entity's factors are the sum over its shards.
    """
    spark = lines.sparkSession
    ratings, metrics = stage_with(
        rfm.filter_purchases(
            lines.filter(all_not_null("stock_code") & (F.col("quantity") > 0))
        )
        .groupBy("customer_id", normal_code().alias("stock_code"))
        .agg(F.log1p(F.count("*")).alias("rating")),
        pairs=F.count("*"),
    )
    factor_names = [f"factor_{axis}" for axis in range(1, rank + 1)]
    if metrics["pairs"] == 0:
        return create_small_table(
            spark, [], to_ddl({**ENTITY_TYPES, **dict.fromkeys(factor_names, "double")})
        )

    def assign_ids(entity: str) -> Lookup:
        """Assign the 32-bit ids that ALS requires, using a running total of shard counts to avoid collisions."""
        key = ENTITY_KEYS[entity]
        num_shards = F.ceil(F.count("*") / partners_per_part).alias("parts")
        entities = ratings.groupBy(key).agg(F.count("*").alias("partners"), num_shards)
        return Lookup.of(running_totals(entities, [key], last_id=F.col("parts")), key)

    def with_shard_id(
        df: DataFrame, entity: str, id_lookup: Lookup, other_entity: str
    ) -> DataFrame:
        shard_id = F.col("last_id") - shard(ENTITY_KEYS[other_entity], F.col("parts"))
        return id_lookup.join(df).select(*df.columns, shard_id.alias(entity))

    customer_ids, product_ids = run_concurrently(
        spark, lambda: assign_ids("customer"), lambda: assign_ids("product")
    )
    num_blocks = block_count(metrics["pairs"])
    model = ALS(
        userCol="customer",
        itemCol="product",
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        rank=rank,
        maxIter=iterations,
        seed=seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=5,
    ).fit(
        with_shard_id(
            with_shard_id(ratings, "customer", customer_ids, "product"),
            "product",
            product_ids,
            "customer",
        )
    )

    def sum_factors(entity: str, id_lookup: Lookup, factors: DataFrame) -> DataFrame:
        shards = id_lookup.rows.withColumn(
            "id",
            F.explode(F.sequence(F.col("last_id") - F.col("parts") + 1, "last_id")),
        )
        entity_key = F.col(ENTITY_KEYS[entity]).cast("string").alias("entity_key")
        sums = (
            F.sum(F.col("features")[axis]).alias(factor)
            for axis, factor in enumerate(factor_names)
        )
        return (
            shards.join(factors, "id")
            .groupBy(F.lit(entity).alias("entity"), entity_key, "partners")
            .agg(*sums)
        )

    return sum_factors("customer", customer_ids, model.userFactors).union(
        sum_factors("product", product_ids, model.itemFactors)
    )
