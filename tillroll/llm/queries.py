"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    extraction,
    language,
    mixing,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from tillroll.llm.columns import word_count
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_duplicates import find_near_duplicate_groups
from tillroll.llm.neighbours import find_nearest_neighbours
from tillroll.llm.tables import (
    held_out,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from tillroll.workspace import stage

QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
NUM_SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, notices, adverts and comments."""
    pages = read_pages(spark, data_dir)
    extracted = extraction.extract_main_text(
        pages, extraction.train_block_labeller(pages)
    )
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_main_blocks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, using a model trained on the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out())
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "markers",
        "evidence",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line of each document. A document without text yields one row with a null section."""
    counts_df = token_counts.count_tokens_by_line(
        read_documents(spark, data_dir), bpe.load_vocabulary()
    )
    lines = counts_df.select(
        "doc_id", "n_tokens", F.posexplode_outer("sections").alias("section", "line")
    )
    return lines.select(
        "doc_id",
        "section",
        "line.char_start",
        "line.char_end",
        F.zeroifnull("line.n_tokens").alias("n_tokens"),
        F.zeroifnull("line.n_crossing").alias("n_crossing"),
        F.col("n_tokens").alias("doc_tokens"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on the labels of documents that are not held out."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is a multiple of 50."""
    embeddings = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        embeddings,
        NUM_NEIGHBOURS,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts whose word bigram sets are at least 80% similar."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, and whether it passes all standard rules."""
    measures = quality.measures()
    docs = (
        read_documents(spark, data_dir).select("doc_id", "text").withColumns(measures)
    )
    counts = {name: F.col(name) for name in measures}
    base_failed = reduce(
        or_, (rule.rejects for rule in quality.build_base_rules(counts))
    )
    evaluated = quality.evaluate_quality(
        docs, quality.build_standard_rules(counts=counts)
    )
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards and return each one's shard, slot, text size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return sharding.assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_documents(spark, data_dir)
    doc_sizes = stage(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            F.xxhash64("text").alias("digest"),
        )
    )
    mixed = mixing.mix_sources(
        doc_sizes, SOURCE_WEIGHTS, size="size", keys=("doc_id", "digest")
    )
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), bpe.load_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
