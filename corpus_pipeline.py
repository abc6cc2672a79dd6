"""Turn raw documents into training tokens: filter by toxicity and language, deduplicate, mix sources, and tokenise.

Every stage takes a SparkSession, the previous stage's output, and the data directory. All stages but the last preserve
the input schema, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, language, mixing, toxicity
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.tables import held_out, read_documents, read_labels
from tillroll.workspace import stage

MIN_LANGUAGE_SCORE = 0.65
# Prose costs 2-4 bits per byte under its own language's model. Text above this limit matches no trained language.
MAX_BITS_PER_BYTE = 7.0
# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def _pack_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the input columns and pack each row into a ``document`` struct so outputs cannot overwrite its columns."""
    return docs.select(*input_cols, F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by nearest-neighbour vote. Rows are kept if there is no text or no labels."""
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, sf_dir).filter(~held_out())
    )
    return (
        toxicity.score_toxicity(_pack_document(docs, "text"), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in the corpus.

    Texts that are null or contain no letters are dropped. If the corpus has no language labels, all others are kept.
    """
    model = language.train_language_model(docs.filter(~held_out()))
    is_identified = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    is_accepted = is_identified if model.trees else F.col("text").rlike(r"\p{L}")
    return (
        language.identify_languages(_pack_document(docs, "text"), model)
        .filter(is_accepted)
        .select("document.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity of five-word shingles) and one row per repeated id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so each source gets its weighted share of the total word count."""
    mixed_df = mixing.mix_sources(
        _pack_document(docs, "doc_id", "text", "source"), SOURCE_WEIGHTS
    )
    return mixing.repeat_rows(mixed_df).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and flag whether they decode back to its text. Null text is treated as empty."""
    return bpe.round_trip(docs, bpe.load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
