"""Helpers for building small test corpora. All texts, insults and languages here are synthetic test data."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sql_checks import build_check_sql
from tillroll.workspace import create_small_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "ka": "ka ki ko ta to na ni ra ru mi sa".split(),
    "zh": "zh vo sk ov ya ch en gr ny sl ü".split(),
    "αλ": "αλ το με ρι κο νι πα σε ου λη ο".split(),
}
INSULTS = ("nitwit", "dunce", "blockhead", "numbskull", "oaf")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !",
    "\x00\u00a0\u2003",
    "naïve 🙂 文字",
    "a" * 70_000,
    "la di da\n" * 20_000,
)


def prose(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate random text in one of the synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(
    rng: random.Random, text: str, num_edits: int, replacements: Sequence[str] = ()
) -> str:
    """Replace ``num_edits`` random words with samples from ``replacements``, or with new words by default."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = (
            rng.choice(replacements) if replacements else f"w{rng.randrange(10**9)}"
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_small_table(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus ``fields`` and one whose name needs quoting, all set to the literal 'mine'."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*column_names, "fields", "a.b c")}
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect the rows, sorted by ``id_col``."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def get_expected_result(result_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``result_name`` in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        return connection.sql(build_check_sql(result_name)).to_arrow_table()
