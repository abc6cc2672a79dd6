"""Helpers for running NumPy and Arrow kernels over a text column in chunks of 1-2 MB."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, slice_by_size
from tillroll.llm.columns import with_struct_fields

# Kernels need tens of bytes of working memory per byte of text. Texts are never split, so one that exceeds this limit
# gets its own chunk.
CHUNK_BYTES = 1_500_000
BATCH_BYTES = 5_800_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a chunk of each input column and returns one Arrow or NumPy array per output field.
Kernel = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns computed by a row-wise kernel, replacing existing columns with the same names.

    Only ``input_cols`` are sent to Python. The first must be a non-null string or array and determines the chunking.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _apply_kernel_in_chunks(
                kernel, batch if isinstance(batch, tuple) else (batch,), arrow_schema
            ):
                yield chunk.to_struct_array()

    # Mark the UDF nondeterministic so that the optimiser does not duplicate it into filters on its output.
    return with_struct_fields(df, compute.asNondeterministic()(*input_cols))


def map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel that may return any number of rows per chunk. The first input column must be a non-null string."""
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel_in_chunks(kernel, batch.columns, arrow_schema)

    return df.mapInArrow(compute, output_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Each batch has several off-heap copies in Java and Python."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _apply_kernel_in_chunks(
    kernel: Kernel, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    for chunk in slice_by_size(length_fn(columns[0]).to_numpy(), CHUNK_BYTES):
        results = kernel(*(column[chunk] for column in columns))
        yield pa.record_batch(
            [
                _to_arrow_array(values, field.type)
                for values, field in zip(results, schema)
            ],
            schema=schema,
        )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: ``numbers`` index into ``distinct``, and ``offsets`` delimit texts."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase runs of letters, marks and digits."""
        tokens = cls.between_blanks(texts)
        subtokens = cls._of(
            pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
        )
        word_ids = to_list_array(subtokens.numbers, subtokens.offsets).take(
            tokens.numbers
        )
        return cls(
            subtokens.distinct,
            word_ids.values.to_numpy(),
            word_ids.offsets.to_numpy()[tokens.offsets],
        )

    @classmethod
    def _of(cls, tokens: pa.ListArray) -> "Words":
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(non_empty).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.numbers]
