"""Arrow and NumPy helpers for processing text in chunks, keeping working memory independent of batch size."""

from __future__ import annotations

import pickle
import re
import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 17

# Code that replaces every non-word character.
WORD_SEPARATOR = 0

_WHITE_SPACE = re.compile(rb"[ \t-\r]")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bytes_of(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def with_arrow_columns(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Iterable[tuple]],
    *input_cols: Column,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` using an Arrow UDF, replacing any of the same name.

    ``func`` takes one Arrow array per input column and returns one tuple per row. Other columns never leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)
    temp_col = f"computed_{uuid.uuid4().hex}"

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type, size=len(arrays[0]))

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and evaluate it twice.
    udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    result_df = df.withColumn(temp_col, udf(*input_cols))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions. A plain broadcast would require this package on every executor."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data and its value offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into values of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def pieces(
    text: bytes, chunk_size: int = CHUNK_BYTES, border: re.Pattern = _WHITE_SPACE
) -> Iterator[bytes]:
    """Split the text at the first ``border`` match after every ``chunk_size`` bytes, keeping words intact."""
    start = 0
    while match := border.search(text, start + chunk_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_text_chunks(
    texts: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield source row indices and text segments in input order, in chunks of about ``chunk_size`` bytes."""
    row_indices, segments, total_bytes = [], [], 0
    for row_index, text in enumerate(texts):
        for segment in pieces(text.as_py(), chunk_size):
            row_indices.append(row_index)
            segments.append(segment)
            total_bytes += len(segment) + 1
            if total_bytes >= chunk_size:
                yield np.array(row_indices), segments
                row_indices, segments, total_bytes = [], [], 0
    if row_indices:
        yield np.array(row_indices), segments


class WordCodes(NamedTuple):
    """Concatenated text segments as lowercase code points. Each segment starts and ends with ``WORD_SEPARATOR``."""

    rows: np.ndarray
    starts: np.ndarray
    codes: np.ndarray


def iter_word_codes(texts: pa.Array, categories: str) -> Iterator[WordCodes]:
    """Yield ``WordCodes`` per chunk. Word characters are those in the Unicode ``categories``, e.g. L for letters."""
    for row_indices, segments in iter_text_chunks(texts):
        padded = [f" {segment.decode(errors='replace')} " for segment in segments]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        translation_table = np.zeros(unique_codes[-1] + 1, np.uint32)
        translation_table[unique_codes] = [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in categories
                else WORD_SEPARATOR
            )
            for character in map(chr, unique_codes.tolist())
        ]
        yield WordCodes(
            row_indices,
            sizes_to_offsets([len(segment) for segment in padded])[:-1],
            translation_table[codes],
        )
