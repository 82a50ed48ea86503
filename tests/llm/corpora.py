"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redeemark.llm.tables import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\f ",
    "one",
    "Two  WORDS",
    "a b c d",
    "12345 !!! ###",
    "ÉTÉ İstanbul ΟΔΟΣ straße é J̌",
    "中文没有空格也没有标点" * 30,
    "😀 no break space\u0085next\x00nul\x1cfile",
    "<|endoftext|> <|ENDOFTEXT|>x<|startoftext|>. it's U.S., 3.5!.",
    "line\nline\n\n \nline\r\nline",
    "a " * 700,
    "x" * 3000,
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def arrow_table(schema_or_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema_or_name`` is a DDL string or the name of a corpus table."""
    schema = to_arrow_schema(
        StructType.fromDDL(CORPUS_SCHEMAS.get(schema_or_name, schema_or_name))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, schema_or_name: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema_or_name, rows)).repartition(3)


def write_corpus(data_dir, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and a few with collision-prone or dotted names, all set to the sentinel ``mine``."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*names, "carried", "id_key", "place", "a.b")
        ),
    )


def assert_conflicting_columns_preserved(result: DataFrame, *names: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    sentinel_df = result.select(
        *(f"`{name}`" for name in (*names, "carried", "id_key", "place", "a.b"))
    )
    assert {value for row in sentinel_df.collect() for value in row} == {"mine"}
