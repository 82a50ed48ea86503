"""Helpers for writing test input tables and inspecting job output files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from redeemark.schemas import to_struct_type
from redeemark.sources.logs import RAW_COLUMNS


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the raw schema of the input table ``table_name``."""
    columns = RAW_COLUMNS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(to_struct_type(columns))), path
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def read_table(data_dir: str, table_name: str) -> list[tuple]:
    """Read the raw rows of an input table as tuples."""
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(RAW_COLUMNS[table_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_csv_lines(folder: str | Path) -> list[str]:
    """Read the lines of all CSV part files under ``folder``, in file path order."""
    return [
        line
        for path in sorted(Path(folder).rglob("part-*.csv"))
        for line in path.read_text().splitlines()
    ]
