"""File formats for stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from redeemark.functions.fields import DATE_FORMAT, NULL_LITERAL


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed for a lossless write/read round trip."""

    source: str
    options: Mapping[str, str | bool | int] = field(default_factory=dict)

    @property
    def has_header(self) -> bool:
        """Whether each file starts with a header row."""
        return bool(self.options.get("header"))

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader configured for this format."""
        return spark.read.format(self.source).options(**self.options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured for this format."""
        return df.write.format(self.source).options(**self.options)


_CSV_OPTIONS = {
    "nullValue": NULL_LITERAL,
    "dateFormat": DATE_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

PARQUET = FileFormat("parquet", {"compression": "zstd"})
CSV = FileFormat("csv", {**_CSV_OPTIONS, "header": True})
HEADERLESS_CSV = FileFormat("csv", {**_CSV_OPTIONS, "header": False})

# Free text may contain line breaks. Multiline CSV is not splittable (one task per file), so keep the files small.
MULTILINE_CSV = FileFormat(
    "csv",
    {**CSV.options, "multiLine": True, "lineSep": "\n", "maxRecordsPerFile": 1_000_000},
)
