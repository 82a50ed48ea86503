"""Classify raw export lines as accepted, rejected or skipped, in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark import schemas
from redeemark.functions.fields import parse_field, read_text
from redeemark.schemas import DAY, INT, LINE_KEY, LONG, REJECTED_LINES

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
IGNORED = "ignored"

# Rejection reason for an invalid field of each type. If several apply to a line, the first listed takes precedence.
_REJECT_REASONS = {LONG: "bad_id", INT: "bad_number", DAY: "bad_date"}


@dataclass(frozen=True)
class Layout:
    """The layout of one export type: its subfolder in the drop folder, ordered columns and required fields."""

    kind: str
    columns: schemas.Columns
    required: tuple[str, ...]

    def takes(self, file_name: Column) -> Column:
        """Check whether the file name matches a completed export of this type."""
        return file_name.startswith(f"{self.kind}/") & file_name.endswith(".csv")


OFFLINE = Layout("offline", schemas.OFFLINE_LOG, ("user_id", "merchant_id"))
SCORING = Layout(
    "scoring",
    schemas.SCORING_LOG,
    ("user_id", "merchant_id", "coupon_id", "date_received"),
)
ONLINE = Layout("online", schemas.ONLINE_LOG, ("user_id", "merchant_id"))
LAYOUTS = (OFFLINE, SCORING, ONLINE)


def filter_lines_by_layout(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Keep the lines from files that match any of the layouts."""
    return lines.filter(
        reduce(or_, (layout.takes(F.col("file_name")) for layout in layouts))
    )


def classify_lines(lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Assign each line a ``log_kind`` and ``verdict``, and parse its fields into a struct named after the layout.

    Empty lines, a header on line 1 and lines from files that match no layout are skipped. Only rejected lines keep
    their text, along with the ``reason``.
    """
    text = F.regexp_replace("line_text", r"\r\z", "")
    log_kinds = [
        F.when(layout.takes(F.col("file_name")), layout.kind) for layout in layouts
    ]
    tokenized = lines.withColumns(
        {
            "log_kind": F.coalesce(*log_kinds, F.lit(IGNORED)),
            "fields": F.split(text, ","),
            "no_data": F.col("line_text").isin("", "\r")
            | ((F.col("line_no") == 1) & text.rlike("(?i)^user_id")),
        }
    )
    parsed = tokenized.withColumns(
        {layout.kind: _when_kind(layout, _parse_fields(layout)) for layout in layouts}
    )
    validated = parsed.withColumn(
        "reason",
        F.coalesce(
            *(_when_kind(layout, _rejection_reason(layout)) for layout in layouts)
        ),
    )
    is_skipped = F.col("no_data") | (F.col("log_kind") == IGNORED)
    verdict = (
        F.when(is_skipped, SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return validated.select(
        *LINE_KEY,
        "log_kind",
        verdict.alias("verdict"),
        F.when(verdict == REJECTED, F.col("line_text")).alias("line_text"),
        F.size("fields").alias("field_count"),
        "reason",
        *(layout.kind for layout in layouts),
    )


def get_accepted_rows(classified: DataFrame, layout: Layout) -> DataFrame:
    """Return the accepted, typed rows of one layout, with their source file and line number."""
    accepted = classified.filter(
        (F.col("verdict") == ACCEPTED) & (F.col("log_kind") == layout.kind)
    )
    return accepted.select(*LINE_KEY, f"{layout.kind}.*")


def get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    return classified.filter(F.col("verdict") == REJECTED).select(*REJECTED_LINES)


def _when_kind(layout: Layout, value: Column) -> Column:
    return F.when(F.col("log_kind") == layout.kind, value)


def _parse_fields(layout: Layout) -> Column:
    fields = enumerate(layout.columns.items())
    return F.struct(
        *(
            parse_field(F.get("fields", i), field_type).alias(name)
            for i, (name, field_type) in fields
        )
    )


def _rejection_reason(layout: Layout) -> Column:
    """Return the reason a line fails validation against the layout, or null if it is valid."""
    reason_expr = F.when(F.size("fields") != len(layout.columns), "field_count")
    for data_type, reason in _REJECT_REASONS.items():
        for i, (name, field_type) in enumerate(layout.columns.items()):
            if field_type == data_type:
                is_null = F.col(f"{layout.kind}.{name}").isNull()
                has_raw_value = read_text(F.get("fields", i)).isNotNull()
                reason_expr = reason_expr.when(
                    is_null if name in layout.required else is_null & has_raw_value,
                    reason,
                )
    return reason_expr
