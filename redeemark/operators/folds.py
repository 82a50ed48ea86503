"""Sliding-window folds: a history window for building profiles, followed by the receipts to label or score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.functions.days import DateRange
from redeemark.functions.outcomes import activity_day
from redeemark.operators.joins import stack
from redeemark.sources.logs import build_date_pushdown_filter, parse_log


@dataclass(frozen=True)
class Fold:
    """A history window and the candidate window after it. Without the latter, candidates come from the scoring log."""

    number: int
    history: DateRange
    candidates: DateRange | None = None

    @property
    def is_labelled(self) -> bool:
        """Whether the candidates come from the shop log, which records their outcome."""
        return self.candidates is not None


# The default folds: number, history window, candidate window.
FIRST_FOLD = Fold(
    1,
    DateRange(date(2016, 1, 1), date(2016, 4, 13)),
    DateRange(date(2016, 4, 14), date(2016, 5, 14)),
)
SECOND_FOLD = Fold(
    2,
    DateRange(date(2016, 2, 1), date(2016, 5, 14)),
    DateRange(date(2016, 5, 15), date(2016, 6, 15)),
)
SCORING_FOLD = Fold(3, DateRange(date(2016, 3, 15), date(2016, 6, 30)))

LABELLED_FOLDS = (FIRST_FOLD, SECOND_FOLD)
FOLDS = (*LABELLED_FOLDS, SCORING_FOLD)


def get_fold_numbers(folds: Sequence[Fold]) -> list[int]:
    """Return the fold numbers in input order."""
    return [fold.number for fold in folds]


def fold_key(df: DataFrame) -> list[str]:
    """Return ``["fold"]`` if the DataFrame has a fold column, or an empty list for single-period data."""
    return ["fold"] if "fold" in df.columns else []


def assign_folds(
    df: DataFrame, date_col: Column, windows: Mapping[int, DateRange]
) -> DataFrame:
    """Emit each row once per window that contains its ``date_col``, with the window's number as ``fold``."""
    fold_numbers = F.array(
        *(
            F.when(date_range.holds(date_col), number)
            for number, date_range in windows.items()
        )
    )
    return df.select(F.explode(fold_numbers).alias("fold"), "*").filter(
        F.col("fold").isNotNull()
    )


def get_history_rows(log: DataFrame, folds: Sequence[Fold] = FOLDS) -> DataFrame:
    """Return the parsed rows in each fold's history window, by purchase date or, if that is null, receipt date.

    A coupon received within the window but redeemed after it is therefore excluded. Pass the raw log so that the
    date filter is pushed down to the scan.
    """
    span = DateRange.spanning(fold.history for fold in folds)
    filtered = log.filter(
        build_date_pushdown_filter(log, "date", span)
        | build_date_pushdown_filter(log, "date_received", span)
    )
    return assign_folds(
        parse_log(filtered),
        activity_day(),
        {fold.number: fold.history for fold in folds},
    )


def get_receipts_in_windows(
    log: DataFrame, windows: Mapping[int, DateRange]
) -> DataFrame:
    """Return the parsed rows received in each window, with the window's number as ``fold``."""
    filtered = log.filter(
        build_date_pushdown_filter(
            log, "date_received", DateRange.spanning(windows.values())
        )
    )
    return assign_folds(parse_log(filtered), F.col("date_received"), windows)


def candidate_rows(
    log: DataFrame, scoring: DataFrame | None, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Return the parsed candidates for each fold. The scoring log is required only for unlabelled folds."""
    windows = {fold.number: fold.candidates for fold in folds if fold.is_labelled}
    candidate_dfs = [get_receipts_in_windows(log, windows)] if windows else []
    for fold in folds:
        if not fold.is_labelled:
            if scoring is None:
                raise ValueError(
                    f"Fold {fold.number} takes its candidates from the scoring log, but none was given."
                )
            candidate_dfs.append(
                get_scoring_receipts(scoring).select(
                    F.lit(fold.number).alias("fold"), "*"
                )
            )
    return stack(candidate_dfs)


def get_scoring_receipts(scoring: DataFrame) -> DataFrame:
    """Parse the scoring log, drop rows without a receipt date, and align the schema with the shop log."""
    receipts = parse_log(scoring).filter(F.col("date_received").isNotNull())
    return receipts.withColumn("date", F.lit(None).cast("date"))
