"""Join the feature tables to the candidates and build the training and scoring sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.functions.days import LOG_END, weekday_flags, weekend_flag
from redeemark.functions.outcomes import HORIZON_DAYS, binary_label, redemption_label
from redeemark.operators.context import receipt_context
from redeemark.operators.coupons import add_calendar_fields, decode_discounts
from redeemark.operators.folds import (
    FOLDS,
    Fold,
    candidate_rows,
    fold_key,
    get_history_rows,
)
from redeemark.operators.joins import lookup, stack
from redeemark.operators.profiles import (
    Profiles,
    extract_activity,
    build_merchant_profile,
    build_pair_profile,
    build_user_profile,
)
from redeemark.operators.tallies import COPIES, count_copies, drop_copy_counts
from redeemark.operators.users import UserGroup, split_users_by_skew
from redeemark.schemas import RECEIPT_KEY, SCORING_SET, TRAINING_SET

# The only history features whose nulls are filled with 0.
ZERO_FILL_COLUMNS = (
    "user_merchant_buy_total",
    "user_merchant_received",
    "user_merchant_any",
)

# A final transformation that processes each user's rows independently, such as :func:`model_rows`.
Transform = Callable[[DataFrame], DataFrame]


def attach_profiles(
    receipts: DataFrame, profiles: Profiles, join_merchants: Callable = lookup
) -> DataFrame:
    """Join the user-merchant, user and merchant profiles to each receipt. Keys without history yield nulls."""
    with_users = _join_user_and_pair_profiles(
        receipts, profiles.users, profiles.pairs, lookup
    )
    return _join_merchant_profiles(with_users, profiles.merchants, join_merchants)


def add_weekday_flags(receipts: DataFrame) -> DataFrame:
    """One-hot encode ``day_of_week`` and add a weekend flag."""
    weekday = F.col("day_of_week")
    return receipts.withColumns(
        {"is_weekend": weekend_flag(weekday), **weekday_flags(weekday)}
    )


def assemble_features(
    receipts: DataFrame,
    context: DataFrame,
    profiles: Profiles,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Deduplicate the decoded receipts and add all features and the label, keeping the ID and date columns.

    Merchants are joined first, while the rows are narrow. The other joins are all keyed by user and share one shuffle.
    """

    def assemble_group(user_group: UserGroup) -> DataFrame:
        if user_group.is_gathered:
            deduplicated = user_group.rows_of(
                _join_merchant_profiles(receipts, profiles.merchants)
            ).distinct()
        else:
            deduplicated = _join_merchant_profiles(
                user_group.rows_of(receipts).distinct(), profiles.merchants
            )
        tables = map(user_group.rows_of, (context, profiles.users, profiles.pairs))
        return _add_user_level_features(deduplicated, *tables, user_group.join, horizon)

    return stack(map(assemble_group, split_users_by_skew(receipts, profiles.pairs)))


def build_receipt_features(
    log: DataFrame,
    scoring: DataFrame | None,
    folds: Sequence[Fold] = FOLDS,
    horizon: int = HORIZON_DAYS,
    anchor: date = LOG_END,
    per_user: Transform | None = None,
) -> DataFrame:
    """Build the candidate features for all ``folds`` from the logs in one query plan, without intermediate files.

    For each group from :func:`split_users_by_skew`, the shop log is scanned once for history and once for candidates.
    Candidates are deduplicated before the joins, and their counts are kept for the context features. ``per_user`` is
    applied while the data is still partitioned by user, which avoids a shuffle of full rows.
    """
    receipts = count_copies(decode_discounts(candidate_rows(log, scoring, folds)))
    groups = (
        split_users_by_skew(log)
        if all(fold.is_labelled for fold in folds)
        else split_users_by_skew(log, scoring)
    )
    histories = [
        group.tallies_of(extract_activity(get_history_rows(log, folds)))
        for group in groups
    ]
    deduplicated = _join_merchant_profiles(
        drop_copy_counts(receipts), build_merchant_profile(stack(histories))
    )

    def build_group_features(group: UserGroup, history: DataFrame) -> DataFrame:
        context = receipt_context(
            group.rows_of(receipts.select(*RECEIPT_KEY, "fold", COPIES)), group.join
        )
        tables = (
            context,
            build_user_profile(history, group.is_gathered),
            build_pair_profile(history),
        )
        df = _add_user_level_features(
            add_calendar_fields(group.rows_of(deduplicated), anchor),
            *tables,
            group.join,
            horizon,
        )
        return per_user(df) if per_user else df

    return stack(map(build_group_features, groups, histories))


def training_rows(featured: DataFrame) -> DataFrame:
    """Select the fold and the 56 training set columns. Rows that become duplicates without their IDs are kept."""
    return featured.selectExpr("fold", *TRAINING_SET)


def model_rows(training: DataFrame) -> DataFrame:
    """Return the training rows with binary labels, deduplicated within each fold."""
    return (
        training_rows(training)
        .withColumn("label", binary_label(F.col("label")))
        .distinct()
    )


def rows_to_score(featured: DataFrame) -> DataFrame:
    """Select the scoring set columns and deduplicate the rows."""
    return featured.selectExpr(*SCORING_SET).distinct()


def _join_merchant_profiles(
    receipts: DataFrame, merchants: DataFrame, join: Callable = lookup
) -> DataFrame:
    return join(receipts, merchants, ["merchant_id", *fold_key(receipts)])


def _join_user_and_pair_profiles(
    receipts: DataFrame, users: DataFrame, pairs: DataFrame, join: Callable
) -> DataFrame:
    fold_cols = fold_key(receipts)
    with_pairs = join(receipts, pairs, ["user_id", "merchant_id", *fold_cols])
    return join(with_pairs, users, ["user_id", *fold_cols]).fillna(0, ZERO_FILL_COLUMNS)


def _add_user_level_features(
    receipts: DataFrame,
    context: DataFrame,
    users: DataFrame,
    pairs: DataFrame,
    join: Callable,
    horizon: int,
) -> DataFrame:
    """Add the label and the features that depend only on the same user's rows."""
    with_context = join(receipts, context, [*RECEIPT_KEY, *fold_key(receipts)])
    with_history = _join_user_and_pair_profiles(with_context, users, pairs, join)
    return add_weekday_flags(with_history).withColumn(
        "label", redemption_label(horizon)
    )
