"""Event predicates and redemption labels for typed log rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemark.functions.days import LOG_END

# A coupon counts as redeemed if it is used within this many days of receipt.
HORIZON_DAYS = 15

# Latest receipt date whose full redemption window is covered by the shop log.
LAST_MATURE_LABEL_DATE = LOG_END - timedelta(days=HORIZON_DAYS)

REDEEMED, UNREDEEMED, REDEEMED_LATE = 1, 0, -1


def is_purchase() -> Column:
    """Return whether the row has a purchase date."""
    return F.col("date").isNotNull()


def has_coupon() -> Column:
    """Return whether the row has a coupon ID."""
    return F.col("coupon_id").isNotNull()


def is_redemption() -> Column:
    """Return whether the row is a purchase with a coupon."""
    return is_purchase() & has_coupon()


def is_plain_purchase() -> Column:
    """Return whether the row is a purchase without a coupon."""
    return is_purchase() & ~has_coupon()


def is_dated_purchase() -> Column:
    """Return whether the row is a purchase with a receipt date, even if the coupon ID is missing."""
    return is_purchase() & F.col("date_received").isNotNull()


EVENT_FILTERS = {
    "purchases": is_purchase,
    "receipts": has_coupon,
    "redemptions": is_redemption,
    "dated_purchases": is_dated_purchase,
    "plain_purchases": is_plain_purchase,
}


def is_dated_receipt() -> Column:
    """Return whether the row has a coupon ID and a receipt date, and therefore a complete receipt key."""
    return has_coupon() & F.col("date_received").isNotNull()


def is_click() -> Column:
    """Return whether an online log row is a click."""
    return F.col("action") == 0


def is_online_purchase() -> Column:
    """Return whether an online log row is a purchase."""
    return F.col("action") == 1


def activity_day() -> Column:
    """Return the row's activity date: the purchase date, falling back to the receipt date."""
    return F.coalesce("date", "date_received")


def redemption_delay() -> Column:
    """Return the number of days from receipt to purchase, or null if either date is missing."""
    return F.datediff("date", "date_received")


def reporting_lag() -> Column:
    """Return the number of calendar days from a purchase until its point-of-sale message was sent."""
    return F.datediff(F.col("sent_at").cast("date"), "date")


def redeemed_in_time(horizon_days: int = HORIZON_DAYS) -> Column:
    """Return whether the redemption delay is at most ``horizon_days``, including negative delays. Never null."""
    return F.coalesce(redemption_delay() <= horizon_days, F.lit(False))


def redemption_label(horizon_days: int = HORIZON_DAYS) -> Column:
    """Return 1 if the coupon was redeemed within ``horizon_days``, -1 if redeemed later and 0 if never redeemed."""
    return (
        F.when(~is_purchase(), UNREDEEMED)
        .when(redemption_delay() <= horizon_days, REDEEMED)
        .otherwise(REDEEMED_LATE)
    )


def binary_label(label: Column) -> Column:
    """Return the binary training target, treating late redemptions as negatives."""
    return (label == REDEEMED).cast("int")
