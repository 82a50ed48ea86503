"""Schemas (column names, types and order) for all input and stage tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Columns = Mapping[str, DataType]

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DAY = DateType()
MOMENT = TimestampNTZType()
FLAG = BooleanType()


def to_struct_type(columns: Columns) -> StructType:
    """Convert ``columns`` to a Spark schema with all fields nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def from_struct_type(schema: StructType) -> dict[str, DataType]:
    """Convert a Spark schema to a name-to-type mapping. Inverse of :func:`to_struct_type`."""
    return {field.name: field.dataType for field in schema}


# Log schemas after type casting.
SCORING_LOG = {
    "user_id": LONG,
    "merchant_id": LONG,
    "coupon_id": LONG,
    "discount_rate": TEXT,
    "distance": INT,
    "date_received": DAY,
}
OFFLINE_LOG = {**SCORING_LOG, "date": DAY}
ONLINE_LOG = {
    "user_id": LONG,
    "merchant_id": LONG,
    "action": INT,
    "coupon_id": TEXT,
    "discount_rate": TEXT,
    "date_received": DAY,
    "date": DAY,
}
OFFLINE_FEED = {"message_id": LONG, "sent_at": MOMENT, **OFFLINE_LOG}

LINE_KEY = {"file_name": TEXT, "line_no": LONG}
LOG_LINES = {**LINE_KEY, "line_text": TEXT}
REJECTED_LINES = {**LOG_LINES, "field_count": INT, "reason": TEXT}
MODEL_TREES = {"tree_id": LONG, "dump_text": TEXT}

# Natural key of a receipt. The logs may contain multiple rows per key.
RECEIPT_KEY = {"user_id": LONG, "coupon_id": LONG, "date_received": DAY}

# Feature columns of each feature table, excluding key columns.
DISCOUNT_FEATURES = {"discount_man": INT, "discount_jian": INT, "is_man_jian": INT}
MERCHANT_FEATURES = {
    "total_sales": LONG,
    "sales_use_coupon": LONG,
    "total_coupon": LONG,
    "merchant_min_distance": INT,
    "merchant_max_distance": INT,
    "merchant_mean_distance": DOUBLE,
    "merchant_median_distance": DOUBLE,
    "merchant_coupon_transfer_rate": DOUBLE,
    "coupon_rate": DOUBLE,
}
USER_FEATURES = {
    "count_merchant": LONG,
    "user_min_distance": INT,
    "user_max_distance": INT,
    "user_mean_distance": DOUBLE,
    "user_median_distance": DOUBLE,
    "buy_use_coupon": LONG,
    "buy_total": LONG,
    "coupon_received": LONG,
    "avg_user_date_datereceived_gap": DOUBLE,
    "min_user_date_datereceived_gap": INT,
    "max_user_date_datereceived_gap": INT,
    "buy_use_coupon_rate": DOUBLE,
    "user_coupon_transfer_rate": DOUBLE,
}
PAIR_FEATURES = {
    "user_merchant_buy_total": LONG,
    "user_merchant_received": LONG,
    "user_merchant_buy_use_coupon": LONG,
    "user_merchant_any": LONG,
    "user_merchant_buy_common": LONG,
    "user_merchant_coupon_transfer_rate": DOUBLE,
    "user_merchant_coupon_buy_rate": DOUBLE,
    "user_merchant_rate": DOUBLE,
    "user_merchant_common_buy_rate": DOUBLE,
}
GAP_FEATURES = {"day_gap_before": INT, "day_gap_after": INT}
CONTEXT_FEATURES = {
    "this_month_user_receive_same_coupon_count": LONG,
    "this_month_user_receive_all_coupon_count": LONG,
    "this_month_user_receive_same_coupon_lastone": INT,
    "this_month_user_receive_same_coupon_firstone": INT,
    "this_day_user_receive_all_coupon_count": LONG,
    "this_day_user_receive_same_coupon_count": LONG,
    **GAP_FEATURES,
}
WEEKDAY_FEATURES = {"is_weekend": INT, **{f"weekday{day}": INT for day in range(1, 8)}}

# Per-fold stage table schemas.
MERCHANT_TABLE = {"merchant_id": LONG, **MERCHANT_FEATURES}
USER_TABLE = {"user_id": LONG, **USER_FEATURES}
PAIR_TABLE = {"user_id": LONG, "merchant_id": LONG, **PAIR_FEATURES}
CONTEXT_TABLE = {**RECEIPT_KEY, **CONTEXT_FEATURES}
COUPON_TABLE = {
    **OFFLINE_LOG,
    "discount_rate": DOUBLE,
    "day_of_week": INT,
    "day_of_month": INT,
    "days_distance": INT,
    **DISCOUNT_FEATURES,
    "coupon_count": LONG,
}

_SHARED_SET_COLUMNS = {
    "day_of_month": INT,
    "days_distance": INT,
    **DISCOUNT_FEATURES,
    **MERCHANT_FEATURES,
    **USER_FEATURES,
    **PAIR_FEATURES,
    **CONTEXT_FEATURES,
    **WEEKDAY_FEATURES,
}
TRAINING_SET = {
    "user_id": LONG,
    "discount_rate": DOUBLE,
    "distance": INT,
    **_SHARED_SET_COLUMNS,
    "label": INT,
}
SCORING_SET = {
    "user_id": LONG,
    "coupon_id": LONG,
    "discount_rate": DOUBLE,
    "distance": INT,
    "date_received": DAY,
    **_SHARED_SET_COLUMNS,
}
PREDICTIONS = {**RECEIPT_KEY, "label": DOUBLE}

# The 52 model inputs. The two receipt gap features are excluded because they cause label leakage and overfitting.
MODEL_INPUTS = tuple(
    name for name in TRAINING_SET if name not in ("user_id", "label", *GAP_FEATURES)
)
