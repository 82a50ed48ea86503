"""Tests for the shuffle volume of the merchant profile aggregation."""

from redeemark.operators.profiles import build_merchant_profile
from tests.plans import capture_stages


def test_each_task_shuffles_one_row_per_merchant_and_distance(spark):
    facts_df = spark.range(0, 800, numPartitions=2).selectExpr(
        "id DIV 8 AS merchant_id",
        "id % 2 = 1 AS bought",
        "id % 4 >= 2 AS with_coupon",
        "CAST(IF(id % 4 = 3, id % 8, NULL) AS INT) AS redeemed_distance",
        "1L AS copies",
    )
    profiles = []
    stages = capture_stages(
        spark, lambda: profiles.extend(build_merchant_profile(facts_df).collect())
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) == 300
    assert sorted(profiles) == [
        (merchant, 4, 2, 4, 3, 7, 5.0, 5.0, 0.5, 0.5) for merchant in range(100)
    ]
