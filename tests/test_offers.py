"""Tests for selecting the best offer for each user."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from redeemark.operators.joins import fan_out
from redeemark.plans.campaigns.offers import select_best_offers, next_best_offer
from redeemark.statements import statement
from tests.comparison import assert_same_rows
from tests.plans import capture_stages
from tests.tables import write_tables

BEST_OFFERS_SQL = statement(
    "best_scored_candidates",
    candidate_rows="offer_pairings",
    receipt_context_features="lone_offer_context",
)


def test_best_offers_match_hand_computed_result(spark, tmp_path):
    visits = [
        (1, 10, "7"),
        (1, 10, "1"),
        (1, 20, "0"),
        (2, 10, "-1"),
        (3, 30, "4"),
        (4, 40, "0"),
    ]
    offers = [
        (10, "0.9"),
        (10, "20:10"),
        (10, "0.5"),
        (10, "0.5"),
        (20, "0.3"),
        (40, "1"),
        (40, "5:5"),
        (40, "0:5"),
    ]
    offers += [(30, f"1000:{saving}") for saving in range(1, 451)]
    stump = "0:[{}] yes=1,no=2,missing=2\n\t1:leaf={}\n\t2:leaf=0".format
    data_dir = write_tables(
        tmp_path,
        offline_log=[
            (user, merchant, None, None, distance, None, "20160601")
            for user, merchant, distance in visits
        ],
        scoring_log=[
            (9, merchant, 1, discount, None, None) for merchant, discount in offers
        ],
        model_trees=enumerate(
            [
                stump("discount_rate<0.5505", 1),
                stump("distance<2", 2),
                stump("is_weekend<0.5", 4),
            ]
        ),
    )
    expected_monday = [
        (1, 10, "0.5", 7.0, 4),
        (2, 10, "0.5", 5.0, 3),
        (3, 30, "1000:450", 5.0, 450),
    ]
    assert_same_rows(next_best_offer(spark, data_dir), expected_monday)
    saturday_df = next_best_offer(spark, data_dir, day=date(2016, 8, 6))
    assert_same_rows(
        saturday_df.select("user_id", "raw_score"), [(1, 3.0), (2, 1.0), (3, 1.0)]
    )


def test_best_offer_selection_does_not_sort_large_input(spark):
    columns = (
        "id DIV 100000 AS user_id",
        "nullif(id % 3, 0) AS merchant_id",
        "'0.9' AS discount_rate",
    )
    scored_df = spark.range(0, 1_000_000, numPartitions=1).selectExpr(
        *columns, "id % 7 / 2 AS raw_score"
    )
    actual = []
    stages = capture_stages(
        spark, lambda: actual.extend(select_best_offers(scored_df).collect())
    )
    assert sorted(actual) == [(user, None, "0.9", 3.0, 100_000) for user in range(10)]
    assert max(stage.peakExecutionMemory() for stage in stages) < 16e6


def test_fan_out_spreads_skewed_merchant_across_tasks(spark):
    visits = spark.range(60_000).selectExpr(
        "id AS user_id", "if(id < 10, nullif(id, 0), 77) AS merchant_id"
    )
    offers = spark.sql(
        "SELECT * FROM VALUES (77L, 'a'), (77L, 'b'), (NULL, 'c'), (5L, 'd') AS t(merchant_id, offer)"
    )
    sizes = visits.groupBy("merchant_id").agg(F.count("*").alias("rows"))
    joined_df = fan_out(
        visits, offers, ["merchant_id"], sizes, "user_id", 8
    ).withColumn("task", F.spark_partition_id())
    joined_pdf = joined_df.fillna(-1).toArrow().to_pandas()
    assert not joined_pdf.duplicated(["user_id", "offer"]).any()
    counts = joined_pdf.groupby(["merchant_id", "offer"]).size().to_dict()
    assert counts == {(77, "a"): 59_990, (77, "b"): 59_990, (-1, "c"): 1, (5, "d"): 1}
    assert joined_pdf["task"].value_counts().max() < len(joined_pdf) / 2
