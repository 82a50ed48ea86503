"""Tests for allocating limited coupon stock."""

import random
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from redeemark.cli import main
from redeemark.operators import allocation
from redeemark.operators.allocation import CLAIM_COLUMNS, granted_claims
from redeemark.plans.campaigns import mailing
from redeemark.plans.campaigns.mailing import allocate_coupon_stock, allocate_offers
from redeemark.sources import workspace
from redeemark.statements import statement
from tests.comparison import assert_same_rows
from tests.plans import configured, get_final_plan
from tests.tables import read_csv_lines, write_tables

ALLOCATION_SQL = statement(
    "allocated_candidates",
    candidate_rows="offer_pairings",
    receipt_context_features="lone_offer_context",
)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def allocate_sequentially(claims):
    granted, allocated_counts = {}, Counter()
    for priority, claimant, item, stock, _ in sorted(claims):
        if claimant not in granted and allocated_counts[item] < (stock or 0):
            granted[claimant] = priority
            allocated_counts[item] += 1
    return list(granted.items())


def make_claims_df(spark, claims):
    return spark.createDataFrame(
        pa.table(dict(zip(CLAIM_COLUMNS, map(list, zip(*claims)))))
    ).repartition(3)


@pytest.fixture
def rounds(monkeypatch):
    """Record the number of pending claims at the start of each allocation round."""
    pending_counts = []
    original_proposals = allocation._proposals

    def proposals_spy(pending, claims_per_round):
        pending_counts.append(pending.count())
        return original_proposals(pending, claims_per_round)

    monkeypatch.setattr(allocation, "_proposals", proposals_spy)
    return pending_counts


@pytest.fixture
def three_shops(tmp_path):
    """Write test tables whose model adds 1 for a half-price offer, 2 for a nearby merchant and 4 for a weekday."""
    visits = [
        (1, 10, "1"),
        (2, 10, "1"),
        (2, 20, "9"),
        (3, 10, "9"),
        (4, 10, "9"),
        (5, 20, "9"),
        (6, 30, "0"),
    ]
    offers = [
        (10, "0.5"),
        (10, "0.9"),
        (10, "0.9"),
        (20, "0.5"),
        (20, "0.5"),
        (30, "1"),
    ]
    stump = "0:[{}] yes=1,no=2,missing=2\n\t1:leaf={}\n\t2:leaf=0".format
    return write_tables(
        tmp_path / "data",
        offline_log=[
            (user, merchant, None, None, distance, None, "20160601")
            for user, merchant, distance in visits
        ],
        scoring_log=[
            (9, merchant, 1, discount, None, None) for merchant, discount in offers
        ],
        model_trees=enumerate(
            [
                stump("discount_rate<0.55", 1),
                stump("distance<2", 2),
                stump("is_weekend<0.5", 4),
            ]
        ),
    )


def test_allocation_matches_hand_computed_result(spark, three_shops, out_dir):
    result_df = allocate_coupon_stock(spark, three_shops, out_dir)
    granted = [
        (1, 10, "0.5", 7.0, 1),
        (2, 10, "0.9", 6.0, 2),
        (3, 10, "0.9", 4.0, 2),
        (5, 20, "0.5", 5.0, 1),
    ]
    assert_same_rows(result_df, [*granted, (4, None, None, None, None)])
    send_list_df = spark.read.csv(f"{out_dir}/send_list", header=True).select(
        "user_id", "discount_rate", "send_date"
    )
    assert_same_rows(
        send_list_df,
        [(str(user), discount, "20160801") for user, _, discount, *_ in granted],
    )


def test_stock_file_defines_offers_and_send_date_affects_scores(
    spark, three_shops, tmp_path, out_dir
):
    stock_path = tmp_path / "stock.csv"
    stock_path.write_text(
        "merchant_id,discount_rate,stock\n10,0.5,0\n10,20:1,1\n10,20:1,1\n20,0.5,null\n30,0.4,7\n"
    )
    result_df = allocate_coupon_stock(
        spark, three_shops, stock=str(stock_path), day=date(2016, 8, 6)
    )
    unallocated = [(user, None, None, None, None) for user in (3, 4, 5)]
    assert_same_rows(
        result_df,
        [
            (1, 10, "20:1", 2.0, 2),
            (2, 10, "20:1", 2.0, 2),
            (6, 30, "0.4", 3.0, 1),
            *unallocated,
        ],
    )

    main(
        [
            "allocate_coupon_stock",
            three_shops,
            "--stock",
            str(stock_path),
            "--day",
            "2016-08-06",
            "--out",
            out_dir,
        ]
    )
    lines = [
        line
        for line in read_csv_lines(f"{out_dir}/send_list")
        if not line.startswith("merchant_id")
    ]
    assert lines == ["10,20:1,1,20160806", "10,20:1,2,20160806", "30,0.4,6,20160806"]


@pytest.mark.parametrize(("seed", "claims_per_round"), [(1, 3), (2, 512)])
def test_distributed_allocation_matches_sequential_allocation(
    spark, rounds, seed, claims_per_round
):
    rng = random.Random(seed)
    stocks = [120, *(rng.choice([None, -1, 0, 1, 1, 2, 5, 20]) for _ in range(39))]
    pairs = {
        (claimant, item)
        for claimant in range(400)
        for item in [0, *rng.sample(range(40), 2)]
    }
    pairs = sorted(pairs | {(0, item) for item in range(40)})
    rng.shuffle(pairs)
    claims = [
        (7 * index - 50, claimant, item, stocks[item], item // 5)
        for index, (claimant, item) in enumerate(pairs)
    ]
    with configured(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(
            granted_claims(make_claims_df(spark, claims), claims_per_round),
            allocate_sequentially(claims),
        )
    assert len(rounds) > 1 and rounds == sorted(set(rounds), reverse=True)


def test_long_displacement_chain_converges_in_few_rounds(spark, rounds):
    claims = [
        (300 * claimant + item, claimant, item, 1, 0)
        for claimant in range(400)
        for item in range(300)
    ]
    with configured(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(
            granted_claims(make_claims_df(spark, claims)), allocate_sequentially(claims)
        )
    assert len(rounds) <= 8


def test_only_final_allocation_remains_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    offer_columns = {
        "merchant_id": F.lit(1).cast("long"),
        "discount_rate": F.lit("0.5"),
    }
    scored_df = (
        spark.range(5)
        .toDF("user_id")
        .withColumns({**offer_columns, "raw_score": F.lit(0.0)})
    )
    result_df = allocate_offers(
        scored_df, spark.range(1).withColumns({**offer_columns, "stock": F.lit(2)})
    )
    assert_same_rows(result_df.filter("choice_no = 1").select("user_id"), [[0], [1]])
    assert len(list(tmp_path.glob("redeemark/scratch-*"))) == 1


def test_rounds_read_materialized_claims_without_repeating_stock_join(
    spark, monkeypatch
):
    plans = []

    def granted_claims_spy(claims_df):
        plans.append(get_final_plan(claims_df))
        return granted_claims(claims_df)

    monkeypatch.setattr(mailing, "granted_claims", granted_claims_spy)
    scored_df = spark.range(4).selectExpr(
        "id DIV 2 AS user_id",
        "id % 2 AS merchant_id",
        "'0.9' AS discount_rate",
        "id / 2 AS raw_score",
    )
    stock_df = spark.sql(
        "SELECT 0L AS merchant_id, '0.9' AS discount_rate, 1L AS stock"
    )
    assert_same_rows(
        allocate_offers(scored_df, stock_df),
        [(0, None, None, None, None), (1, 0, "0.9", 1.0, 2)],
    )
    assert len(plans) == 1 and "Join" not in plans[0]
