"""Tests comparing the generic operators with brute-force results on small synthetic datasets."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemark.operators import neighbours
from redeemark.operators.auc import (
    estimate_auc_with_bounds,
    exact_auc,
    add_class_indicators,
)
from redeemark.operators.components import connected_components
from redeemark.operators.correlation import pairwise_correlations
from redeemark.operators.factors import solve_factors
from redeemark.operators.ordering import exact_quantiles, min_max_scale
from redeemark.operators.tallies import (
    MAX_COPIES_PER_CHUNK,
    count_copies,
    expand_copies,
)
from redeemark.schemas import DOUBLE, INT, LONG
from redeemark.sources.literals import create_literal_df
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.plans import configured


@pytest.fixture
def many_slices(spark):
    """Force multiple shuffle partitions; small tables would otherwise coalesce into one partition and one slice."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 11,
    }
    with configured(spark, settings):
        yield


def generate_scored_groups():
    """Generate four score groups: continuous, one-third tied, tightly clustered with an outlier, and single-class."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    noise = rng.normal(size=3000)
    scores = labels + noise
    return {
        1: (scores, labels),
        2: (np.where(rng.random(3000) < 0.33, 0.25, scores.round(1)), labels),
        3: (np.append(1 + 1e-12 * scores[1:], 1e9), np.roll(labels, -1)),
        4: (scores[:5], np.ones(5, int)),
    }


def make_classes_df(spark, groups):
    rows = [
        (group, *row)
        for group, arrays in groups.items()
        for row in zip(*(array.tolist() for array in arrays))
    ]
    return add_class_indicators(
        create_literal_df(spark, {"group": INT, "score": DOUBLE, "label": INT}, rows),
        F.col("label") == 1,
    )


def test_exact_auc_across_multiple_slices(spark, many_slices):
    groups = generate_scored_groups()
    expected = [
        (group, labels.sum(), (1 - labels).sum(), brute_force.auc(scores, labels))
        for group, (scores, labels) in groups.items()
    ]
    assert_same_rows(exact_auc(make_classes_df(spark, groups), ["group"]), expected)


def test_auc_bounds_are_tight_for_any_distribution(spark):
    groups = generate_scored_groups()
    estimates = estimate_auc_with_bounds(
        make_classes_df(spark, groups), "group"
    ).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        exact = brute_force.auc(*groups[row.group])
        if exact is None:
            assert (row.auc_low, row.approx_auc, row.auc_high) == (None, None, None)
        else:
            assert (
                row.auc_low <= min(exact, row.approx_auc)
                and max(exact, row.approx_auc) <= row.auc_high
            )
            assert row.auc_high - row.auc_low <= 0.002


def test_exact_quantiles_across_multiple_slices(spark, many_slices):
    groups = {
        1: [7.0],
        2: [0.0, 3.0],
        3: [5.0] * 100 + np.random.default_rng(0).normal(5, 2, 203).round(1).tolist(),
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probs = {"least": 0.0, "lower": 0.25, "middle": 0.5, "upper": 0.9, "most": 1.0}
    actual = exact_quantiles(
        create_literal_df(spark, {"group": INT, "value": DOUBLE}, rows),
        ["group"],
        probs,
    )
    assert_same_rows(
        actual,
        [
            (group, *np.quantile(values, list(probs.values())))
            for group, values in groups.items()
        ],
    )


@pytest.mark.parametrize(
    ("values", "scaled"),
    [([-2.0, 0.0, 6.0], [0.0, 0.25, 1.0]), ([3.0, 3.0], [0.0, 0.0]), ([], [])],
)
def test_min_max_scale_maps_to_unit_range(spark, values, scaled):
    assert_same_rows(
        min_max_scale(create_literal_df(spark, {"x": DOUBLE}, zip(values)), "x"),
        zip(scaled),
    )


def test_expand_copies_spreads_large_count_across_tasks(spark):
    counts = list(
        enumerate(
            [
                1,
                3,
                MAX_COPIES_PER_CHUNK,
                MAX_COPIES_PER_CHUNK + 1,
                12 * MAX_COPIES_PER_CHUNK,
            ]
        )
    )
    expanded_df = expand_copies(
        create_literal_df(spark, {"key": INT, "copies": LONG}, counts)
    )
    assert_same_rows(count_copies(expanded_df), counts)
    assert (
        expanded_df.filter("key = 4").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_correlations_handle_large_values_and_partly_constant_columns(spark):
    base_values = np.random.default_rng(0).integers(0, 5, (2, 400)).astype(float)
    columns = {
        "huge": 1e12 + base_values[0],
        "mixed": base_values[0] + base_values[1],
        "sparse": np.where(base_values[0] == 2, base_values[1], np.nan),
        "tenths": np.where(base_values[0] == 2, 0.1, 0.7 * base_values[1]),
    }
    rows = [
        [None if np.isnan(value) else value for value in row]
        for row in zip(*columns.values())
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        df = create_literal_df(spark, dict.fromkeys(columns, DOUBLE), rows)
        actual = pairwise_correlations(df, list(columns)).collect()

    assert len(actual) == 6
    for left_col, right_col, pair_count, correlation in actual:
        valid_mask = ~np.isnan(columns[left_col] + columns[right_col])
        a, b = (
            columns[name][valid_mask] - columns[name][valid_mask][0]
            for name in (left_col, right_col)
        )
        assert pair_count == valid_mask.sum()
        assert correlation == (
            pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-7)
            if a.any() and b.any()
            else None
        )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = Random(0).sample(range(1000), 1000)
    expected = [set(chain), set(range(2000, 2500)), {-1}]
    edges = [
        *zip(chain, chain[1:]),
        *((2499, spoke) for spoke in expected[1]),
        (-1, -1),
        (chain[1], chain[0]),
    ]
    actual = defaultdict(list)
    for node, component in connected_components(
        create_literal_df(spark, {"a": LONG, "b": LONG}, edges)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize(
    ("busy_above", "rank_by"),
    [(1, ["jaccard"]), (4, ["jaccard"]), (4, ["shared", "jaccard"])],
)
def test_closest_merchants_are_exact_with_high_degree_users(
    spark, monkeypatch, busy_above, rank_by
):
    monkeypatch.setattr(neighbours, "BLOCK_FACTOR", 6)
    rng = Random(busy_above)
    degrees = [80, 80, 60, 40, 40, 9, 5, *rng.choices([1, 2, 3, 4], k=60)]
    visits = [
        (user, merchant)
        for user, degree in enumerate(degrees)
        for merchant in rng.sample(range(90), degree)
    ]
    users_by_merchant = {
        merchant: {user for user, visited in visits if visited == merchant}
        for _, merchant in visits
    }

    expected = []
    for merchant, users_a in users_by_merchant.items():
        partners = [
            {
                "id": partner,
                "shared": len(users_a & users_b),
                "jaccard": len(users_a & users_b) / len(users_a | users_b),
            }
            for partner, users_b in users_by_merchant.items()
            if partner != merchant and len(users_a & users_b) >= 2
        ]
        partners.sort(
            key=lambda partner: (
                *(-partner[metric] for metric in rank_by),
                partner["id"],
            )
        )
        expected += [
            (merchant, rank_no, *partner.values())
            for rank_no, partner in enumerate(partners[:3], 1)
        ]

    visits_df = create_literal_df(
        spark, {"user_id": LONG, "merchant_id": LONG}, visits + visits[:50]
    )
    actual = neighbours.closest_merchants(visits_df, 3, rank_by, busy_above)
    assert_same_rows(
        actual.select("merchant_id", "rank_no", "partner_id", "shared", "jaccard"),
        expected,
    )


def test_block_grid_prunes_only_blocks_below_similarity_threshold(spark):
    merchants = spark.range(20, 220).selectExpr(
        "id AS merchant_id", "id AS customers", "id AS busy"
    )
    queries, partners = neighbours.build_block_grid(
        merchants.selectExpr("*", "0.8D AS floor"), merchants, 10, "jaccard"
    )
    assert partners.select("row", "column").distinct().count() < 0.6 * 10**2
    joined_df = queries.join(
        partners.withColumnRenamed("merchant_id", "partner_id"), ["row", "column"]
    )
    required_pairs = {
        (a, b)
        for a in range(20, 220)
        for b in range(20, 220)
        if min(a, b) / max(a, b) >= 0.8
    }
    assert required_pairs <= set(
        joined_df.select("merchant_id", "partner_id").collect()
    )


PAIR_COUNT_COLUMNS = {
    "user_id": LONG,
    "merchant_id": LONG,
    "receipts": LONG,
    "redeemed": LONG,
}


def solve_pair_factors(spark, pairs):
    factor_dfs = zip(
        ("user", "merchant"),
        solve_factors(create_literal_df(spark, PAIR_COUNT_COLUMNS, pairs)),
    )
    return {
        (entity_type, row[0]): row.factor
        for entity_type, df in factor_dfs
        for row in df.collect()
    }


def test_factors_converge_with_dominant_user_merchant_pair(spark):
    rng = Random(0)
    visits = {(rng.randrange(60), rng.randrange(12)) for _ in range(200)} - {(0, 0)}
    pairs = [(0, 0, 20000, 9000)]
    for visit in visits:
        receipts = rng.randint(1, 9)
        pairs.append((*visit, receipts, rng.randint(0, receipts // 2)))
    assert solve_pair_factors(spark, pairs) == pytest.approx(
        brute_force.factors(pairs), rel=1e-3
    )


@pytest.mark.parametrize("pairs", [[], [(1, 1, 5, 0), (2, 1, 1, 0)]])
def test_all_factors_are_one_without_redemptions(spark, pairs):
    assert list(solve_pair_factors(spark, pairs).values()) == [1.0] * (
        3 if pairs else 0
    )
