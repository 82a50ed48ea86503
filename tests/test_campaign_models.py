"""Latent factors, user segments and recommendations, checked against brute force or held-out data."""

from random import Random

import numpy as np
import pytest
from redeemark.plans.campaigns.merchants import user_merchant_factors
from redeemark.plans.campaigns.segments import (
    SEGMENT_FEATURES,
    fill_empty_clusters,
    user_segments,
)
from redeemark.plans.campaigns.suggestions import (
    DAMPING_CUSTOMERS,
    recommend_merchants,
    suggest_merchants,
)
from redeemark.schemas import DOUBLE, INT, LONG
from redeemark.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.plans import capture_stages
from tests.tables import write_tables


def test_few_distinct_feature_vectors_get_one_segment_each(spark, tmp_path):
    purchases = [
        (user, 1, None, None, None, None, "20160401") for user in (5, 5, 3, 4, 2, 2, 2)
    ]
    actual = user_segments(
        spark, write_tables(tmp_path, offline_log=purchases)
    ).collect()
    assert sorted(actual) == [(2, 2, 0.0), (3, 1, 0.0), (4, 1, 0.0), (5, 3, 0.0)]


def test_empty_clusters_are_seeded_with_farthest_points(spark):
    schema = {
        **dict.fromkeys(SEGMENT_FEATURES, DOUBLE),
        "users": LONG,
        "first_user": LONG,
        "cluster": INT,
    }
    points = [
        (x, 0.0, 0.0, 0.0, 1, user, 0) for user, x in enumerate([0.0, 0.1, 3.0, 50.0])
    ]
    filled_df = fill_empty_clusters(create_literal_df(spark, schema, points), 3)
    assert sorted(filled_df.select("first_user", "cluster").collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 1),
    ]


def test_suggestions_are_exact_for_users_who_visited_nearly_every_merchant(spark):
    rng = Random(0)
    merchant_counts = [30, 29, 25, *rng.choices([1, 2, 5], k=50)]
    visited = {
        user: set(rng.sample(range(30), count))
        for user, count in enumerate(merchant_counts)
    }
    customers = {
        merchant: {user for user in visited if merchant in visited[user]}
        for merchant in range(30)
    }

    by_popularity = sorted(customers, key=lambda merchant: -len(customers[merchant]))
    rankings = {
        None: [
            (merchant, len(customers[merchant]) / len(visited))
            for merchant in by_popularity
        ]
    }
    for merchant, users in customers.items():
        overlap = {
            other: len(users & other_users)
            for other, other_users in customers.items()
            if other != merchant
        }
        ranked = sorted(
            overlap, key=lambda other: (-overlap[other], len(customers[other]))
        )
        rankings[merchant] = [
            (other, overlap[other] / (len(users) + DAMPING_CUSTOMERS))
            for other in ranked
            if overlap[other] > 1
        ]

    expected = []
    for user, merchants in visited.items():
        candidates = [
            (-score, rank, merchant)
            for source in [None, *merchants]
            for rank, (merchant, score) in enumerate(rankings[source])
        ]
        best_scores = {}
        for neg_score, _, merchant in sorted(
            entry for entry in candidates if entry[2] not in merchants
        ):
            best_scores.setdefault(merchant, -neg_score)
        expected += [
            (user, rank_no, *suggestion)
            for rank_no, suggestion in zip((1, 2), best_scores.items())
        ]

    visits = [
        (user, merchant)
        for user, merchants in visited.items()
        for merchant in merchants
    ]
    visits_df = create_literal_df(spark, {"user_id": LONG, "merchant_id": LONG}, visits)
    assert_same_rows(suggest_merchants(visits_df, 2), expected)


def test_top_k_shuffles_at_most_k_plus_one_candidates_per_single_merchant_user(spark):
    visits_df = spark.range(5000).selectExpr("id AS user_id", "id % 100 AS merchant_id")
    actual = []
    stages = capture_stages(
        spark, lambda: actual.extend(suggest_merchants(visits_df, 5).collect())
    )
    top_k = {
        user: [merchant for merchant in range(6) if merchant != user % 100][:5]
        for user in range(5000)
    }
    assert sorted(row[:3] for row in actual) == [
        (user, *entry) for user in top_k for entry in enumerate(top_k[user], 1)
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 6 * 5000


@pytest.mark.parametrize("job", [user_segments, recommend_merchants])
def test_empty_logs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
