"""Tests that training rows are binned before they are shuffled into blocks."""

import numpy as np

from redeemark.models.blocks import BlockTable
from redeemark.models.trees import Ensemble
from tests.plans import capture_stages


def test_shuffled_row_uses_about_one_byte_per_feature(spark):
    features = [f"input{index}" for index in range(50)]
    feature_exprs = (f"xxhash64(id, '{name}') / 1e19 AS {name}" for name in features)
    df = spark.range(10_000).selectExpr("id % 2 AS label", *feature_exprs)
    edges = np.array([-1.0, 0.0])
    tables = []
    stages = capture_stages(
        spark,
        lambda: tables.append(
            BlockTable.pack(df, dict.fromkeys(features, edges), Ensemble())
        ),
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 10_000 * 2 * len(
        features
    )

    packed = [
        (label, *row)
        for _, labels, bins, _ in tables[0].current.collect()
        for label, row in zip(labels, bins)
    ]
    tables[0].release()
    assert sorted(packed) == sorted(
        (label, *(1 + (value >= 0) for value in row)) for label, *row in df.collect()
    )
