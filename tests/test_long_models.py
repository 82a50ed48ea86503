"""Tests for scoring and evaluating models with thousands of synthetic trees."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redeemark.models import curves
from redeemark.models.curves import compute_auc_by_round
from redeemark.models.forest import Forest
from redeemark.models.scoring import raw_score
from redeemark.models.store import ModelStore
from redeemark.models.trees import Ensemble, Node, add_tree_outputs
from redeemark.schemas import MODEL_INPUTS
from redeemark.sources import workspace
from redeemark.sources.workspace import SHUFFLE_CLEANUP_SETTING

FEW_IDS = st.integers(0, 6)
FEW_VALUES = st.sampled_from([-np.inf, -1.0, -0.0, 0.0, 0.1, 2.0, np.inf])
SPLITS = st.tuples(
    st.sampled_from(["a", "b", "unknown"]),
    FEW_VALUES,
    FEW_IDS,
    FEW_IDS,
    FEW_IDS | st.none(),
)
ANY_TREES = st.lists(st.lists(SPLITS | st.floats(-1, 1), max_size=6), max_size=40)


def make_complete_tree_model(num_trees, depth=5):
    """Build an ensemble of complete binary trees with unique thresholds."""
    rng = np.random.default_rng(0)
    num_splits = 2**depth - 1

    def make_node(index, feature, value, missing_side):
        if index >= num_splits:
            return Node(index, depth, leaf_value=value / 100)
        return Node(
            index,
            0,
            MODEL_INPUTS[feature],
            value,
            2 * index + 1,
            2 * index + 2,
            2 * index + missing_side,
        )

    shape = (num_trees, 2 * num_splits + 1)
    params = (
        rng.integers(len(MODEL_INPUTS), size=shape),
        rng.normal(size=shape),
        rng.integers(1, 3, shape),
    )
    trees = (
        tuple(map(make_node, range(shape[1]), *tree))
        for tree in zip(*(values.tolist() for values in params))
    )
    return Ensemble(tuple(trees), base_score=0.3)


def generate_feature_matrix(num_rows):
    rng = np.random.default_rng(num_rows)
    shape = (num_rows, len(MODEL_INPUTS))
    return np.where(rng.random(shape) < 0.2, np.nan, rng.normal(size=shape))


def make_feature_df(spark, matrix, **extra_columns):
    features = {
        name: pa.array(values, from_pandas=True)
        for name, values in zip(MODEL_INPUTS, matrix.T)
    }
    return spark.createDataFrame(pa.table({**features, **extra_columns}))


@pytest.fixture(scope="module")
def long_model():
    return make_complete_tree_model(5000)


@settings(deadline=None, database=None, derandomize=True)
@given(ANY_TREES, st.lists(st.tuples(*[FEW_VALUES | st.just(np.nan)] * 2), max_size=70))
def test_forest_matches_tree_traversal_for_malformed_trees(trees, rows):
    def make_node(index, spec):
        if isinstance(spec, float):
            return Node(index, 0, leaf_value=spec)
        return Node(
            index, 0, *spec[:4], spec[2 + index % 2] if spec[4] is None else spec[4]
        )

    model = Ensemble(
        tuple(tuple(map(make_node, range(6), tree)) for tree in trees), ("a", "b")
    )
    matrix = np.array(rows).reshape(-1, 2)
    assert np.array_equal(
        Forest(model.trees, model.inputs).scores(matrix, 0.1),
        add_tree_outputs(0.1, model.arrays(), matrix),
    )


def test_forest_supports_mixed_tree_depths():
    model = Ensemble(
        tuple(
            make_complete_tree_model(1, depth).trees[0] for depth in (0, 8, 3, 9, 1, 5)
        )
    )
    matrix = generate_feature_matrix(5000)
    assert np.array_equal(
        Forest(model.trees, model.inputs).scores(matrix),
        add_tree_outputs(0.0, model.arrays(), matrix),
    )


def test_large_forest_is_bitwise_identical_and_three_times_faster_than_traversal(
    spark, long_model
):
    matrix = generate_feature_matrix(4000)
    forest = Forest(long_model.trees, MODEL_INPUTS)
    arrays = long_model.arrays()
    start = time.process_time()
    actual = forest.scores(matrix, long_model.base_score)
    forest_end = time.process_time()
    expected = add_tree_outputs(long_model.base_score, arrays, matrix)
    assert (
        time.process_time() - forest_end > 3 * (forest_end - start)
        and actual.tobytes() == expected.tobytes()
    )
    scored_rows = (
        make_feature_df(spark, matrix[:200]).select(raw_score(long_model)).collect()
    )
    assert [score for score, in scored_rows] == expected[:200].tolist()


def test_scoring_memory_does_not_grow_with_distinct_thresholds(long_model):
    matrix = generate_feature_matrix(4000)
    forest = Forest(long_model.trees, MODEL_INPUTS)
    tracemalloc.start()
    try:
        forest.scores(matrix)
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
    finally:
        tracemalloc.stop()


def test_large_model_round_trips_through_model_store(spark, long_model, out_dir):
    store = ModelStore(spark, out_dir)
    assert store.load(store.save(long_model)) == long_model


def test_auc_by_round_is_exact_for_large_model(spark, long_model):
    matrix = np.tile(generate_feature_matrix(25), (2, 1))
    labels = np.random.default_rng(0).integers(2, size=50)
    folds = np.where(np.arange(50) % 7 == 0, 2 + labels, 1).astype(np.int32)
    curve = compute_auc_by_round(
        make_feature_df(spark, matrix, fold=folds, label=labels), long_model, 1700
    ).collect()

    outputs = [
        np.full(50, long_model.base_score),
        *(tree.predict(matrix) for tree in long_model.arrays()),
    ]
    scores = np.cumsum(outputs, axis=0)[1:]
    positives, negatives = (
        scores[:, (folds == 1) & (labels == label)] for label in (1, 0)
    )
    expected = (
        np.sign(positives[:, :, None] - negatives[:, None, :]).mean(axis=(1, 2)) + 1
    ) / 2
    assert [row[:2] for row in sorted(curve)] == [
        (fold, round_no) for fold in (1, 2, 3) for round_no in range(1, 5001)
    ]
    assert [row.auc for row in sorted(curve)] == pytest.approx(
        [*expected, *[None] * 10_000], abs=1e-12
    )


def test_disk_usage_does_not_grow_with_boosting_rounds(spark, tmp_path, monkeypatch):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    original_auc, snapshots = curves.auc_by_series, []
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))

    def snapshot_disk():
        shuffle_files = {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }
        snapshots.append(shuffle_files | set(tmp_path.glob("*/*")))

    snapshot_disk()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    monkeypatch.setattr(
        curves, "auc_by_series", lambda *args: snapshot_disk() or original_auc(*args)
    )
    df = make_feature_df(
        spark,
        generate_feature_matrix(40),
        fold=np.ones(40, np.int32),
        label=np.arange(40) % 2,
    )
    curve_df = compute_auc_by_round(df, make_complete_tree_model(8), 2)
    snapshot_disk()
    assert [len(paths - snapshots[0]) for paths in snapshots[1:]] == [
        1,
        1,
        1,
        1,
        0,
    ] and curve_df.count() == 8
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
