"""Gradient boosting on small synthetic datasets, checked against brute-force references."""

from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pytest

from redeemark.models import blocks, boosting, growing, losses
from redeemark.models.boosting import best_round, fit_model
from redeemark.models.dump import dump_ensemble, read_ensemble
from redeemark.models.scoring import raw_score
from redeemark.models.settings import BoostSettings
from redeemark.models.store import ModelStore
from redeemark.models.trees import Ensemble, Node, add_tree_outputs
from redeemark.schemas import DOUBLE, INT, MODEL_TREES
from redeemark.sources.literals import create_literal_df
from redeemark.sources.workspace import materialize
from tests import brute_force
from tests.odd_rows import MALFORMED_TREES
from tests.plans import capture_stages

INPUTS = ("steps", "gappy", "smooth", "constant", "empty")
SMALL_SETTINGS = BoostSettings(rounds=3, learning_rate=0.3, max_depth=2, inputs=INPUTS)
UNSAMPLED_SETTINGS = replace(
    SMALL_SETTINGS, row_share=1.0, input_share_per_tree=1.0, input_share_per_level=1.0
)


def generate_training_data(seed, size=600):
    """Generate features and labels where a missing ``gappy`` raises the probability of label 1 but a zero does not."""
    rng = np.random.default_rng(seed)
    gappy = np.where(rng.random(size) < 0.3, np.nan, rng.integers(-1, 3, size))
    steps = rng.integers(0, 9, size)
    smooth = rng.normal(size=size)
    matrix = np.column_stack([steps, gappy, smooth, [4] * size, [np.nan] * size])
    return matrix, (
        rng.random(size) < 0.05 + 0.5 * np.isnan(gappy) + 0.3 * (matrix[:, 0] > 5)
    ).astype(int)


def make_training_df(spark, matrix, labels):
    values = [
        [None if np.isnan(value) else value for value in row] for row in matrix.tolist()
    ]
    rows = [
        (row_id, *row, label)
        for row_id, (row, label) in enumerate(zip(values, labels.tolist()))
    ]
    return materialize(
        create_literal_df(
            spark, {"id": INT, **dict.fromkeys(INPUTS, DOUBLE), "label": INT}, rows
        )
    )


def predict_scores(model, matrix, rounds=None):
    return add_tree_outputs(model.base_score, model.arrays()[:rounds], matrix)


def brute_force_tree_output(matrix, grad, hess, depth, settings):
    """Return per-row outputs of a tree grown by exhaustive split search on unbinned features."""

    def node_score(mask):
        return grad[mask].sum() ** 2 / (hess[mask].sum() + settings.leaf_penalty)

    splits = [
        np.where(np.isnan(values), default_left, values < threshold)
        for values in matrix.T
        for threshold, default_left in product(np.unique(values), (False, True))
    ]
    splits = [
        left
        for left in splits
        if min(hess[left].sum(), hess[~left].sum()) >= settings.min_child_weight
    ]
    left = max(
        splits, key=lambda mask: node_score(mask) + node_score(~mask), default=None
    )
    if (
        not depth
        or left is None
        or node_score(left) + node_score(~left) - node_score(slice(None))
        <= settings.min_split_gain
    ):
        return np.full(
            len(grad),
            -settings.learning_rate * grad.sum() / (hess.sum() + settings.leaf_penalty),
        )
    output = np.empty(len(grad))
    for mask in (left, ~left):
        output[mask] = brute_force_tree_output(
            matrix[mask], grad[mask], hess[mask], depth - 1, settings
        )
    return output


def test_trees_match_exhaustive_search(spark):
    matrix, labels = generate_training_data(0)
    settings = replace(
        UNSAMPLED_SETTINGS, loss="logistic", max_depth=3, inputs=INPUTS[:2]
    )
    model = fit_model(make_training_df(spark, matrix, labels), settings).model
    expected = np.full(len(labels), model.base_score)
    for _ in range(settings.rounds):
        probability = 1 / (1 + np.exp(-expected))
        grad = probability - labels
        hess = probability * (1 - probability)
        expected += brute_force_tree_output(
            matrix[:, :2], grad, hess, settings.max_depth, settings
        )
    assert predict_scores(model, matrix[:, :2]) == pytest.approx(expected, abs=1e-4)


def test_pairwise_gradient_matches_sum_over_all_pairs():
    scores = np.array([0.5, -1.0, 0.0, 2.0, 0.3])
    positive = np.array([True, True, False, False, False])
    grad, _ = losses.pairwise(losses.score_histogram(scores, positive))(
        scores, positive
    )
    misorder_probs = 1 / (1 + np.exp(scores[positive, None] - scores[~positive]))
    all_pairs_grad = np.concatenate(
        [-misorder_probs.sum(axis=1), misorder_probs.sum(axis=0)]
    )
    assert grad == pytest.approx(
        all_pairs_grad * len(scores) / misorder_probs.size, abs=0.001
    )


def test_gradients_are_nonzero_under_extreme_class_imbalance(spark):
    df = spark.range(200_000).selectExpr(
        "CAST(id < 12 AS INT) AS label", "id", "id DIV 1000 AS steps"
    )
    with boosting.training_data(df, None, ["steps"], 255, Ensemble()) as data:
        table = data.sets["train"]
        sample_rows = partial(
            growing._sample_rows,
            [],
            losses.pairwise(table.summary([])[:2]),
            [0],
            1,
            0,
            1.0,
        )
        grad = np.concatenate(
            [
                derivatives[0]
                for _, derivatives in table.current.map(sample_rows).collect()
            ]
        )
    assert ((grad < 0).sum(), (grad > 0).sum()) == (12, 199_988)
    assert grad.sum() == pytest.approx(0, abs=10)


def test_binning_uses_one_bin_per_distinct_value_up_to_max_bins(spark):
    df = spark.range(100_000).selectExpr(
        "least(id, 254) AS rare", "least(id, 999) AS many", "id AS even"
    )
    edges = blocks.compute_bin_edges(df, df.columns, 255)
    assert edges["rare"].tolist() == list(range(255))
    assert len(edges["many"]) == len(edges["even"]) == 255 and edges["many"][-1] == 999
    assert np.diff(edges["even"]).max() < 2 * 100_000 / 255


def test_interrupted_fit_resumes_to_same_model(spark, out_dir, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    df = make_training_df(spark, *generate_training_data(9))
    settings = replace(SMALL_SETTINGS, rounds=7)
    baseline_fit = fit_model(df, settings)
    original_grow_tree = boosting.grow_tree
    attempted_rounds = []

    def grow_tree_or_fail(*args):
        attempted_rounds.append(args[-2])
        if len(attempted_rounds) == 6:
            raise RuntimeError("stopped by the test")
        return original_grow_tree(*args)

    monkeypatch.setattr(boosting, "grow_tree", grow_tree_or_fail)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        fit_model(df, settings, out_dir=out_dir)
    assert fit_model(df, settings, out_dir=out_dir) == baseline_fit
    assert attempted_rounds == [1, 2, 3, 4, 5, 6, 5, 6, 7]
    assert fit_model(df.filter("id > 0"), settings, out_dir=out_dir) != baseline_fit


def test_reported_auc_is_exact_across_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    train = generate_training_data(1)
    valid = generate_training_data(2)
    fit = fit_model(
        make_training_df(spark, *train),
        replace(SMALL_SETTINGS, rounds=5),
        make_training_df(spark, *valid),
    )
    expected = [
        (
            rounds,
            *(
                brute_force.auc(predict_scores(fit.model, matrix, rounds), labels)
                for matrix, labels in (train, valid)
            ),
        )
        for rounds in range(1, 6)
    ]
    assert np.array(fit.curve) == pytest.approx(
        np.array([(*report, 0.0) for report in expected])
    )
    assert fit.curve[-1].valid_auc > 0.8


@pytest.mark.parametrize(
    ("spread", "widest_bound"),
    [(1e-6, 0.5), (0.01, 0.002), (1.0, 0.0003), (500.0, 0.5)],
)
def test_exact_auc_is_within_histogram_error_bound(spread, widest_bound):
    rng = np.random.default_rng(0)
    positive = rng.random(2000) < 0.3
    scores = spread * (rng.normal(size=2000) + positive)
    summary = losses.merge_summaries(
        *map(losses.score_summary, np.split(scores, 2), np.split(positive, 2))
    )
    auc, error = losses.estimate_auc_from_histogram(summary)
    assert (
        abs(auc - (scores[positive, None] > scores[~positive]).mean())
        <= error
        <= widest_bound
    )
    assert (
        losses.estimate_auc_from_histogram(
            losses.score_summary(np.sign(scores), positive)
        )[1]
        == 0
    )


def test_boosting_shuffles_only_when_exact_auc_is_enabled(spark):
    fits, shuffle_records = [], []
    with boosting.training_data(
        make_training_df(spark, *generate_training_data(0)),
        None,
        INPUTS,
        255,
        Ensemble(),
    ) as data:
        for settings in (
            SMALL_SETTINGS,
            replace(SMALL_SETTINGS, exact_training_auc=True),
        ):
            stages = capture_stages(
                spark, lambda: fits.append(boosting.boost(data, settings))
            )
            shuffle_records.append(sum(stage.shuffleWriteRecords() for stage in stages))
    assert (
        shuffle_records[0] == 0 < shuffle_records[1] and fits[0].model == fits[1].model
    )
    for estimated, exact in zip(fits[0].curve, fits[1].curve, strict=True):
        assert (
            abs(estimated.train_auc - exact.train_auc)
            <= estimated.train_auc_error + 1e-12
            < 0.01
        )


def test_model_is_independent_of_partitioning_and_validation_data(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    df = make_training_df(spark, *generate_training_data(3))
    baseline = fit_model(df, SMALL_SETTINGS).model
    monkeypatch.setattr(blocks, "MAX_BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    assert (
        fit_model(
            materialize(df.repartition(7)),
            SMALL_SETTINGS,
            make_training_df(spark, *generate_training_data(4)),
        ).model
        == baseline
    )
    assert (
        fit_model(df, replace(SMALL_SETTINGS, seed=1, rounds=1)).model.trees
        != baseline.trees[:1]
    )


def test_cache_eviction_does_not_change_fit(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    df = make_training_df(spark, *generate_training_data(8))
    settings = SMALL_SETTINGS
    baseline_fit = fit_model(df, settings)
    original_grow_tree = boosting.grow_tree

    def evict_cache_and_grow_tree(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_grow_tree(*args)

    monkeypatch.setattr(boosting, "grow_tree", evict_cache_and_grow_tree)
    assert fit_model(df, settings) == baseline_fit


def test_early_stopping_grows_no_trees_beyond_patience(spark, monkeypatch):
    calls, original_grow_tree = [], boosting.grow_tree
    monkeypatch.setattr(
        boosting,
        "grow_tree",
        lambda *args: calls.append(1) or original_grow_tree(*args),
    )
    matrix, labels = generate_training_data(5)
    flipped_labels_df = make_training_df(spark, matrix, 1 - labels)
    fit = fit_model(
        make_training_df(spark, matrix, labels),
        replace(SMALL_SETTINGS, rounds=50, patience=2),
        flipped_labels_df,
    )
    assert len(calls) == len(fit.curve) == best_round(fit.curve) + 2
    assert len(fit.model.trees) == best_round(fit.curve)


@pytest.mark.parametrize("size", [0, 50])
def test_empty_or_single_class_data_leaves_scores_unchanged(spark, size):
    matrix, _ = generate_training_data(6)
    stump = (
        Node(0, 0, "steps", 3.0, 1, 2, 2),
        Node(1, 1, leaf_value=-1.0),
        Node(2, 1, leaf_value=1.0),
    )
    initial_model = Ensemble((stump,), INPUTS)
    fit = fit_model(
        make_training_df(spark, matrix[:size], np.zeros(size, int)),
        SMALL_SETTINGS,
        start=initial_model,
    )
    assert (
        predict_scores(fit.model, matrix) == predict_scores(initial_model, matrix)
    ).all()
    assert {report.train_auc for report in fit.curve} == {None}


def test_saved_versions_load_unchanged(spark, out_dir):
    matrix, labels = generate_training_data(7)
    df = make_training_df(spark, matrix * 1e-7, labels)
    store = ModelStore(spark, out_dir)
    model = fit_model(df, replace(SMALL_SETTINGS, loss="logistic")).model
    assert [store.save(model), store.save(Ensemble())] == [1, 2]
    assert (store.load(1), store.load()) == (model, Ensemble())
    scores = [
        score
        for _, score in sorted(df.select("id", raw_score(store.load(1))).collect())
    ]
    assert scores == predict_scores(model, matrix * 1e-7).tolist()


def test_malformed_trees_output_zero_when_no_leaf_is_reached(spark):
    model = read_ensemble(
        create_literal_df(spark, MODEL_TREES, MALFORMED_TREES),
        ["distance", "buy_total", "is_weekend"],
    )
    matrix = np.array([[1, 1, 0], [2, 1, 1], [np.nan, 2, 0]])
    outputs = [tree.predict(matrix).tolist() for tree in model.arrays()]
    assert outputs == [
        [0, 0, 0],
        [0, 0, 0],
        [0.25, 0, -0.125],
        [0, 1, -1],
        [0.75, 0.75, 0.75],
    ]
    assert read_ensemble(dump_ensemble(spark, model), model.inputs) == model


def test_oversized_model_is_rejected(spark, monkeypatch):
    monkeypatch.setattr("redeemark.models.dump.MAX_MODEL_NODES", 5)
    with pytest.raises(ValueError, match="too many"):
        read_ensemble(create_literal_df(spark, MODEL_TREES, MALFORMED_TREES))


@pytest.mark.parametrize(
    "change", [{"loss": "hinge"}, {"rounds": 0}, {"row_share": 1.5}, {"patience": 0}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        BoostSettings(**change)
