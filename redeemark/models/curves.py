"""Compute the exact AUC after every boosting round, for models of any size.

Exact AUC requires ranking all scores, and there is one score per row and round, so rounds are evaluated in blocks.
Between blocks, the rows are materialized with their cumulative score and the finished block's tables and shuffle files
are cleaned up. Disk usage therefore depends on the row count and block size, but not on the number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.models.forest import Forest
from redeemark.models.scoring import add_forest_score, iter_staged_scores
from redeemark.models.trees import Ensemble
from redeemark.operators.matrix import to_feature_matrix, input_array
from redeemark.operators.score_series import (
    ScoreSeries,
    auc_by_series,
    coalesce_batches,
)
from redeemark.schemas import DOUBLE, INT
from redeemark.sources.literals import create_literal_df
from redeemark.sources.workspace import materialize, with_shuffle_cleanup

# Blocks target this many scores, with a minimum number of rounds to amortize the cost of materializing the rows.
SCORES_PER_BLOCK = 20_000_000
MIN_ROUNDS_PER_BLOCK = 20

_ROWS_PER_RUN = 1 << 16

# Series id = fold * _SERIES_PER_FOLD + round number within the block.
_SERIES_PER_FOLD = 1 << 31


def compute_auc_by_round(
    labelled_df: DataFrame, model: Ensemble, rounds_per_block: int | None = None
) -> DataFrame:
    """Return the ``auc`` of each non-empty ``fold`` using the trees up to each ``round_no``; label 1 is positive.

    Scores are accumulated in tree order, so ``rounds_per_block`` doesn't affect the result. Only one value per fold
    and round is collected to the driver.
    """
    curve = []
    with ExitStack() as cleanup:
        initial_df = labelled_df.select(
            "fold",
            "label",
            *model.inputs,
            F.lit(float(model.base_score)).alias("score"),
        )
        scored_df = with_shuffle_cleanup(materialize(initial_df, cleanup))
        row_count = scored_df.count()
        block_size = rounds_per_block or max(
            SCORES_PER_BLOCK // max(row_count, 1), MIN_ROUNDS_PER_BLOCK
        )
        for offset in range(0, len(model.trees), block_size):
            forest = Forest(model.trees[offset : offset + block_size], model.inputs)
            features_df = scored_df.select(
                "fold", "label", "score", input_array(model.inputs).alias("inputs")
            )
            for row in auc_by_series(
                features_df,
                partial(_iter_score_series, forest, len(model.inputs)),
                row_count,
                block_size,
            ).collect():
                fold, round_no = divmod(row.series, _SERIES_PER_FOLD)
                curve.append((fold, offset + round_no, row.auc))
            if offset + block_size < len(model.trees):
                with cleanup.pop_all():
                    rescored_df = scored_df.withColumn(
                        "score", add_forest_score(F.col("score"), forest, model.inputs)
                    )
                    scored_df = materialize(rescored_df, cleanup)
    return create_literal_df(
        labelled_df.sparkSession, {"fold": INT, "round_no": INT, "auc": DOUBLE}, curve
    )


def _iter_score_series(
    forest: Forest, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ScoreSeries]:
    """Yield each fold's cumulative scores after each tree in the forest."""
    for batch in coalesce_batches(batches, _ROWS_PER_RUN):
        matrix = to_feature_matrix(batch["inputs"], width)
        folds, labels, initial_scores = (
            np.array(batch[name]) for name in ("fold", "label", "score")
        )
        for fold in np.unique(folds).tolist():
            fold_mask = folds == fold
            positive = labels[fold_mask] == 1
            for round_no, scores in iter_staged_scores(
                initial_scores[fold_mask], forest.outputs(matrix[fold_mask])
            ):
                yield ScoreSeries(fold * _SERIES_PER_FOLD + round_no, scores, positive)
