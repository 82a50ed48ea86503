"""Binned training data, packed into blocks for repeated boosting passes.

Features are discretized into at most 255 bins, so a row takes one byte per feature. Rows are hash-partitioned into
blocks by content, so a hot user or merchant causes no skew and the blocks are the same on any cluster.

Blocks are stored in an RDD because only RDDs can be zipped. This lets the bins be written once, while their scores are
checkpointed separately and zipped back without a shuffle.
"""

from __future__ import annotations

import gc
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.forest import Forest
from redeemark.models.losses import SCORE_BINS, merge_summaries, score_summary
from redeemark.models.scoring import iter_staged_scores
from redeemark.models.trees import MISSING_BIN, Ensemble, TreeArrays, add_tree_outputs
from redeemark.operators.matrix import to_feature_matrix, input_array, unpivot_inputs
from redeemark.operators.ordering import with_running_totals
from redeemark.operators.score_series import ScoreSeries, auc_by_series
from redeemark.operators.tallies import COPIES, count_copies
from redeemark.session import unless_chosen
from redeemark.sources.workspace import shared_folder

ROWS_PER_BLOCK = 8192
MAX_BLOCKS_PER_TASK = 128

# Number of partial results merged at each node of the tree aggregation.
FAN_IN = 32

# Scores per round that one task handles for the exact AUC. Doesn't affect the result.
ROWS_PER_AUC_SLICE = 64 * ROWS_PER_BLOCK

_BLOCKS_PER_RUN = 8
_LIBRARY_OBJECTS = 10_000
_BINNED_ROW_SCHEMA = "hash long, positive boolean, bins binary, scores double"
_STORED_BLOCK_SCHEMA = "number int, positive binary, bins binary, scores binary"

BinEdges = Mapping[str, np.ndarray]

# A few thousand rows as (block id, labels, bin index per feature, current scores).
# A plain tuple, so executors can unpickle it without this package.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def compute_bin_edges(rows: DataFrame, inputs: Sequence[str], bins: int) -> BinEdges:
    """Return each feature's lower bin edges in ascending order.

    Each distinct value gets its own bin if possible. Otherwise all ``bins`` are used, with roughly equal row counts.
    """
    counts = count_copies(
        unpivot_inputs(rows, inputs).filter(F.col("value").isNotNull())
    ).withColumn("values", F.lit(1))
    ranked = with_running_totals(counts, ["place"], F.col("value"), [COPIES, "values"])
    row_bucket = F.floor(
        (F.col("copies_before") + F.col(COPIES) / 2) * 4 * bins / F.col("copies_total")
    )
    value_bucket = F.floor(F.col("values_before") * bins / F.col("values_total"))
    buckets = ranked.groupBy("place", row_bucket, value_bucket).agg(
        F.min("value").alias("start"), F.sum(COPIES).alias("rows")
    )
    feature_indices, edges, sizes = map(
        np.array,
        buckets.select("place", "start", "rows").toArrow().sort_by("start").columns,
    )
    return {
        name: _merge_smallest_bins(
            edges[feature_indices == i], sizes[feature_indices == i], bins
        )
        for i, name in enumerate(inputs)
    }


def _merge_smallest_bins(edges: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """Merge the adjacent pair of bins with the fewest rows until ``bins`` remain, and return their lower edges."""
    cumulative_counts = np.append(0, np.cumsum(sizes))
    while len(edges) > bins:
        drop_index = np.argmin(cumulative_counts[2:] - cumulative_counts[:-2]) + 1
        edges = np.delete(edges, drop_index)
        cumulative_counts = np.delete(cumulative_counts, drop_index)
    return edges


def total(
    rdd: RDD,
    map_fn: Callable[[Any], np.ndarray],
    shape: int | tuple[int, ...],
    merge: Callable = operator.add,
) -> np.ndarray:
    """Apply ``map_fn`` to each element and tree-aggregate the results. Return zeros for an empty RDD."""

    def merge_partials(
        left: np.ndarray | None, right: np.ndarray | None
    ) -> np.ndarray | None:
        return right if left is None else left if right is None else merge(left, right)

    def map_partition(partition: Iterator) -> Iterator[np.ndarray]:
        # Workers run GC after every task. Freeze library objects, since scanning them takes longer than a short pass.
        if gc.get_freeze_count() < _LIBRARY_OBJECTS:
            gc.collect()
            gc.freeze()
        return map(map_fn, partition)

    depth = max(1, math.ceil(math.log(max(rdd.getNumPartitions(), 1), FAN_IN)))
    result = rdd.mapPartitions(map_partition).treeAggregate(
        None, merge_partials, merge_partials, depth
    )
    return np.zeros(shape) if result is None else result.astype(float)


@dataclass(frozen=True)
class BlockTable:
    """Training blocks: ``stored`` is reliably checkpointed, and ``current`` is cached until :meth:`release`.

    ``digest`` is an order-independent fingerprint of the rows.
    """

    spark: SparkSession
    stored: RDD
    current: RDD
    digest: tuple[int, int]

    @classmethod
    def pack(cls, rows: DataFrame, edges: BinEdges, start: Ensemble) -> BlockTable:
        """Bin distinct, labelled ``rows`` and score them with the initial model ``start``. Scans ``rows`` twice."""
        inputs, base_score = list(edges), start.base_score
        forest = Forest(start.trees, inputs)

        def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_feature_matrix(batch["inputs"], len(inputs))
                # Bins are 1-based; values below the first edge go into the first bin.
                bin_indices = [
                    np.searchsorted(edges[name][1:], values, "right")
                    for name, values in zip(inputs, matrix.T)
                ]
                bins = np.where(
                    np.isnan(matrix), MISSING_BIN, np.transpose(bin_indices) + 1
                ).astype(np.uint8)
                row_bins = pa.Array.from_buffers(
                    pa.binary(len(inputs)),
                    len(bins),
                    [None, pa.py_buffer(bins.tobytes())],
                )
                positive = np.array(batch["label"]) == 1
                scores = forest.scores(matrix, base_score)
                yield pa.record_batch(
                    {
                        "hash": batch["hash"],
                        "positive": positive,
                        "bins": row_bins.cast(pa.binary()),
                        "scores": scores,
                    }
                )

        def pack_block(group: pa.Table) -> pa.Table:
            group = group.sort_by("hash")
            positive, scores = (
                [np.array(group[name]).tobytes()] for name in ("positive", "scores")
            )
            bins = [b"".join(group["bins"].to_numpy())]
            return pa.table(
                {
                    "number": group["number"][:1],
                    "positive": positive,
                    "bins": bins,
                    "scores": scores,
                }
            )

        hashed = rows.select(
            F.xxhash64("*").alias("hash"), "label", input_array(inputs).alias("inputs")
        )
        row_count, checksum = hashed.agg(F.count("*"), F.bit_xor("hash")).first()
        num_blocks = max(1, math.ceil(row_count / ROWS_PER_BLOCK))
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = math.ceil(
            num_blocks / min(math.ceil(num_blocks / parallelism), MAX_BLOCKS_PER_TASK)
        )
        # Bin before repartitioning, so the shuffle and its sort handle only one byte per feature.
        binned = hashed.mapInArrow(bin_rows, _BINNED_ROW_SCHEMA)
        partitioned = binned.withColumn(
            "number", F.pmod("hash", num_blocks).cast("int")
        ).repartitionById(num_partitions, "number")
        shared_folder(rows.sparkSession)
        packed = (
            partitioned.groupBy("number")
            .applyInArrow(pack_block, _STORED_BLOCK_SCHEMA)
            .rdd.map(_row_to_block)
        )
        checkpointed = _checkpoint(_persist(_reserialize_unbatched(packed)))
        return cls(rows.sparkSession, checkpointed, checkpointed, (row_count, checksum))

    @contextmanager
    def derived(self, transform: Callable[[Block], Any]) -> Iterator[RDD]:
        """Apply ``transform`` to each block and cache the resulting RDD until the context exits."""
        rdd = _persist(self.current.map(transform))
        try:
            yield rdd
        finally:
            rdd.unpersist()

    def summary(self, trees: Sequence[TreeArrays]) -> np.ndarray:
        """Summarize all scores after adding ``trees``. The first two rows are the per-class score histograms."""

        def summarize(block: Block) -> np.ndarray:
            _, positive, bins, scores = block
            return score_summary(add_tree_outputs(scores, trees, bins), positive)

        return total(self.current, summarize, (4, SCORE_BINS), merge_summaries)

    def exact_aucs(self, trees: Sequence[TreeArrays]) -> list[float | None]:
        """Return the exact AUC after adding each of ``trees``. The AUC is None unless both classes are present."""

        def iter_series(batches: Iterator[pa.RecordBatch]) -> Iterator[ScoreSeries]:
            for chunk in (
                part
                for batch in batches
                for part in pa.table(batch).to_batches(_BLOCKS_PER_RUN)
            ):
                blocks = (_row_to_block(row.values())[1:] for row in chunk.to_pylist())
                positive, bins, initial_scores = map(np.concatenate, zip(*blocks))
                for round_no, scores in iter_staged_scores(
                    initial_scores, (tree.predict(bins) for tree in trees)
                ):
                    yield ScoreSeries(round_no, scores, positive)

        def to_dataframe(blocks: RDD) -> DataFrame:
            rows = blocks.map(
                lambda block: (block[0], *(part.tobytes() for part in block[1:]))
            )
            return self.spark.createDataFrame(rows, _STORED_BLOCK_SCHEMA)

        def sample(share: float) -> DataFrame:
            return to_dataframe(self.current.flatMap(partial(_subsample_block, share)))

        # Cap the Arrow batch size: the default of 10,000 rows would put all of a task's blocks in one batch.
        with unless_chosen(
            self.spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
        ):
            blocks_df = to_dataframe(self.current)
            auc_df = auc_by_series(
                blocks_df,
                iter_series,
                self.digest[0],
                len(trees),
                ROWS_PER_AUC_SLICE,
                sample,
            )
            return list(
                map(
                    dict(auc_df.select("series", "auc").collect()).get,
                    range(1, len(trees) + 1),
                )
            )

    def advanced(self, trees: Sequence[TreeArrays]) -> BlockTable:
        """Return a new table with the outputs of ``trees`` added to its scores. Only the scores are checkpointed."""

        def update_scores(block: Block) -> np.ndarray:
            _, _, bins, scores = block
            return add_tree_outputs(scores, trees, bins)

        zipped = self.stored.zip(
            _checkpoint(_reserialize_unbatched(self.current.map(update_scores)))
        )
        return replace(
            self, current=_persist(zipped.map(lambda pair: (*pair[0][:-1], pair[1])))
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self.current.unpersist()


def _reserialize_unbatched(rdd: RDD) -> RDD:
    """Pickle each element separately. Otherwise ``zip`` would rebatch both sides, 100 blocks at a time."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _checkpoint(rdd: RDD) -> RDD:
    rdd.checkpoint()
    rdd.count()
    return rdd


def _subsample_block(share: float, block: Block) -> list[Block]:
    """Sample rows with probability ``share``, dropping the block if it is empty. Deterministic across task retries."""
    block_id, positive, bins, scores = block
    mask = np.random.default_rng(block_id).random(len(scores)) < share
    return [(block_id, positive[mask], bins[mask], scores[mask])] if mask.any() else []


def _row_to_block(row: Iterable) -> Block:
    block_id, positive, bins, scores = row
    labels = np.frombuffer(positive, bool)
    return (
        block_id,
        labels,
        np.frombuffer(bins, np.uint8).reshape(len(labels), -1),
        np.frombuffer(scores),
    )
