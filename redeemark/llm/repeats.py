"""Exact substring deduplication with suffix arrays (Lee et al., "Deduplicating Training Data", 2022).

1. Count anchors across the corpus. A span whose anchor occurs only once contains no duplicates and is not indexed.
2. Split the remaining text into bounded-size shards. Each shard's suffix array and common prefixes give its local
   duplicates and the sort order of its distinct substrings.
3. Split that order by anchor into sorted *runs*, each shuffled with the few bytes it references. Merge each anchor's
   runs from all shards by binary search to find cross-shard duplicates.
4. Salt hot anchors so that their runs are merged in many bounded groups. Repartition what remains by individual
   substring, so that neither a hot passage nor its many contexts end up in a single task.

Hashes are used only for partitioning and pruning. Nothing is removed without a byte comparison, and the cost is linear
in the text size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.llm.anchors import AnchorSpans, stretches
from redeemark.llm.batches import (
    binary_array,
    byte_buffer,
    bytes_of,
    changes,
    sizes_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from redeemark.llm.suffix_arrays import first_occurrences, found_in_earlier_run
from redeemark.llm.tables import (
    DOCUMENT_KEY,
    carried,
    document_key,
    first_per_key,
    materialize_stage,
)
from redeemark.operators.joins import stack

# A row with null ``text`` marks bytes ``start`` to ``end`` as a duplicate. Any other row is a run: ``order`` lists
# offsets into ``text``, sorted by the substring at each offset. Each substring appears in at most ``copies`` runs.
_MATCH_SCHEMA = "id_key long, text_key long, start long, end long, anchor long, copies long, text binary, order binary"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def with_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 1 << 19,
    runs_per_merge: int = 2048,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges of ``text`` covered by ``length``-byte substrings seen earlier.

    Earlier means in a document with a smaller ``doc_id`` or at a lower offset in the same one. Substrings are matched
    against the original input, may overlap and never cross documents. Null, empty and short texts have no spans. Null
    and duplicate ids are ordered by ``document_key``, so duplicate rows get identical spans. All rows are preserved,
    and an existing ``repeated_spans`` column is overwritten. Empty input gives empty output. A very long text is
    shuffled as one row and indexed across as many shards as needed.
    ``shard_bytes`` and ``runs_per_merge`` limit per-task memory and do not affect the result.
    """
    if length < 1 or runs_per_merge < 2:
        raise ValueError(
            "Strings need at least one byte, and merges at least two runs."
        )
    texts = docs.select(*document_key(), bytes_of("text").alias("text"))
    with ExitStack() as cleanup:
        candidates = first_per_key(texts, DOCUMENT_KEY).join(
            _find_candidate_spans(texts, length, cleanup), DOCUMENT_KEY
        )
        index_shards = partial(_index_shards, length, shard_bytes)
        matches = [
            materialize_stage(
                candidates.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
                    index_shards, _MATCH_SCHEMA
                ),
                cleanup,
            )
        ]
        runs = matches[-1].filter(F.col("text").isNotNull())
        num_salts = F.ceil(F.col("copies") / runs_per_merge)
        while not runs.isEmpty():
            salted = runs.withColumn(
                "salt", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), num_salts)
            )
            partitioned = salted.repartition("anchor", "salt").sortWithinPartitions(
                "anchor", "salt", *DOCUMENT_KEY, "start"
            )
            matches.append(
                materialize_stage(
                    partitioned.mapInArrow(
                        partial(_merge_runs, length, runs_per_merge), _MATCH_SCHEMA
                    ),
                    cleanup,
                )
            )
            unresolved = matches[-1].filter(F.col("text").isNotNull())
            runs = unresolved.withColumns(
                {"anchor": F.xxhash64("text"), "copies": num_salts}
            )
        spans = materialize_stage(
            _merge_spans(stack(matches).filter(F.col("end").isNotNull()))
        )
    joined = docs.select(*document_key(), carried(docs, "repeated_spans")).join(
        spans, DOCUMENT_KEY, "left"
    )
    return joined.select(
        "carried.*",
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("repeated_spans"),
    )


def with_kept_bytes(docs_with_spans: DataFrame) -> DataFrame:
    """Add ``kept_bytes``, the bytes of ``text`` outside ``repeated_spans``. A span may split a multi-byte character."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
        return (
            (b"".join(parts),) for parts in map(_slices_outside_spans, texts, spans)
        )

    return with_arrow_columns(
        docs_with_spans,
        "kept_bytes binary",
        remove_spans,
        bytes_of("text"),
        F.col("repeated_spans"),
    )


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``, preserving all other columns.

    A partially removed multi-byte character is dropped entirely. Documents left with no text are dropped, while texts
    that were already null or empty pass through unchanged.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
        return (
            ("".join(part.decode(errors="ignore") for part in parts),)
            for parts in map(_slices_outside_spans, texts, spans)
        )

    docs_with_spans = with_repeated_spans(
        docs.select("doc_id", "text", carried(docs, "text")), length
    )
    deduped = with_arrow_columns(
        docs_with_spans,
        "kept string",
        remove_spans,
        bytes_of("text"),
        F.col("repeated_spans"),
    )
    is_unchanged = F.size("repeated_spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept")).alias("text")
    columns = [
        text if name.lower() == "text" else F.col("carried")[name].alias(name)
        for name in docs.columns
    ]
    return deduped.filter(is_unchanged | (F.col("kept") != "")).select(*columns)


def _find_candidate_spans(
    texts: DataFrame, length: int, cleanup: ExitStack
) -> DataFrame:
    """Return each document's sorted spans whose anchor occurs at least twice, omitting documents that have none."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *values in stretches(*byte_buffer(batch["text"]), length):
                yield pa.record_batch(
                    {
                        **_take_document_keys(batch, rows),
                        **dict(zip(AnchorSpans._fields[1:], values)),
                    }
                )

    with ExitStack() as local_cleanup:
        schema = "id_key long, text_key long, start long, strings long, anchor long, periodic boolean"
        spans = materialize_stage(
            texts.mapInArrow(extract_spans, schema), local_cleanup
        )
        counts = spans.groupBy("anchor").agg(
            F.sum(1 + F.col("periodic").cast("int")).alias("copies")
        )
        # Materialize the counts to free their shuffle first, and so the join sorts on one key but can still split a
        # skewed anchor.
        candidates = spans.join(
            materialize_stage(counts.filter(F.col("copies") > 1), local_cleanup),
            "anchor",
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "strings", "anchor", "copies"))
        )
        return materialize_stage(
            candidates.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("stretches")),
            cleanup,
        )


def _index_shards(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the candidate spans of sorted documents, yielding each shard's local duplicates and sorted runs."""
    for batch in batches:
        data, offsets = byte_buffer(batch["text"])
        rows = np.repeat(np.arange(len(batch)), batch["stretches"].value_lengths())
        starts, counts, anchors, copies = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        # Duplicate rows may split the same document differently, so assign each substring to its first span.
        buffer_ends = offsets[rows] + starts + counts
        buffer_starts = np.maximum(
            buffer_ends - counts, np.append(0, np.maximum.accumulate(buffer_ends)[:-1])
        )
        starts = buffer_starts - offsets[rows]
        counts = buffer_ends - buffer_starts

        non_empty = np.flatnonzero(counts > 0)
        shard_ids = (
            np.cumsum(
                _non_overlapping_sizes(
                    buffer_starts[non_empty], counts[non_empty], length
                )
            )
            // shard_bytes
        )
        for shard in np.split(non_empty, np.flatnonzero(changes(shard_ids))[1:]):
            sizes = _non_overlapping_sizes(buffer_starts[shard], counts[shard], length)
            positions = concat_ranges(sizes_to_offsets(sizes)[:-1], counts[shard])
            first_indices = first_occurrences(
                data[concat_ranges(buffer_starts[shard], sizes)], positions, length
            )

            span_ids = np.repeat(shard, counts[shard])
            span_offsets = concat_ranges(np.zeros_like(shard), counts[shard])
            duplicates = np.delete(np.arange(len(positions)), first_indices)
            yield _build_span_batch(
                batch,
                rows[span_ids[duplicates]],
                starts[span_ids[duplicates]] + span_offsets[duplicates],
                length,
            )

            by_span = first_indices[
                np.sort(span_ids[first_indices] << 32 | np.arange(len(first_indices)))
                & 0xFFFFFFFF
            ]
            runs, run_sizes = np.unique(span_ids[by_span], return_counts=True)
            text = _take_byte_slices(
                data, buffer_starts[runs], counts[runs] + length - 1
            )
            order = binary_array(span_offsets[by_span].astype(np.uint8), run_sizes)
            yield _build_match_batch(
                batch,
                rows[runs],
                starts[runs],
                anchor=anchors[runs],
                copies=copies[runs],
                text=text,
                order=order,
            )


def _non_overlapping_sizes(
    starts: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the number of bytes each span adds to a shard, excluding any overlap with the next span."""
    return np.minimum(
        counts + length - 1, np.diff(starts, append=np.iinfo(np.int64).max)
    )


def _merge_runs(
    length: int, runs_per_merge: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each group's ordered runs, yielding duplicate spans and substrings still to be compared across groups."""
    for batch in _rebatch_by_group(batches):
        (data, offsets), (run_offsets, bounds) = byte_buffer(
            batch["text"]
        ), byte_buffer(batch["order"])
        runs = np.repeat(np.arange(len(batch)), np.diff(bounds))
        positions = offsets[runs] + run_offsets
        shift = batch["start"].to_numpy() - offsets[:-1]
        is_duplicate = found_in_earlier_run(
            data, positions, runs, _is_group_start(batch), length
        )
        yield _build_span_batch(
            batch,
            runs[is_duplicate],
            np.sort(positions[is_duplicate]) + shift[runs[is_duplicate]],
            length,
        )

        copies = batch["copies"].to_numpy()
        is_unresolved = ~is_duplicate & (copies > runs_per_merge)[runs]
        rows = runs[is_unresolved]
        positions = positions[is_unresolved]
        ones = np.ones(is_unresolved.sum(), np.int64)
        text = _take_byte_slices(data, positions, length * ones)
        order = binary_array(np.zeros(len(rows), np.uint8), ones)
        yield _build_match_batch(
            batch,
            rows,
            positions + shift[rows],
            copies=copies[rows],
            text=text,
            order=order,
        )


def _is_group_start(runs: pa.RecordBatch) -> np.ndarray:
    return changes(runs["anchor"].to_numpy()) | changes(runs["salt"].to_numpy())


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], batch_size: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Rebatch runs to about ``batch_size`` rows without splitting a group across batches."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(offset, batch_size)])
            last_group_start = np.flatnonzero(_is_group_start(combined))[-1]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def _build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Collapse duplicate substrings at consecutive offsets into spans. Input must be sorted by row and start."""
    first_indices = np.flatnonzero(
        changes(rows) | changes(starts - np.arange(len(starts)))
    )
    ends = (
        starts[first_indices] + np.diff(first_indices, append=len(starts)) + length - 1
    )
    return _build_match_batch(
        batch, rows[first_indices], starts[first_indices], end=ends
    )


def _build_match_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    **columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    null_longs = pa.nulls(len(rows), pa.int64())
    null_bytes = pa.nulls(len(rows), pa.binary())
    defaults = {
        "end": null_longs,
        "anchor": null_longs,
        "copies": null_longs,
        "text": null_bytes,
        "order": null_bytes,
    }
    return pa.record_batch(
        {**_take_document_keys(batch, rows), "start": starts, **defaults, **columns}
    )


def _take_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY}


def _take_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return binary_array(data[concat_ranges(starts, sizes)], sizes)


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. They come from fixed-length substrings, so none are nested."""
    grouped = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found")
    )

    def has_gap_after(i: Column) -> Column:
        return F.coalesce(
            F.get("found", i)["end"] < F.get("found", i + 1)["start"], F.lit(True)
        )

    starts = F.filter("found", lambda _, i: has_gap_after(i - 1))["start"]
    ends = F.filter("found", lambda _, i: has_gap_after(i))["end"]
    return grouped.select(
        *DOCUMENT_KEY, F.arrays_zip(starts, ends).cast(_SPANS_SCHEMA).alias("spans")
    )


def _slices_outside_spans(text: pa.Scalar, spans: pa.Scalar) -> list[bytes]:
    data = text.as_py()
    bounds = [
        0,
        *(offset for span in spans.as_py() for offset in (span["start"], span["end"])),
        len(data),
    ]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
