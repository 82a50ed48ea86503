"""Exact word-level substring deduplication using prefix-partitioned suffix trees.

1. Index only the first of any identical texts, since every window in the others is a repeat. A window's anchor is the
   minimum hash of its word n-grams. A suffix with a unique anchor cannot descend from a deep internal node, so it is
   excluded from the trees.
2. Each task builds a tree per block of local suffixes. First occurrences move on to the next stage as *passages*.
3. Partition the passages' suffixes by variable-length prefix into groups that fit in memory.
4. Build each group's subtree and read the maximal repeats from its deep internal nodes. Groups are processed in
   multiple passes (waves) to keep the on-disk shuffle about the size of the input text.
5. Salt windows that are too frequent for one group, then compare the salted groups' first occurrences in a final pass.

Whole texts are compared by SHA-256. Other hashes are used only for partitioning and pruning; the trees compare the
actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from redeemark.llm.batches import (
    binary_array,
    byte_buffer,
    bytes_of,
    changes,
    pieces,
    concat_ranges,
    with_arrow_columns,
)
from redeemark.llm.prefixes import assign_prefixes, plan_prefixes
from redeemark.llm.suffix_trees import NO_WORD, build_subtrees, find_full_depth_repeats
from redeemark.llm.tables import DOCUMENT_KEY, carried, document_key, materialize_stage
from redeemark.llm.words import BLOCK_BYTES, HASH_MULTIPLIER, Words, iter_word_blocks
from redeemark.operators.joins import lookup, stack

_POSITION_KEY = [*DOCUMENT_KEY, "start"]

# A null ``text`` marks the window at that position as a repeat. Otherwise, ``text`` holds one or more consecutive
# unresolved windows, with one word of context on each side.
_MATCH_SCHEMA = "id_key long, text_key long, start long, text binary"
# A ``salt`` of 0 means the group is unsalted and contains every suffix with its prefix.
_SUFFIX_SCHEMA = f"{_MATCH_SCHEMA}, prefix long, salt long"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Sentinel context word for both ends of a passage, including its trailing space. Real words never contain a tab.
_BOUNDARY_MARKER = b"\t "

_SUFFIXES_AT_ONCE = 1 << 14

# Approximate fraction of the suffix bytes that remains after shuffle compression.
_COMPRESSION_RATIO = 0.7


def with_repeated_words(
    docs: DataFrame, window: int = 20, group_suffixes: int = 1 << 12
) -> DataFrame:
    """Add ``repeated_words``: the maximal word ranges covered by ``window``-word sequences that also occur earlier.

    The whole ``text`` is split on ASCII whitespace, and words are indexed from 0. An earlier occurrence starts in a
    document with a smaller ``doc_id`` or at a lower position in the same document. Windows are matched against the
    original input, may overlap and never cross documents. Null, empty and short texts have no ranges, and empty input
    produces no rows. Null and duplicate ids are ordered by ``document_key``, so duplicate rows count as one document
    and get the same ranges. A very long text stays in one row and is processed in blocks. All rows are preserved, and
    any existing ``repeated_words`` column is replaced.

    ``group_suffixes`` sets the subtree size and does not affect the result.
    """
    if window < 1 or group_suffixes < 2:
        raise ValueError(
            "Windows need at least one word, and groups at least two suffixes."
        )
    texts = docs.select(*document_key(), bytes_of("text").alias("text"))
    with ExitStack() as cleanup:
        candidates, text_bytes = _find_candidate_spans(texts, window, cleanup)
        matches = [
            materialize_stage(
                texts.join(candidates, DOCUMENT_KEY).mapInArrow(
                    partial(_deduplicate_within_blocks, window), _MATCH_SCHEMA
                ),
                cleanup,
            )
        ]
        passages = matches[0].filter(F.col("text").isNotNull())
        waves = _split_suffix_passes(passages, window, group_suffixes, text_bytes)
        wave_results = [
            materialize_stage(_find_group_repeats(suffixes, window), cleanup)
            for suffixes in waves
        ]
        unresolved = (
            stack(wave_results)
            .filter(F.col("text").isNotNull())
            .withColumn("salt", F.lit(0).cast("long"))
        )
        matches += [*wave_results, _find_group_repeats(unresolved, window)]
        spans = materialize_stage(
            _merge_repeated_windows(
                stack(matches).filter(F.col("text").isNull()), window
            )
        )
    annotated_docs = docs.select(*document_key(), carried(docs, "repeated_words")).join(
        spans, DOCUMENT_KEY, "left"
    )
    return annotated_docs.select(
        "carried.*",
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("repeated_words"),
    )


def with_kept_text(annotated_docs: DataFrame, single_spaces: bool = False) -> DataFrame:
    """Add ``n_words`` and ``kept_text``, which is ``text`` without ``repeated_words`` and their trailing whitespace.

    Other whitespace is preserved unless ``single_spaces`` is set, which joins the remaining words with single spaces.
    Null text is treated as empty, and existing columns with either name are replaced.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
        for text, repeated_spans in zip(
            (scalar.as_py() for scalar in texts), spans.to_pylist()
        ):
            values = np.frombuffer(b" " + text, np.uint8)
            is_space = (values == ord(" ")) | (
                values - ord("\t") <= ord("\r") - ord("\t")
            )
            starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
            bounds = [
                0,
                *(
                    starts[word_index]
                    for span in repeated_spans
                    for word_index in span.values()
                ),
                len(text),
            ]
            kept_text = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            normalized_chunks = filter(
                None, (b" ".join(chunk.split()) for chunk in pieces(kept_text))
            )
            yield len(starts) - 1, (
                b" ".join(normalized_chunks) if single_spaces else kept_text
            )

    deduplicated = with_arrow_columns(
        annotated_docs,
        "n_words long, kept_text binary",
        remove_spans,
        bytes_of("text"),
        F.col("repeated_words"),
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_candidate_spans(
    texts: DataFrame, window: int, until: ExitStack
) -> tuple[DataFrame, int]:
    """Return the candidate documents and the total size of all input text in bytes.

    A candidate is an exact duplicate of an earlier document or has spans (``stretches``) whose anchor occurs elsewhere.
    """
    observation = Observation()
    with ExitStack() as cleanup:
        observed_texts = texts.observe(
            observation, F.sum(F.length("text")).alias("bytes")
        )
        schema = "id_key long, text_key long, start long, windows long, anchor long"
        anchor_spans = materialize_stage(
            observed_texts.mapInArrow(partial(_compute_anchor_spans, window), schema),
            cleanup,
        )
        position_hash = F.xxhash64("text_key", "start")
        anchors = anchor_spans.groupBy("anchor").agg(
            (F.min(position_hash) < F.max(position_hash)).alias("recurs")
        )
        recurring_spans = anchor_spans.join(
            materialize_stage(anchors.filter("recurs").select("anchor"), cleanup),
            "anchor",
            "semi",
        )
        by_document = stack(
            [recurring_spans, _find_exact_duplicates(texts, cleanup)]
        ).groupBy(*DOCUMENT_KEY)
        sorted_spans = F.sort_array(
            F.collect_set(F.when(F.col("windows") > 0, F.struct("start", "windows")))
        )
        candidates = materialize_stage(
            by_document.agg(
                sorted_spans.alias("stretches"),
                F.bool_or(F.isnull("windows")).alias("is_copy"),
            ),
            until,
        )
    return candidates, observation.get["bytes"] or 0


def _find_exact_duplicates(texts: DataFrame, until: ExitStack) -> DataFrame:
    digests = materialize_stage(
        texts.select(
            F.struct(*DOCUMENT_KEY).alias("key"), F.sha2("text", 256).alias("digest")
        ),
        until,
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("earliest"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        lookup(digests, groups, ["digest"], "inner")
        .filter(F.col("key") > F.col("earliest"))
        .select("key.*")
    )


def _compute_anchor_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of consecutive windows that share an anchor position.

    Identical windows never fall in the same span, because their anchors are at different positions.
    """
    ngram_size = max(window // 4, 1)
    for batch in batches:
        for block in iter_word_blocks(batch["text"], window - 1):
            segments, starts = block.windows(window)
            if not len(starts):
                continue
            ngram_hashes = word_hashes = block.words.hashes()
            for offset in range(1, ngram_size):
                ngram_hashes = (
                    ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
                )
            anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]
            span_starts = np.flatnonzero(
                changes(segments)
                | changes(anchors)
                | np.roll(ngram_hashes[starts] == anchors, 1)
            )
            positions = _take_positions(
                batch,
                block.rows[segments[span_starts]],
                block.places(segments[span_starts], starts[span_starts]),
            )
            yield pa.record_batch(
                {
                    **positions,
                    "windows": np.diff(span_starts, append=len(starts)),
                    "anchor": anchors[span_starts],
                }
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _deduplicate_within_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within each block of candidate documents, and the remaining candidate windows as passages."""
    for batch in batches:
        span_starts, window_counts = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        packed_starts = (
            np.repeat(np.arange(len(batch)), batch["stretches"].value_lengths()) << 32
            | span_starts
        )
        span_bounds = np.column_stack(
            [packed_starts, packed_starts + window_counts]
        ).ravel()
        for block in iter_word_blocks(batch["text"], window - 1):
            segments, starts = block.windows(window)
            rows = block.rows[segments]
            word_indices = block.places(segments, starts)
            is_duplicate = batch["is_copy"].to_numpy(zero_copy_only=False)[rows]
            is_covering = is_duplicate & (
                (word_indices % window == 0) | np.roll(changes(segments), -1)
            )
            yield _to_repeat_batch(
                pa.record_batch(
                    _take_positions(batch, rows[is_covering], word_indices[is_covering])
                )
            )
            is_candidate = ~is_duplicate & (
                np.searchsorted(span_bounds, rows << 32 | word_indices, "right") % 2
                == 1
            )
            segments = segments[is_candidate]
            starts = starts[is_candidate]
            suffixes = pa.record_batch(
                _take_positions(batch, rows[is_candidate], word_indices[is_candidate])
            )

            symbols = np.append(block.words.coded().indices.to_numpy(), NO_WORD)
            before = np.where(
                starts > block.bounds[segments], symbols[starts - 1], NO_WORD
            )
            after = np.where(
                starts + window < block.bounds[segments + 1],
                symbols[starts + window],
                NO_WORD,
            )
            repeat_rows, first_rows = _find_repeats(
                suffixes, symbols, starts, np.zeros_like(starts), before, after, window
            )
            yield _to_repeat_batch(suffixes.take(repeat_rows))

            run_starts = np.flatnonzero(
                changes(segments[first_rows])
                | changes(starts[first_rows] - np.arange(len(first_rows)))
            )
            first_words = starts[first_rows[run_starts]]
            word_counts = np.diff(run_starts, append=len(first_rows)) + window - 1
            byte_starts = block.words.offsets[first_words]
            byte_ends = block.words.offsets[first_words + word_counts]
            passages = binary_array(
                block.words.data[concat_ranges(byte_starts, byte_ends - byte_starts)],
                byte_ends - byte_starts,
            )
            padded_passages = pc.binary_join_element_wise(
                _BOUNDARY_MARKER, passages, _BOUNDARY_MARKER, b""
            )
            yield suffixes.take(first_rows[run_starts]).append_column(
                "text", padded_passages
            )


def _to_repeat_batch(positions: pa.RecordBatch) -> pa.RecordBatch:
    return positions.append_column("text", pa.nulls(len(positions), pa.binary()))


def _find_repeats(
    suffixes: pa.RecordBatch,
    symbols: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtrees and return row indices of windows covering all repeats, and sorted first-occurrence indices.

    For each maximal repeat, only the first and last windows are returned, plus enough in between to leave no gaps.
    """
    position_columns = [suffixes[name].to_numpy() for name in _POSITION_KEY]
    order = np.lexsort(position_columns[::-1])
    order = order[
        np.logical_or.reduce([changes(values[order]) for values in position_columns])
    ]
    trees = build_subtrees(symbols, starts[order], groups[order], window)
    repeats = find_full_depth_repeats(trees, window, before[order], after[order])
    rows = order[repeats.suffixes]
    is_covering = (
        repeats.left_maximal
        | repeats.right_maximal
        | (position_columns[-1][rows] % window == 0)
    )
    return rows[is_covering], np.sort(np.delete(order, repeats.suffixes))


def _split_suffix_passes(
    passages: DataFrame, window: int, group_suffixes: int, text_bytes: int
) -> list[DataFrame]:
    """Split the passages' suffixes into one DataFrame per wave, keeping each group within a single wave."""

    def read_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (words.hashes(), starts)
            for _, words, starts in _passage_suffixes(batches, window)
        )

    passage_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    # A word and its trailing space take at least two bytes.
    plan = plan_prefixes(
        passages, read_suffixes, passage_bytes // 2, group_suffixes, window
    )
    waves = max(
        math.ceil(
            _COMPRESSION_RATIO
            * passage_bytes
            * window
            / max(text_bytes, 256 * BLOCK_BYTES)
        ),
        1,
    )
    return [
        passages.mapInArrow(
            partial(_partition_suffixes, window, plan, wave, waves), _SUFFIX_SCHEMA
        )
        for wave in range(waves)
    ]


def _passage_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[dict[str, np.ndarray], Words, np.ndarray]]:
    """For each block of passages, yield the suffix position keys, the words, and each suffix's offset into them."""
    for input_batch in batches:
        block_starts = np.flatnonzero(
            changes(byte_buffer(input_batch["text"])[1][:-1] // BLOCK_BYTES)
        )
        for batch in map(
            input_batch.slice,
            block_starts,
            np.diff(block_starts, append=len(input_batch)),
        ):
            data, offsets = byte_buffer(batch["text"])
            words = Words.of(data)
            bounds = np.searchsorted(words.offsets, offsets)
            counts = np.diff(bounds) - window - 1
            rows = np.repeat(np.arange(len(batch)), counts)
            word_indices = concat_ranges(batch["start"].to_numpy(), counts)
            yield _take_positions(batch, rows, word_indices), words, concat_ranges(
                bounds[:-1] + 1, counts
            )


def _partition_suffixes(
    window: int,
    plan: Sequence[Broadcast],
    wave: int,
    waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for positions, words, starts in _passage_suffixes(batches, window):
        hashes = words.hashes()
        prefixes, groups = assign_prefixes(hashes, starts, plan, window)
        salts = np.where(
            groups > 1,
            ((starts + positions["id_key"]) * HASH_MULTIPLIER >> 24) % groups + 1,
            0,
        )
        in_wave = prefixes % waves == wave
        suffixes = {name: values[in_wave] for name, values in positions.items()}
        text = words.runs(starts[in_wave] - 1, window + 2)
        yield pa.record_batch(
            {
                **suffixes,
                "text": text,
                "prefix": prefixes[in_wave],
                "salt": salts[in_wave],
            }
        )


def _find_group_repeats(suffixes: DataFrame, window: int) -> DataFrame:
    """Return the repeats within each group, plus the first occurrences in salted groups, which need a final pass."""

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            encoded = Words.of(byte_buffer(batch["text"])[0]).coded()
            symbols = encoded.indices.to_numpy()
            symbols = np.where(
                symbols == encoded.dictionary.index(_BOUNDARY_MARKER).as_py(),
                NO_WORD,
                symbols,
            )
            starts = np.arange(len(batch)) * (window + 2) + 1
            groups = np.cumsum(_is_group_start(batch))
            before = symbols[starts - 1]
            after = symbols[starts + window]
            repeat_rows, first_rows = _find_repeats(
                batch, symbols, starts, groups, before, after, window
            )
            yield batch.take(repeat_rows).set_column(
                len(_POSITION_KEY), "text", pa.nulls(len(repeat_rows), pa.binary())
            )
            yield batch.take(first_rows[batch["salt"].to_numpy()[first_rows] > 0])

    return (
        suffixes.repartition("prefix", "salt")
        .sortWithinPartitions("prefix", "salt")
        .mapInArrow(find_partition_repeats, _SUFFIX_SCHEMA)
    )


def _is_group_start(suffixes: pa.RecordBatch) -> np.ndarray:
    return changes(suffixes["prefix"].to_numpy()) | changes(suffixes["salt"].to_numpy())


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the suffixes so that no group is split across batches."""
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= _SUFFIXES_AT_ONCE:
            if group_starts := np.flatnonzero(
                _is_group_start(pa.concat_batches([buffer[-1][-1:], batch]))[1:]
            ).tolist():
                yield pa.concat_batches([*buffer, batch.slice(0, group_starts[0])])
                buffer, batch = [], batch.slice(group_starts[0])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _take_positions(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        **{name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY},
        "start": starts,
    }


def _merge_repeated_windows(repeats: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent repeated windows into spans."""
    starts_by_document = repeats.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("found")
    )

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(
            F.get("found", index) + window < F.get("found", index + 1), F.lit(True)
        )

    starts = F.filter("found", lambda _, index: has_gap_after(index - 1))
    ends = F.transform(
        F.filter("found", lambda _, index: has_gap_after(index)),
        lambda start: start + window,
    )
    return starts_by_document.select(
        *DOCUMENT_KEY, F.arrays_zip(starts, ends).cast(_SPANS_SCHEMA).alias("spans")
    )
