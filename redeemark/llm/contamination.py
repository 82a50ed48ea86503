"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Questions and answers are normalised and split into sliding windows of words. A single automaton over word ids indexes
all windows, so each document is scanned once regardless of the number of items, with no shuffle or materialisation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.llm.automaton import UNKNOWN, Automaton
from redeemark.llm.batches import (
    broadcast,
    bytes_of,
    changes,
    sizes_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from redeemark.llm.tables import carried
from redeemark.llm.words import LOWER_ALPHANUMERIC, WordBlock, Words, iter_word_blocks

# Limit on the total broadcast size. The index is about 25 times the size of the benchmark text.
MAX_INDEX_BYTES = 1 << 30

_WORD = re.compile(b"[^ ]+")
_HITS_SCHEMA = "array<struct<first_word: long, words: long, start: long, end: long>>"


class _BenchmarkIndex(NamedTuple):
    """Benchmark vocabulary, automaton and window-to-item mapping (``owner_bounds`` holds offsets into ``owners``)."""

    words: pa.Array
    automaton: Automaton
    owner_bounds: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array


def with_benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_columns: Sequence[str] = ("text",),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Scan the full ``text`` for benchmark windows and add ``n_words``, ``hits`` and the sorted matching ``item_ids``.

    A window is ``window_words`` consecutive words from one of an item's ``item_columns``, or the whole value if it is
    shorter. Matching ignores ASCII case and punctuation. Each hit is a maximal run of matched words: it covers
    ``words`` words starting at ``first_word``, and code points ``start`` to ``end`` of the original text.

    Null texts have zero words, and items without words produce no windows. Rows sharing an ``item_id`` count as one
    item; items with a null id produce hits but are omitted from ``item_ids``. Very long texts are scanned in blocks.
    All rows are preserved: empty ``docs`` gives an empty result, and empty ``items`` gives no hits. Existing columns
    with the output names are overwritten.

    Raises ``ValueError`` if the automaton, vocabulary and ids together exceed ``index_bytes``.
    """
    broadcast_index = broadcast(
        docs.sparkSession, _build_index(items, item_columns, window_words, index_bytes)
    )

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        index = broadcast_index.value
        n_words = np.zeros(len(texts), np.int64)
        matches = defaultdict(list)
        for block in iter_word_blocks(texts, window_words - 1, LOWER_ALPHANUMERIC):
            np.add.at(n_words, block.rows, np.diff(block.bounds) - block.shared)
            for row, row_matches in _find_matches(index, block):
                matches[row].append(row_matches)
        for row, count in enumerate(n_words.tolist()):
            yield count, *(
                _merge_matches(index, texts[row].as_py(), *np.hstack(matches[row]))
                if row in matches
                else ([], [])
            )

    return with_arrow_columns(
        docs,
        f"n_words long, hits {_HITS_SCHEMA}, item_ids array<string>",
        scan_batch,
        bytes_of("text"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Drop the rows in which :func:`with_benchmark_hits` finds a hit and return the rest unchanged."""
    scanned = with_benchmark_hits(
        docs.select("text", carried(docs)), items, window_words, item_columns
    )
    return scanned.filter(F.size("hits") == 0).select("carried.*")


def _build_index(
    items: DataFrame, columns: Sequence[str], window_words: int, max_bytes: int
) -> _BenchmarkIndex:
    def check_size(n_bytes: int) -> None:
        if n_bytes > max_bytes:
            raise ValueError(
                f"The benchmark needs about {n_bytes:,} bytes, but index_bytes allows {max_bytes:,}."
            )

    item_texts = items.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(bytes_of, columns))).alias("text"),
    )
    check_size(
        item_texts.agg(
            F.sum(F.length("text") + F.length(bytes_of("item_id")) + 8)
        ).first()[0]
        or 0
    )
    item_ids, texts = (
        column.combine_chunks() for column in item_texts.toArrow().columns
    )
    normalised = [
        b" ".join([*text.as_py().translate(LOWER_ALPHANUMERIC).split(), b""])
        for text in texts
    ]
    word_counts = np.array([text.count(b" ") for text in normalised], np.int64)
    window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    window_lengths = np.repeat(np.minimum(word_counts, window_words), window_counts)
    check_size(16 * int(window_lengths.sum()))

    encoded = Words.of(np.frombuffer(b"".join(normalised), np.uint8)).coded()
    window_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts)
    automaton = Automaton(
        encoded.indices.to_numpy() + 1,
        window_starts,
        window_lengths,
        len(encoded.dictionary),
    )
    item_indices = np.repeat(np.arange(len(item_ids), dtype=np.int32), window_counts)[
        np.argsort(automaton.numbers)
    ]
    index = _BenchmarkIndex(
        encoded.dictionary,
        automaton,
        sizes_to_offsets(np.bincount(automaton.numbers)),
        item_indices,
        item_ids,
    )
    check_size(sum(part.nbytes for part in index))
    return index


def _find_matches(
    index: _BenchmarkIndex, block: WordBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matching row with the exclusive end word index and the window id of each of its matches."""
    encoded = block.words.coded()
    block_word_ids = (
        pc.index_in(index.words, encoded.dictionary).fill_null(-1).to_numpy()
    )
    symbols = np.full(len(encoded.dictionary) + 1, UNKNOWN)
    symbols[block_word_ids] = np.arange(len(block_word_ids)) + 1
    # Prefix each segment with an UNKNOWN sentinel so that matches cannot cross document boundaries.
    sequence = np.insert(
        symbols[encoded.indices.to_numpy()], block.bounds[:-1], UNKNOWN
    )
    for last_positions, window_ids in index.automaton.matches(sequence):
        segments = (
            np.searchsorted(block.bounds + np.arange(len(block.bounds)), last_positions)
            - 1
        )
        matches = np.stack(
            [block.places(segments, last_positions - segments), window_ids]
        )
        group_starts = np.flatnonzero(changes(segments))
        yield from zip(
            block.rows[segments[group_starts]].tolist(),
            np.hsplit(matches, group_starts[1:]),
        )


def _merge_matches(
    index: _BenchmarkIndex, text: bytes, ends: np.ndarray, window_ids: np.ndarray
) -> tuple[list[dict], list[str]]:
    """Merge overlapping and adjacent matches into spans, and return them with the sorted ids of the matched items."""
    end_counts = np.bincount(ends)
    covered = (
        np.cumsum(
            np.bincount(
                ends - index.automaton.sizes[window_ids], minlength=len(end_counts)
            )
            - end_counts
        )
        > 0
    )
    word_spans = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
    unique_windows = np.unique(window_ids)
    item_starts = index.owner_bounds[unique_windows]
    item_ends = index.owner_bounds[unique_windows + 1]
    item_ids = (
        index.item_ids.take(
            index.owners[concat_ranges(item_starts, item_ends - item_starts)]
        )
        .unique()
        .drop_null()
    )
    return _to_char_spans(text, word_spans), sorted(item_ids.to_pylist())


def _to_char_spans(text: bytes, word_spans: list[list[int]]) -> list[dict]:
    """Map word spans to code point offsets in the original text."""
    words, byte_offsets, words_read = (
        _WORD.finditer(text.translate(LOWER_ALPHANUMERIC)),
        [],
        0,
    )
    for start, end in word_spans:
        first_word = next(islice(words, start - words_read, None))
        last_word = (
            next(islice(words, end - start - 2, None))
            if end - start > 1
            else first_word
        )
        byte_offsets += [first_word.start(), last_word.end()]
        words_read = end
    char_offsets = np.cumsum(
        [
            len(text[low:high].decode(errors="replace"))
            for low, high in zip([0, *byte_offsets], byte_offsets)
        ]
    )
    return [
        {
            "first_word": start,
            "words": end - start,
            "start": start_char,
            "end": end_char,
        }
        for (start, end), (start_char, end_char) in zip(
            word_spans, char_offsets.reshape(-1, 2).tolist()
        )
    ]
