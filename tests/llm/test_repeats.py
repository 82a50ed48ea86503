import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redeemark.llm.anchors import MAX_SPAN_WINDOWS, stretches
from redeemark.llm.jobs import repeated_passages
from redeemark.llm.repeats import remove_repeated_spans, with_repeated_spans
from redeemark.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, text string"
REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 40]),
    min_size=1,
    max_size=40,
).map(b"".join)


def assert_spans_match_brute_force(spark, docs, length, **limits):
    actual = with_repeated_spans(
        table(spark, COLUMNS, docs), length, **limits
    ).collect()
    expected = brute_force.repeated_spans(docs, length)
    assert len(actual) == len(docs)
    assert {
        (row.doc_id, row.text): list(map(tuple, row.repeated_spans)) for row in actual
    } == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 120))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(), min_size=1, max_size=4),
    st.integers(1, 100),
)
def test_spans_cover_each_window_once_and_equal_windows_share_an_anchor(texts, length):
    offsets = np.cumsum([0, *map(len, texts)])
    covered_positions = []
    anchors = {}
    for spans in stretches(np.frombuffer(b"".join(texts), np.uint8), offsets, length):
        for row, start, count, anchor, is_periodic in zip(*spans):
            windows = [
                texts[row][pos : pos + length] for pos in range(start, start + count)
            ]
            assert count <= MAX_SPAN_WINDOWS and (
                is_periodic or len(set(windows)) == count
            )
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            covered_positions += [(row, pos) for pos in range(start, start + count)]
    assert covered_positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


def test_job_matches_brute_force(spark, odd_corpus):
    expected = brute_force.find_repeated_passages(
        read_rows(odd_corpus, "documents", "doc_id", "text")
    )
    assert sum(row[2] > 0 for row in expected) > 20
    assert_same_rows(repeated_passages(spark, odd_corpus), expected)


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "runs_per_merge": 6}])
def test_detects_frequent_passage_in_varying_contexts(spark, limits):
    rng = random.Random(0)
    passage = generate_text(0, 60)
    docs = [
        (
            rng.randrange(10**6),
            generate_text(seed, 3, "ab")
            + passage[rng.randrange(40) :]
            + generate_text(-seed, 3, "ab"),
        )
        for seed in range(90)
    ]
    assert_spans_match_brute_force(spark, docs, 100, **limits)


def test_detects_short_repeats_over_binary_alphabet_across_many_shards(spark):
    rng = random.Random(1)
    docs = [
        (rng.randrange(40), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(60)
    ]
    assert_spans_match_brute_force(
        spark, docs + docs[:5], 12, shard_bytes=150, runs_per_merge=40
    )


def test_removal_requires_min_length_and_preserves_valid_utf8(spark):
    shared_text = generate_text(5, 40, "abc")[:99]
    docs = [
        (1, f"1{shared_text}é"),
        (2, f"2{shared_text}2"),
        (3, f"3{shared_text}è!"),
        (4, f"1{shared_text}é"),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, COLUMNS, docs), "repeated_spans", "kept", "spans"
    )
    result_df = remove_repeated_spans(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [docs[0], docs[1], (3, "3!"), (5, None), (6, "")],
    )
    assert_conflicting_columns_preserved(result_df, "repeated_spans", "kept", "spans")
