import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redeemark.llm import substrings
from redeemark.llm.jobs import repeated_word_windows
from redeemark.llm.prefixes import assign_prefixes, plan_prefixes
from redeemark.llm.substrings import with_kept_text, with_repeated_words
from redeemark.llm.suffix_trees import NO_WORD, build_subtrees, find_full_depth_repeats
from redeemark.llm.words import iter_word_blocks
from redeemark.statements import statement
from tests.comparison import assert_same_rows
from tests.llm.brute_force import document_order, sha256
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.plans import configured

DOC_COLUMNS = "doc_id long, text string"


def reference_spans(docs, window):
    seen, spans = set(), {}
    for doc in sorted(set(docs), key=document_order):
        words = tuple((doc[1] or "").encode().split())
        removal_mask = bytearray(len(words))
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(words[start : start + window])
        spans[doc] = [match.span() for match in re.finditer(b"x+", removal_mask)]
    return [(doc[0], spans[doc]) for doc in docs]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 5))
def test_subtree_nodes_and_maximal_repeats_match_naive_trie(text, height):
    symbols = np.array([*text, NO_WORD])
    starts = np.arange(max(len(text) - height + 1, 0))
    trees = build_subtrees(symbols, starts, symbols[starts], height)
    trie = defaultdict(list)
    for start in starts:
        for depth in range(1, height + 1):
            trie[tuple(text[start : start + depth])].append(start)
    children = {
        path: {
            text[pos + len(path)] if len(path) < height else pos for pos in trie[path]
        }
        for path in trie
    }
    actual = [
        (depth, sorted(trees.leaves[first_leaf : first_leaf + size]))
        for depth, first_leaf, size in zip(*trees[1:])
    ]
    assert sorted(actual) == sorted(
        (len(path), leaves) for path, leaves in trie.items() if len(children[path]) > 1
    )

    def is_first_occurrence(low, high):
        return (
            low < 0
            or high > len(text)
            or all(text[pos:][: high - low] != text[low:high] for pos in range(low))
        )

    repeats = find_full_depth_repeats(
        trees, height, symbols[starts - 1], symbols[starts + height]
    )
    repeat_starts = [
        pos for pos in starts if not is_first_occurrence(pos, pos + height)
    ]
    assert sorted(zip(*repeats)) == [
        (
            pos,
            is_first_occurrence(pos - 1, pos + height),
            is_first_occurrence(pos, pos + height + 1),
        )
        for pos in repeat_starts
    ]


def test_prefixes_extend_until_groups_fit_size_limit(spark):
    def read_suffixes(batches):
        blocks = (
            block for batch in batches for block in iter_word_blocks(batch["text"], 5)
        )
        return ((block.words.hashes(), block.windows(6)[1]) for block in blocks)

    texts = [
        f"the {generate_text(seed, 1, 'ab')} of the {generate_text(seed, 9)}".encode()
        for seed in range(300)
    ] + [b"la " * 105]
    plan = plan_prefixes(
        table(spark, "text binary", zip(texts)), read_suffixes, 2500, 20, 6
    )
    assert [level.value.length for level in plan] == [1, 2, 4, 6]
    prefixes, groups = assign_prefixes(
        *next(read_suffixes([{"text": pa.array(texts)}])), plan, 6
    )
    assert np.unique(prefixes[groups == 1], return_counts=True)[1].max() <= 20
    assert groups[groups > 1].tolist() == [5] * 100


def test_job_matches_brute_force(spark, odd_corpus):
    docs = read_rows(odd_corpus, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), (_, spans) in zip(docs, reference_spans(docs, 20)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        retained_words = [
            word
            for pos, word in enumerate(words)
            if not any(start <= pos < end for start, end in spans)
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(retained_words),
                sha256(" ".join(retained_words)),
            )
        )
    assert sum(0 < row[2] < row[1] for row in expected) > 5
    assert_same_rows(repeated_word_windows(spark, odd_corpus), expected)


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement("repeated_word_windows")).fetchall()
    assert_same_rows(repeated_word_windows(spark, medium_dir), expected)


@pytest.mark.parametrize("window", [1, 9])
def test_spans_match_reference_with_small_groups_many_batches_and_skew(
    spark, monkeypatch, window
):
    rng = random.Random(window)
    boilerplate = generate_text(0, 14)
    texts = [
        " ".join(rng.choices(["a", "b", boilerplate], [9, 9, 1], k=rng.randrange(40)))
        for _ in range(150)
    ]
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[4] + " a"), (None, texts[0])]
    docs += [(-1, "a " * 90), (200, "a " * 90)]
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 120)
    monkeypatch.setattr(substrings, "_SUFFIXES_AT_ONCE", 100)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        result_df = with_repeated_words(
            table(spark, DOC_COLUMNS, docs), window, group_suffixes=3
        )
        assert_same_rows(
            result_df.select("doc_id", "repeated_words"), reference_spans(docs, window)
        )


def test_detects_repeat_across_blocks_of_long_text(spark):
    passage = generate_text(1, 200_000)
    docs_df = table(spark, DOC_COLUMNS, [(1, f"{passage} and {passage} end")])
    assert with_repeated_words(docs_df).first().repeated_words == [(200_001, 400_001)]


def test_with_kept_text_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "x y z"),
        (2, " é\n\nx\ty  z\nlast\x1cword\r"),
        (3, None),
        (4, "x y"),
        (5, "z x y z"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_COLUMNS, rows), "spans", "start", "repeated_words"
    )
    result_df = with_kept_text(with_repeated_words(docs_df, window=3))
    expected = [
        (3, "x y z"),
        (5, " é\n\nlast\x1cword\r"),
        (0, ""),
        (2, "x y"),
        (4, "z "),
    ]
    assert_same_rows(result_df.select("n_words", "kept_text"), expected)
    assert_conflicting_columns_preserved(result_df, "spans", "start")
