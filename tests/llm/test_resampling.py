import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from redeemark.llm.checksums import crc32
from redeemark.llm.jobs import benchmark_like_sample
from redeemark.llm.resampling import (
    HashedFeatures,
    resample,
    with_sample_rank,
    with_importance,
)
from redeemark.llm.words import iter_word_blocks
from tests.comparison import assert_same_rows
from tests.llm.brute_force import tokenize_words, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

DOC_COLUMNS = "doc_id long, text string"


def noise(doc_id):
    uniform = (
        int(sha256(f"2024:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
    ) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def reference_sample(docs, targets, ngram_lengths=(1,), num_buckets=10_000):
    def hash_ngrams(text):
        words = tokenize_words(text)
        ngrams = (
            words[start : start + length]
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows, eligible_rows = [], []
    for doc_id, text in docs:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        rows.append([doc_id, len(features), weight, weight + noise(doc_id), None])
        eligible_rows += rows[-1:] * (len(tokenize_words(text)) >= 20)
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible_rows[: len(eligible_rows) // 10], 1):
        row[-1] = rank
    return rows


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(max_size=400)))
@example(
    [
        b"",
        b"a",
        b"a",
        *(
            (bytes(range(251)) * 4000)[:size]
            for size in (63, 64, 65, 128, 192, 193, 1_000_003)
        ),
    ]
)
def test_crc32_matches_zlib(values):
    assert crc32(pa.array(values, pa.binary())).tolist() == list(
        map(zlib.crc32, values)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab \n", max_size=60), max_size=6),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_blocks_cover_each_ngram_once(texts, length, block_size):
    actual, hashes = [], set()
    for block in iter_word_blocks(pa.array(texts, pa.binary()), 3, size=block_size):
        segments, starts = block.windows(length)
        ngrams = [
            ngram.decode().split()
            for ngram in block.words.runs(starts, length).to_pylist()
        ]
        actual += zip(block.rows[segments], block.places(segments, starts), ngrams)
        hashes |= set(zip(block.words.coded().to_pylist(), block.words.hashes()))
    tokenized = [text.split() for text in texts]
    positions = [
        (row, start)
        for row, words in enumerate(tokenized)
        for start in range(len(words) - length + 1)
    ]
    assert actual == [
        (row, start, tokenized[row][start : start + length]) for row, start in positions
    ]
    assert len(hashes) == len(dict(hashes)) == len({value for _, value in hashes})


def test_job_matches_brute_force(spark, odd_corpus):
    docs = read_rows(odd_corpus, "documents", "doc_id", "text")
    expected = reference_sample(
        docs, [text for _, text in read_rows(odd_corpus, "benchmark")]
    )
    result_df = benchmark_like_sample(spark, odd_corpus)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"} and sum(
        bool(row[-1]) for row in expected
    ) > 15
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("targets", [[], [generate_text(3, 500, "abc"), None]])
def test_ngram_features_match_brute_force_across_blocks(spark, targets):
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 250_000, "abc"),
                *(generate_text(seed, 30, "abcd") for seed in range(30)),
            ]
        )
    )
    target_df = table(spark, "text string", zip(targets))
    ranked_df = with_sample_rank(
        with_importance(
            table(spark, DOC_COLUMNS, docs), target_df, HashedFeatures(2, 3, 97)
        )
    )
    expected = reference_sample(docs, targets, (2, 3), 97)
    assert_same_rows(
        ranked_df.select("doc_id", "n_features", "weight", "score", "rank"), expected
    )


def test_ties_break_by_smallest_id_and_duplicates_get_distinct_ranks(spark):
    doc_ids = [None, 9, 2, 2, 5, -1]
    rows = [(doc_id, 20, -noise(doc_id)) for doc_id in doc_ids] + [(0, 19, 99_999)]
    weighted_df = table(spark, "doc_id long, n_words long, weight long", rows)
    expected = [(-1, 1), (2, 2), (2, 3), (5, 4), (9, None), (None, None), (0, None)]
    assert_same_rows(
        with_sample_rank(weighted_df, percent=80).select("doc_id", "rank"), expected
    )
    assert with_sample_rank(weighted_df, percent=10).filter("rank IS NULL").count() == 7


def test_sample_favors_target_distribution_and_preserves_columns(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, "ab" if doc_id % 5 == 0 else "yz"))
        for doc_id in range(300)
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_COLUMNS, rows), "score", "rank", "weight", "row_no"
    )
    sample_df = resample(
        docs_df, table(spark, "text string", [[generate_text(0, 100_000, "ab")]])
    )
    assert (
        sample_df.columns == docs_df.columns
        and sample_df.count() == 30
        and sample_df.filter("doc_id % 5 = 0").count() >= 27
    )
    assert_conflicting_columns_preserved(sample_df, "score", "rank", "weight", "row_no")
