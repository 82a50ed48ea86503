import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from redeemark.llm import tokens
from redeemark.llm.jobs import TOKENIZER_NAME, packed_documents
from redeemark.llm.packing import assemble_sequences, pack_chunks
from redeemark.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_packing,
)
from redeemark.llm.tokens import ID_TYPE, CachingEncoder, tokenize_and_chunk
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

CHUNK_COLUMNS = "doc_id long, start long, length long"


def get_tokenizer_path(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that chunk offsets and sequence IDs are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_packs_every_token_once_with_low_padding(spark, odd_corpus, encoder):
    expected = []
    for doc_id, text in read_rows(odd_corpus, "documents", "doc_id", "text"):
        ids = np.array([*reference_token_ids(encoder.tokenizer, text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk := ids[start : start + 2048]),
                    zlib.crc32(chunk),
                    len(ids),
                )
            )
    chunks = packed_documents(spark, odd_corpus).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.98 * 2048 * len(lengths)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aZé.,'s1 \ń <|>") | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    actual = encoder.encode(pa.array(texts, pa.binary()))
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
        reference_token_ids(encoder.tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_encoder_handles_full_cache_and_whitespace_preserving_tokenizer(
    monkeypatch, name
):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 50)
    encoder = CachingEncoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str())
    for text in (generate_text(seed % 3, 80) for seed in range(6)):
        (ids,) = encoder.encode(pa.array([text], pa.binary()))
        assert np.frombuffer(ids, ID_TYPE).tolist() == reference_token_ids(
            encoder.tokenizer, text
        )


def test_enumerates_all_integer_partitions_up_to_max_depth():
    assert list(integer_partitions(6, 3, 6)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.random(12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient * solution).max() < 1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40),
    st.integers(1, 40),
)
def test_plan_exactly_covers_chunk_length_histogram(counts, num_classes):
    planned_counts = Counter()
    for pattern in plan_packing(np.array([0, *counts]), classes=num_classes):
        assert 0 < pattern.tokens <= len(counts) and pattern.repeats > 0
        planned_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_plan_is_optimal_where_greedy_longest_first_is_not():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 46] * 300, minlength=101)
    assert sum(pattern.repeats for pattern in plan_packing(histogram)) == 900
    assert sum(pattern.repeats for pattern in plan_packing(histogram, depth=1)) > 900


def test_packing_handles_skewed_lengths_duplicates_and_extra_columns(spark):
    rows = [(doc_id, 0, 5) for doc_id in range(600)] + [(None, 0, 1)] * 200
    chunks = with_conflicting_columns(
        table(spark, CHUNK_COLUMNS, rows), "offset", "rank", "salt"
    )
    packed = pack_chunks(chunks, window=16)
    assert sequence_lengths(packed.collect()) == [16] * 200
    assert_conflicting_columns_preserved(packed, "rank", "salt")
    assert_same_rows(packed, pack_chunks(chunks.repartition(7), window=16))


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_chunks(table(spark, CHUNK_COLUMNS, [(1, 0, length)]), window=16)


def test_assembles_sequences_and_pads_unless_length_is_power_of_two(spark, encoder):
    (token_id,) = reference_token_ids(encoder.tokenizer, "a")
    docs = table(spark, "doc_id long, text string", [(1, "a " * 23), (2, "a " * 10)])
    packed = pack_chunks(
        tokenize_and_chunk(docs, get_tokenizer_path(), end_id=1, window=16), window=16
    )
    actual = [
        np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed, 9, window=16).collect()
    ]
    assert sorted(actual) == sorted(
        [[token_id] * 16, [token_id] * 7 + [1], [token_id] * 10 + [1] + [9] * 5]
    )
