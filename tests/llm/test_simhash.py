import random

import numpy as np
import pytest

from redeemark.llm.jobs import near_duplicates
from redeemark.llm.simhash import (
    _build_bucket_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)


def flip_bits(value: int, bits: list[int]) -> int:
    return int(np.bitwise_xor.reduce([value, *(1 << np.array(bits, np.int64))]))


def test_job_matches_brute_force(spark, odd_corpus):
    expected = brute_force.find_near_duplicates(
        read_rows(odd_corpus, "documents", "doc_id", "text")
    )
    assert sum(doc_id != component for doc_id, _, component in expected) > 10
    assert_same_rows(near_duplicates(spark, odd_corpus), expected)


@pytest.mark.parametrize("bucket_rows", [2048, 20])
def test_components_match_brute_force_for_chains_and_dense_cluster(spark, bucket_rows):
    rng = random.Random(0)
    fingerprints = {0, -1, 15, 31}
    for _ in range(100):
        fingerprint = rng.getrandbits(64) - 2**63
        for _ in range(8):
            fingerprints.add(
                fingerprint := flip_bits(
                    fingerprint, rng.sample(range(64), rng.choice([3, 4, 4, 5]))
                )
            )
    fingerprints |= {
        flip_bits(fingerprint, rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(700)
    }
    edges = build_fingerprint_edges(
        table(spark, "fingerprint long", zip(fingerprints)), 4, bucket_rows
    ).collect()
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints)
    assert len(edges) < 6 * len(fingerprints)


@pytest.mark.parametrize("buckets", [10, 10**5, 10**8])
def test_at_least_one_mask_is_unaffected_by_four_bit_flips(buckets):
    rng = random.Random(0)
    masks = _build_bucket_masks(4, buckets)
    assert all(2 ** (mask % 2**64).bit_count() >= buckets for mask in masks)
    for flipped_bits in (flip_bits(0, rng.sample(range(64), 4)) for _ in range(2000)):
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    docs = [
        (5, text),
        (3, text.upper().replace("É", "é") + " more"),
        (3, other_text),
        (7, None),
        (8, ""),
        (None, "a"),
        (None, "b"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", docs + docs), "fingerprint", "group"
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), [*docs[1:4], *docs[5:]])
    assert_conflicting_columns_preserved(result_df, "fingerprint", "group")


def test_id_ties_break_by_text_hash_then_remaining_columns(spark):
    rows = [(1, text, note) for text in ("a b", "A B", "a  b") for note in ("y", "x")]
    result_df = drop_near_duplicates(
        table(spark, "doc_id long, text string, note string", rows)
    )
    assert result_df.collect() == [min(sorted(rows), key=brute_force.document_order)]
