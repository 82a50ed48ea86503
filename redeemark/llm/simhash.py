"""Near-duplicate detection using SimHash (Charikar, 2002) with exact, tiled fingerprint comparison.

Fingerprints are sorted by popcount and split into tiles. Hamming distances between two tiles are computed with XOR and
popcount. Tile pairs whose popcounts differ by more than the radius cannot contain a match and are skipped.

To avoid quadratic work over the corpus, tiles are formed within buckets. Fingerprints within the radius are equal
under at least one of a few bit masks (Manku, Jain and Das Sarma, 2007), so they share a bucket. Skewed buckets are
split into bounded chunks (slabs) whose pairs are distributed across tasks. No matching pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemark.llm.batches import bytes_of, pieces, with_arrow_columns
from redeemark.llm.tables import (
    DOCUMENT_KEY,
    carried,
    document_key,
    first_per_key,
    materialize_stage,
)
from redeemark.operators.components import connected_components
from redeemark.operators.joins import lookup
from redeemark.operators.ordering import sum_preceding

SEED = 42
TILE_SIZE = 256


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace ``fingerprint``, a long with the bits that are set in over half of the shingles' XXH64 hashes.

    Shingles are all n-grams of ``shingle_words`` words in the full ``text``, ASCII-lowercased and joined by spaces.
    A shorter text is treated as one shingle. Null texts and texts without words have the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Iterator[tuple]:
        return ((_compute_simhash(text.as_py(), shingle_words),) for text in texts)

    return with_arrow_columns(
        docs, "fingerprint long", compute_fingerprints, bytes_of("text")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``radius`` are connected, so all texts without words form one group. Duplicate
    rows are preserved. Rows with a null id are grouped normally, and ``component_id`` is null only if every id in the
    group is null. Empty input returns no rows.
    """
    members, representatives = _assign_groups(docs, shingle_words, radius)
    return lookup(members, representatives, ["group"]).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one full row per group of :func:`near_duplicate_groups`: the row with the smallest id.

    Null ids sort last. Ties are broken by the smallest text hash, then by the JSON encoding of the remaining columns.
    Empty input returns no rows.
    """
    _, representatives = _assign_groups(docs, shingle_words, radius)
    tiebreaker = F.to_json(F.col("carried").dropFields("text"))
    distinct_docs = first_per_key(
        docs.select(*document_key(), carried(docs)), DOCUMENT_KEY, tiebreaker
    )
    return distinct_docs.join(
        representatives.select("leader.*"), DOCUMENT_KEY, "semi"
    ).select("carried.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 2048
) -> DataFrame:
    """Return edges ``a``-``b`` that connect distinct ``fingerprint`` values exactly as all pairs within ``radius`` do.

    Each task emits a spanning forest of its matches instead of all pairs. The input is read several times.
    ``bucket_rows`` sets the mean bucket size and does not affect the connected components.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must lie between 0 and 31 bits.")

    def compare_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_slab, right_slab in zip(*batch.columns):
                yield _spanning_edges(
                    left_slab.values.to_numpy(),
                    right_slab.values.to_numpy() if right_slab.is_valid else None,
                    radius,
                )

    slabs = materialize_stage(_split_buckets(fingerprints, radius, bucket_rows))
    upper_slabs = slabs.filter(F.col("slab") > 0).select(
        "bucket", F.struct("slab", "fewest", "members").alias("upper")
    )
    is_candidate = (F.col("slab") < F.col("upper.slab")) & (
        F.col("upper.fewest") - F.col("most") <= radius
    )
    cross_pairs = (
        slabs.join(upper_slabs, "bucket")
        .filter(is_candidate)
        .repartition("bucket", "slab", "upper.slab")
    )
    self_pairs = slabs.select(
        "members", F.lit(None).cast("array<long>").alias("others")
    )
    pairs = self_pairs.union(cross_pairs.select("members", "upper.members"))
    return pairs.mapInArrow(compare_slabs, "a long, b long").distinct()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in pieces(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(digests) // 8
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), SEED), "big", signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``group``, and each group's first document as its representative (``leader``)."""
    members = materialize_stage(
        with_fingerprints(
            docs.select("doc_id", "text", *document_key()), shingle_words
        ).drop("text")
    )
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("leader")
    fingerprints = materialize_stage(members.groupBy("fingerprint").agg(first_doc))
    edges = materialize_stage(build_fingerprint_edges(fingerprints, radius))
    components = materialize_stage(
        connected_components(edges).toDF("fingerprint", "component")
    )

    def with_group(df: DataFrame) -> DataFrame:
        return lookup(df, components, ["fingerprint"]).withColumn(
            "group", F.coalesce("component", "fingerprint")
        )

    return with_group(members), with_group(fingerprints).groupBy("group").agg(
        F.min("leader").alias("leader")
    )


def _build_bucket_masks(radius: int, num_buckets: int) -> list[int]:
    """Return masks wide enough to fill the buckets, such that any ``radius`` bit flips miss at least one mask."""
    mask_blocks = 1
    while (
        64 * mask_blocks / (mask_blocks + radius) < math.log2(num_buckets) + 2
        and mask_blocks + radius < 64
    ):
        mask_blocks += 1
    blocks = [
        np.bitwise_or.reduce(1 << bits)
        for bits in np.array_split(np.arange(64), mask_blocks + radius)
    ]
    return [
        int(np.bitwise_or.reduce(subset))
        for subset in combinations(blocks, mask_blocks)
    ]


def _split_buckets(fingerprints: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Split each bucket's ``members`` into bounded slabs, numbered by popcount range (``fewest`` to ``most``)."""
    num_buckets = max(1, math.ceil(fingerprints.count() / bucket_rows))
    masks = _build_bucket_masks(radius, num_buckets) if num_buckets > 1 else [0]
    masked = fingerprints.select(
        "fingerprint",
        F.posexplode(F.lit(masks).cast("array<long>")).alias("mask_no", "mask"),
    )
    mask_bucket = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(num_buckets)
    )
    bucket = mask_bucket * len(masks) + F.col("mask_no")
    bucketed = masked.select(
        "fingerprint", bucket.alias("bucket"), F.bit_count("fingerprint").alias("bits")
    )

    counts = bucketed.groupBy("bucket", "bits").agg(F.count("*").alias("size"))
    counts = counts.withColumn(
        "before", sum_preceding("size", Window.partitionBy("bucket").orderBy("bits"))
    )
    offset = F.col("before") + F.pmod(F.xxhash64("fingerprint"), F.col("size"))
    slabs = lookup(bucketed, counts, ["bucket", "bits"]).groupBy(
        "bucket", F.floor(offset / (4 * bucket_rows)).alias("slab")
    )
    return slabs.agg(
        F.min("bits").alias("fewest"),
        F.max("bits").alias("most"),
        F.collect_list("fingerprint").alias("members"),
    )


def _spanning_edges(
    left_slab: np.ndarray, right_slab: np.ndarray | None, radius: int
) -> pa.RecordBatch:
    """Return an edge from each matched fingerprint to its component's minimum, within one slab or across two."""
    values = np.unique(
        left_slab if right_slab is None else np.concatenate([left_slab, right_slab])
    )
    unsigned = values.view(np.uint64)
    popcounts = np.bitwise_count(unsigned).astype(int)

    def split_tiles(slab: np.ndarray) -> list[np.ndarray]:
        nodes = np.searchsorted(values, slab)
        return np.split(
            nodes[np.argsort(popcounts[nodes])], range(TILE_SIZE, len(nodes), TILE_SIZE)
        )

    roots = np.arange(len(values))
    left_tiles = split_tiles(left_slab)
    right_tiles = None if right_slab is None else split_tiles(right_slab)
    for tile_idx, left in enumerate(left_tiles):
        for right in right_tiles or left_tiles[tile_idx:]:
            if popcounts[right[0]] - popcounts[left[-1]] > radius:
                break
            matches = np.flatnonzero(
                np.bitwise_count(unsigned[left, None] ^ unsigned[right]) <= radius
            )
            roots = _union_components(
                roots, left[matches // len(right)], right[matches % len(right)]
            )
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch({"a": values[roots[non_roots]], "b": values[non_roots]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``-``right`` pair and return the smallest node in each node's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
