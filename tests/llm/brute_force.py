"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def document_order(doc: tuple) -> tuple:
    return (
        doc[0] is None,
        doc[0],
        int.from_bytes(xxhash.xxh64_digest(doc[1] or "", 42), "big", signed=True),
    )


def tokenize_words(text: str | None) -> tuple[str, ...]:
    """Split text into words, dropping ASCII punctuation and lowercasing only A to Z."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def repeated_spans(
    docs: list[tuple], min_length: int = 100
) -> dict[tuple, list[tuple[int, int]]]:
    """Return the byte spans that repeat earlier content, for each distinct (ID, text) pair."""
    seen, spans = set(), {}
    for doc in sorted(set(docs), key=document_order):
        data = (doc[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans[doc] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def find_repeated_passages(docs: list[tuple]) -> list[tuple]:
    spans, rows = repeated_spans(docs), []
    for doc_id, text in docs:
        data = (text or "").encode()
        deduplicated = bytearray(data)
        for start, end in reversed(spans[doc_id, text]):
            del deduplicated[start:end]
        rows.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans[doc_id, text]),
                sha256(deduplicated),
            )
        )
    return rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def hamming_components(values: set[int], radius: int = 4) -> dict[int, int]:
    return connected_components(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if a < b and ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


def find_near_duplicates(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = hamming_components({simhash for _, simhash in fingerprints})
    ids_by_component = defaultdict(set)
    for doc_id, simhash in fingerprints:
        ids_by_component[components[simhash]] |= {doc_id} - {None}
    return [
        (
            doc_id,
            f"{simhash:016x}",
            min(ids_by_component[components[simhash]], default=None),
        )
        for doc_id, simhash in fingerprints
    ]


def benchmark_overlap(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index, rows = defaultdict(set), []
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index[words[start : start + 10]].add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                sha256(",".join(sorted(matched_ids))),
                bool(matched_positions),
            )
        )
    return rows
