"""Align two tokenizations of the same texts, window by window.

An *anchor* is a byte offset where both tokenizers start a token with a space. It is a token boundary on both sides, so
no alignment crosses it. Anchors split a text into windows of roughly one word. A window's alignment depends only on
its two token ID sequences, so it is computed once and cached.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redeemark.llm.batches import (
    binary_array,
    byte_buffer,
    changes,
    sizes_to_offsets,
    concat_ranges,
)
from redeemark.llm.vocabularies import Vocabulary

# Separates the two token ID sequences in a window's cache key.
_SEPARATOR_ID = np.int32(-1)


class TokenAligner:
    """Aligns the tokens of vocabulary ``a`` with those of ``b``, caching up to ``memory`` windows."""

    def __init__(self, a: Vocabulary, b: Vocabulary, memory: int) -> None:
        self.a, self.b, self.memory = a, b, memory
        self.known = self._align_windows(pa.array([], pa.binary()))
        self.uses = np.zeros(0, np.int64)

    def align(self, texts: Sequence[bytes]) -> dict[str, pa.Array | np.ndarray]:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and distinct ``links`` for each text."""
        (a_ids, a_offsets), (b_ids, b_offsets) = self._tokens(texts)
        a_anchors, b_anchors = self._anchors(a_ids, b_ids)
        key_parts = (
            binary_array(ids, np.diff(anchors) * ids.itemsize)
            for ids, anchors in ((a_ids, a_anchors), (b_ids, b_anchors))
        )
        encoded_keys = pc.binary_join_element_wise(
            *key_parts, _SEPARATOR_ID.tobytes()
        ).dictionary_encode()
        windows = self._recall(encoded_keys.dictionary).take(encoded_keys.indices)
        window_offsets = np.searchsorted(a_anchors, a_offsets)

        n_links = np.diff(windows["links"].offsets.to_numpy()[window_offsets]).astype(
            np.int64
        )
        return {
            "n_a": np.diff(a_offsets),
            "n_b": np.diff(b_offsets),
            "n_groups": np.diff(
                sizes_to_offsets(windows["n_groups"].to_numpy())[window_offsets]
            ),
            "n_links": n_links,
            "groups": _join_by_offsets(windows["groups"], window_offsets, ";"),
            "links": self._distinct_links(
                windows["links"].flatten().to_numpy(), n_links
            ),
        }

    def _tokens(self, texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each side's token IDs and per-text offsets. Texts that fail either round trip get no tokens."""
        prefixed = [b" " + text for text in texts]
        a_ids = list(map(self.a.ids, prefixed))
        b_ids = list(map(self.b.ids, prefixed))
        valid_mask = (
            self.a.spell(a_ids, prefixed)
            & self.b.spell(b_ids, prefixed)
            & [bool(text) for text in texts]
        )
        valid_ids = (
            [ids if is_valid else ids[:0] for ids, is_valid in zip(side, valid_mask)]
            for side in (a_ids, b_ids)
        )
        return [
            (np.concatenate(side), sizes_to_offsets(list(map(len, side))))
            for side in valid_ids
        ]

    def _anchors(
        self, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each side's window start indices, plus the end index. A text's leading space always starts a window."""
        a_candidates, b_candidates = (
            np.flatnonzero(np.append(vocab.opens_with_space[ids], True))
            for vocab, ids in ((self.a, a_ids), (self.b, b_ids))
        )
        a_offsets = sizes_to_offsets(self.a.lengths[a_ids])[a_candidates]
        b_offsets = sizes_to_offsets(self.b.lengths[b_ids])[b_candidates]
        return (
            a_candidates[np.isin(a_offsets, b_offsets, kind="table")],
            b_candidates[np.isin(b_offsets, a_offsets, kind="table")],
        )

    def _recall(self, keys: pa.Array) -> pa.RecordBatch:
        """Look up or compute alignments for distinct windows. A full cache is halved using LFU eviction with decay."""
        if len(self.known) > self.memory:
            most_used = np.argsort(-self.uses, kind="stable")[: self.memory // 2]
            self.known, self.uses = (
                self.known.take(most_used),
                self.uses[most_used] // 2,
            )
        key_indices = pc.index_in(self.known["key"], keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(keys), -1)
        cache_indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
        missing_keys = keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(missing_keys)
        )
        self.known = pa.concat_batches([self.known, self._align_windows(missing_keys)])
        self.uses = np.append(
            self.uses + (key_indices >= 0), np.ones(len(missing_keys), np.int64)
        )
        return self.known.drop_columns("key").take(cache_indices)

    def _align_windows(self, keys: pa.Array) -> pa.RecordBatch:
        """Compute window alignments. Every token boundary ends a link, and a shared boundary also ends a group."""
        data, offsets = byte_buffer(keys)
        ids = data.view(np.int32)
        offsets = offsets // _SEPARATOR_ID.itemsize
        separators = np.flatnonzero(ids == _SEPARATOR_ID)
        a_counts = separators - offsets[:-1]
        b_counts = offsets[1:] - separators - 1
        a_ids = ids[concat_ranges(offsets[:-1], a_counts)]
        b_ids = ids[concat_ranges(separators + 1, b_counts)]
        a_ends = np.cumsum(self.a.lengths[a_ids])
        b_ends = np.cumsum(self.b.lengths[b_ids])

        ends = np.sort(np.concatenate([a_ends, b_ends]))
        ends = ends[changes(ends)]
        a_indices = np.searchsorted(a_ends, ends)
        b_indices = np.searchsorted(b_ends, ends)
        is_shared = a_ends[a_indices] == b_ends[b_indices]
        a_group_offsets = np.append(0, a_indices[is_shared] + 1)
        b_group_offsets = np.append(0, b_indices[is_shared] + 1)
        group_parts = _join_by_offsets(
            pc.cast(a_ids, "string"), a_group_offsets, ","
        ), _join_by_offsets(pc.cast(b_ids, "string"), b_group_offsets, ",")
        group_offsets, link_offsets = (
            np.searchsorted(starts, sizes_to_offsets(a_counts))
            for starts in (a_group_offsets, a_indices)
        )
        pairs = (
            a_ids[a_indices].astype(np.int64) * len(self.b.lengths) + b_ids[b_indices]
        )
        return pa.record_batch(
            {
                "key": keys,
                "n_groups": np.diff(group_offsets),
                "groups": _join_by_offsets(
                    pc.binary_join_element_wise(*group_parts, "|"), group_offsets, ";"
                ),
                "links": pa.ListArray.from_arrays(link_offsets, pairs),
            }
        )

    def _distinct_links(self, pairs: np.ndarray, n_links: np.ndarray) -> pa.Array:
        n_possible_pairs = len(self.a.lengths) * len(self.b.lengths)
        base_codes = np.arange(len(n_links) + 1) * n_possible_pairs
        codes = np.sort(np.repeat(base_codes[:-1], n_links) + pairs)
        run_starts = np.flatnonzero(changes(codes))
        fields = (
            *np.divmod(codes[run_starts] % n_possible_pairs, len(self.b.lengths)),
            np.diff(run_starts, append=len(codes)),
        )
        links = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], ["a_id", "b_id", "times"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(codes[run_starts], base_codes), links
        )


def _join_by_offsets(texts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), separator)
