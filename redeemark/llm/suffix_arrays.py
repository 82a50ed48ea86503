"""Per-shard suffix arrays and longest common prefix (LCP) arrays, and merging of sorted runs across shards."""

from __future__ import annotations

import numpy as np

from redeemark.llm.batches import changes

# Two ranks and a position are packed into one 63-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1

_LANE = 61


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling of Larsson and Sadakane ("Faster Suffix Sorting", 2007). The initial sort covers as many
    bytes as fit in a machine word. Each later round doubles the prefix length by sorting on the rank of the suffix that
    many bytes ahead, and only processes groups that are still tied.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    index_bits = size.bit_length()
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    prefix_len = (63 - index_bits) // symbol_bits
    symbols = np.pad(alphabet[data], (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | symbols[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = np.sort(keys << index_bits | suffixes)
        suffix_array[slots] = suffixes = packed & ((1 << index_bits) - 1)
        if prefix_len >= depth:
            break
        is_group_start = changes(packed >> index_bits)
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            group_ranks[tied] << index_bits
            | rank[np.minimum(suffixes + prefix_len, size)]
        )
        prefix_len *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix array entry and its predecessor, capped at ``depth`` bytes.

    Kasai et al. (2001) visit suffixes in text order and resume each comparison at the previous match length minus one.
    This vectorized version processes many lanes of the text in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    words = np.ndarray(size + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)).copy()
    predecessors = np.empty(size, np.int32)
    lcp = np.empty(size, np.min_scalar_type(depth))
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = words.take(left) ^ words.take(right)
        return np.bitwise_count(~difference & (difference - 1)) >> 3

    pred_pos = match_len = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        pos = np.arange(step, size, _LANE)
        prev_len = match_len[: len(pos)]
        prev_pred_pos = pred_pos[: len(pos)]
        pred_pos = predecessors[step::_LANE].astype(np.int64)
        # The array is not sorted beyond ``depth``, so a full match carries over only if the predecessor also advances.
        match_len = np.maximum(prev_len - 1, 0) * (
            (prev_len < depth) | (prev_pred_pos + 1 == pred_pos)
        )
        max_len = np.minimum(size - np.maximum(pos, pred_pos), depth)
        match_len = np.minimum(match_len, max_len)
        match_len += (
            delta := count_matching_bytes(pos + match_len, pred_pos + match_len)
        )
        lanes = np.flatnonzero((delta == 8) & (match_len < max_len))
        while len(lanes):
            offset = match_len[lanes]
            match_len[lanes] = offset = offset + (
                delta := count_matching_bytes(
                    pos[lanes] + offset, pred_pos[lanes] + offset
                )
            )
            lanes = lanes[(delta == 8) & (offset < max_len[lanes])]
        lcp[step::_LANE] = match_len = np.minimum(match_len, max_len)
    return lcp[suffix_array]


def first_occurrences(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the first index in ``starts`` of each distinct ``length``-byte substring, sorted by substring."""
    suffix_array = build_suffix_array(data, length)
    class_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    index_by_offset = np.full(len(data), -1, np.int32)
    index_by_offset[starts] = np.arange(len(starts))
    indices = index_by_offset[suffix_array]
    is_selected = indices >= 0
    return np.minimum.reduceat(
        indices[is_selected], np.flatnonzero(changes(class_ids[is_selected]))
    )


def found_in_earlier_run(
    data: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    is_group_start: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return whether each ``length``-byte substring also occurs in an earlier run of its group.

    ``starts`` lists the substrings run by run, distinct and sorted within each run, and ``run_ids`` gives their runs.
    ``is_group_start`` flags the first run of each group. Adjacent runs are merged pairwise until each group has one:
    a binary search for each substring of the later run finds either a match or its insertion point.
    """
    # Each substring is read with a header: four bytes for a pair id, plus padding to a multiple of eight bytes.
    header_size = 4 + -(4 + length) % 8
    records = np.ndarray(
        len(data) - length + 1,
        f"S{header_size + length}",
        np.pad(data, (header_size, 0)),
        strides=(1,),
    )
    group_ids = np.cumsum(is_group_start) - 1
    run_offsets = (
        np.arange(len(group_ids)) - np.flatnonzero(is_group_start)[group_ids]
    )[run_ids]
    group_size = np.bincount(group_ids)[group_ids][run_ids]

    def build_search_keys(indices: np.ndarray, width: int) -> np.ndarray:
        """Prefix each substring with the id of its pair of runs, so that one search covers all pairs."""
        keys = records[starts[indices]]
        keys[:, None].view(np.uint8)[:, 4:header_size] = 0
        keys[:, None].view(">u4")[:, 0] = run_ids[indices] - (
            run_offsets[indices] & (2 * width - 1)
        )
        return keys

    is_duplicate, merged, width = np.zeros(len(starts), bool), np.arange(len(starts)), 1
    while len(merged := merged[group_size[merged] > width]):
        is_right = (run_offsets[merged] & width) > 0
        left, right = merged[~is_right], merged[is_right]
        left_keys = build_search_keys(left, width)
        right_keys = build_search_keys(right, width)
        insert_idx = np.searchsorted(left_keys, right_keys)
        found = (
            left_keys.take(insert_idx, mode="clip")[:, None].view(np.uint64)
            == right_keys[:, None].view(np.uint64)
        ).all(axis=1)
        is_duplicate[right[found]] = True
        merged, width = np.insert(left, insert_idx[~found], right[~found]), 2 * width
    return is_duplicate
