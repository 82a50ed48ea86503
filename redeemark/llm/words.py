"""Split texts into word arrays, in blocks whose size is independent of the batch size and the longest text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from redeemark.llm.batches import binary_array, sizes_to_offsets, pieces, concat_ranges

BLOCK_BYTES = 1 << 20

# Byte translation table that lowercases ASCII letters and replaces non-alphanumeric ASCII with spaces.
LOWER_ALPHANUMERIC = bytes(
    value if value > 127 or bytes([value]).isalnum() else ord(" ")
    for value in range(256)
).lower()

# An odd multiplier with well-mixed bits, and its multiplicative inverse modulo 2**64.
HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64)).view(
    np.int64
)


class Words(NamedTuple):
    """A contiguous buffer of space-terminated words and their start offsets. The last offset marks the buffer's end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Words:
        """Build from a byte buffer in which each word is already followed by one space."""
        return cls(data, np.append(0, np.flatnonzero(data == ord(" ")) + 1))

    def runs(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the n-gram of ``length`` words at each start index, including spaces. N-grams may overlap."""
        if length == 1:
            return self._between(self.offsets).take(starts)
        # N-grams whose starts differ by a multiple of their length don't overlap, so each such group is a plain array.
        remainders = starts % length
        groups = [
            np.flatnonzero(remainders == remainder)
            for remainder in range(min(length, len(self.offsets)))
        ]
        ngrams = [
            self._between(self.offsets[remainder::length]).take(
                starts[indices] // length
            )
            for remainder, indices in enumerate(groups)
        ]
        return pa.concat_arrays(ngrams).take(np.argsort(np.concatenate(groups)))

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words. Two words share a code if and only if they are equal."""
        return self._between(self.offsets).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        powers = np.full(len(self.data) + 1, HASH_MULTIPLIER).cumprod()
        sums = np.add.reduceat(self.data * powers[:-1], self.offsets[:-1])
        # Make the hash position-independent: scale each sum to the end of the buffer, then back to its start.
        inverse_power = np.full(1, _HASH_MULTIPLIER_INVERSE) ** len(self.data)
        hashes = sums * powers[len(self.data) - self.offsets[:-1]] * inverse_power
        return (hashes ^ hashes >> 31) * HASH_MULTIPLIER

    def _between(self, offsets: np.ndarray) -> pa.Array:
        return binary_array(self.data[offsets[0] : offsets[-1]], np.diff(offsets))


class WordBlock(NamedTuple):
    """A block of text segments. A text of typical length is a single segment.

    For each segment, ``rows`` holds its row index in the batch, ``firsts`` the position of its first word in the text,
    and ``shared`` the number of words that overlap the previous segment. ``bounds`` holds the offsets into ``words``.
    """

    rows: np.ndarray
    firsts: np.ndarray
    shared: np.ndarray
    bounds: np.ndarray
    words: Words

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment and start of each ``length``-word n-gram not covered by an earlier segment of its text."""
        first_starts = self.bounds[:-1] + np.maximum(self.shared - length + 1, 0)
        counts = np.maximum(self.bounds[1:] - length + 1 - first_starts, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            first_starts, counts
        )

    def places(self, segments: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Convert word indices within the block to word positions in the source texts."""
        return starts + (self.firsts - self.bounds[:-1])[segments]


def iter_word_blocks(
    texts: pa.Array,
    overlap: int,
    translation: bytes | None = None,
    size: int = BLOCK_BYTES,
) -> Iterator[WordBlock]:
    """Yield blocks of words split on ASCII whitespace. Consecutive segments of a long text share ``overlap`` words."""
    segments, buffered_bytes = [], 0
    for row_index, text in enumerate(texts):
        word_offset, overlap_words = 0, []
        for chunk in pieces(text.as_py().translate(translation), size):
            words = overlap_words + chunk.split()
            segments.append(
                (
                    row_index,
                    word_offset,
                    len(overlap_words),
                    len(words),
                    b" ".join([*words, b""]),
                )
            )
            overlap_words = words[max(len(words) - overlap, 0) :]
            word_offset += len(words) - len(overlap_words)
            buffered_bytes += len(chunk)
            if buffered_bytes >= size:
                yield _build_word_block(segments)
                segments, buffered_bytes = [], 0
    if segments:
        yield _build_word_block(segments)


def _build_word_block(segments: list[tuple]) -> WordBlock:
    *metadata, word_counts, buffers = zip(*segments)
    return WordBlock(
        *map(np.array, metadata),
        sizes_to_offsets(word_counts),
        Words.of(np.frombuffer(b"".join(buffers), np.uint8)),
    )
