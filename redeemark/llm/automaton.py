"""A word-level Aho-Corasick automaton stored in flat arrays.

Each state takes 16 bytes and each transition consumes a word rather than a character, so all n-grams of a large
benchmark fit in a single automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Symbol for words that appear in no pattern. It always transitions to the root.
UNKNOWN = 0

_ROOT, _NO_PATTERN = 0, -1

# Words per lane. A text is split into lanes that advance together in each vectorized step.
_LANE_WORDS = 64


class Automaton:
    """Matcher for patterns given as slices of ``symbols`` by ``starts`` and ``lengths``.

    Symbols range from 1 to ``alphabet_size``. ``numbers`` maps each input pattern to its pattern ID, which duplicates
    share. ``sizes`` holds the pattern lengths, indexed by ID.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        alphabet_size: int,
    ) -> None:
        self.base = alphabet_size + 1
        self.height = int(lengths.max(initial=1))
        # States are numbered breadth-first, so their incoming edges, keyed by parent and symbol, are already sorted.
        self.edges = np.array([-1])
        self.fallback = np.zeros(1, np.int32)
        self.longest, self.from_root = np.full(1, _NO_PATTERN, np.int32), np.zeros(
            self.base, np.int32
        )
        self.numbers, self.sizes, self.shorter = (
            np.zeros(size, np.int32) for size in (len(starts), 0, 0)
        )
        states = np.zeros(len(starts), np.int64)
        for depth in range(self.height):
            is_active = lengths > depth
            is_terminal = lengths == depth + 1
            edge_keys = (
                states[is_active] * self.base + symbols[starts[is_active] + depth]
            )
            edges, inverse = np.unique(edge_keys, return_inverse=True)
            states[is_active] = len(self.edges) + inverse
            self._add_level(edges, is_first=depth == 0)
            terminal_states, inverse = np.unique(
                states[is_terminal], return_inverse=True
            )
            self.numbers[is_terminal] = len(self.sizes) + inverse
            self.shorter = np.append(self.shorter, self.longest[terminal_states])
            self.longest[terminal_states] = len(self.sizes) + np.arange(
                len(terminal_states)
            )
            self.sizes = np.append(
                self.sizes, np.full(len(terminal_states), depth + 1, np.int32)
            )

    @property
    def nbytes(self) -> int:
        """Total size of the automaton's arrays in bytes."""
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    def matches(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of inclusive end positions and pattern IDs for all matches.

        A state depends only on the last ``height`` symbols, so overlapping the lanes by ``height - 1`` symbols puts
        each lane in the correct state.
        """
        overlap = self.height - 1
        padded = np.pad(
            text, (overlap, -len(text) % _LANE_WORDS), constant_values=UNKNOWN
        )
        n_lanes = (len(padded) - overlap) // _LANE_WORDS
        states = np.zeros(n_lanes, np.int64)
        longest_matches = np.empty((overlap + _LANE_WORDS, n_lanes), np.int32)
        for position in range(len(longest_matches)):
            states = self._step(states, padded[position::_LANE_WORDS][:n_lanes])
            longest_matches[position] = self.longest[states]
        ends = np.arange(n_lanes * _LANE_WORDS)
        pattern_ids = longest_matches[overlap:].T.ravel()
        while (is_match := pattern_ids != _NO_PATTERN).any():
            ends = ends[is_match]
            pattern_ids = pattern_ids[is_match]
            yield ends, pattern_ids
            pattern_ids = self.shorter[pattern_ids]

    def _add_level(self, edges: np.ndarray, is_first: bool) -> None:
        parents, symbols = np.divmod(edges, self.base)
        failure_links = self._step(
            self.fallback[parents].astype(np.int64), symbols
        ).astype(np.int32)
        if is_first:
            self.from_root[symbols] = len(self.edges) + np.arange(len(edges))
        self.longest = np.append(self.longest, self.longest[failure_links])
        self.edges, self.fallback = np.append(self.edges, edges), np.append(
            self.fallback, failure_links
        )

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links while there is no matching edge."""
        next_states = self.from_root[symbols].astype(np.int64)
        pending = np.flatnonzero((states != _ROOT) & (symbols != UNKNOWN))
        states = states[pending]
        while len(pending):
            edge_keys = states * self.base + symbols[pending]
            targets = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[targets] == edge_keys
            next_states[pending[has_edge]] = targets[has_edge]
            states = self.fallback[states].astype(np.int64)
            unresolved = ~has_edge & (states != _ROOT)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states
