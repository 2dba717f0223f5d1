"""An FM-index over passages of word ids, with search vectorised across many patterns.

The index stores neither the text nor its suffix array. The Burrows-Wheeler transform is held in a
wavelet tree of log2(vocabulary) bits per word, plus the same again for constant-time rank queries.
It also stores the suffix tree intervals, used to shorten a match that cannot be extended
(Ohlebusch, Gog and Kügel, 2010), and the earliest document in each interval.
"""

import numpy as np

_END_SYMBOL = 0


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first, so its leaves are sorted."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols >> bit & 1 == 1
            padded = np.append(is_set, np.zeros(32 - len(is_set) % 32, bool))
            bits = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
            popcounts = np.bitwise_count(bits).astype(np.int64)
            # A block packs 32 bits of the level (low half) and the popcount before them (high half).
            blocks = (np.cumsum(popcounts) - popcounts) << 32 | bits
            self._levels.append((blocks, len(is_set) - popcounts.sum()))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's count before its position plus the total count of smaller symbols."""
        for bit, (blocks, num_zeros) in enumerate(self._levels):
            block = blocks.take(positions >> 5)
            rank1 = (block >> 32) + np.bitwise_count(
                block & (1 << (positions & 31)) - 1
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (num_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """An index where passage ``i`` is ``words[offsets[i]:offsets[i + 1]]``, from ``documents[i]``.

    Build time is proportional to the word count times the length of the longest repeat, so it is
    best suited to many short passages.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, documents: np.ndarray):
        text = np.insert(words.astype(np.int32) + 1, offsets[1:], _END_SYMBOL)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._last_symbol = text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._documents, ranks = np.unique(documents, return_inverse=True)
        self._shared = _build_lcp_array(text, suffix_array)
        doc_ranks = np.repeat(
            ranks.astype(np.min_scalar_type(ranks.max())), np.diff(offsets) + 1
        )
        self._parents, self._earliest = self._intervals(doc_ranks[suffix_array])

    def matching_statistics(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        doc_limits: np.ndarray,
        at_least: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word.

        Each pattern is searched backwards, in documents before its entry in `doc_limits`. Lengths
        below `at_least` are reported as 0, and a search stops once it cannot reach that length.
        """
        symbols = words.astype(np.int64) + 1
        lengths = np.zeros(len(words), np.int64)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        limit = np.searchsorted(self._documents, doc_limits)
        match_len = np.zeros_like(pos)
        bounds = np.stack([match_len, match_len + self._size])
        while len(
            active := np.flatnonzero(
                (pos >= start) & (pos - start + 1 + match_len >= at_least)
            )
        ):
            start = start[active]
            pos = pos[active]
            limit = limit[active]
            match_len = match_len[active]
            bounds = bounds.take(active, axis=1)
            symbol = symbols[pos]
            extended = self._transform.sorted_rank(symbol, bounds)
            found = (extended[0] < extended[1]) & (symbol <= self._last_symbol)
            found &= self._earliest[self._slot(*extended)] < limit
            boundary = self._parent_edge(*bounds)
            bounds = np.where(found, extended, self._parents.take(boundary, axis=1))
            lengths[pos] = np.where(found, match_len + 1, self._shared[boundary])
            pos, match_len = pos - (found | (match_len == 0)), lengths[pos]
        return np.where(lengths >= at_least, lengths, 0)

    def _parent_edge(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the boundary of each interval that its parent interval extends across."""
        return np.where(self._shared[low] > self._shared[high], low, high)

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each interval's slot. Non-singletons never share their parent boundary's suffix."""
        boundary_suffix = np.minimum(self._parent_edge(low, high), high - 1)
        return np.where(high - low == 1, low, self._size + boundary_suffix)

    def _intervals(self, doc_ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each boundary's smallest enclosing interval and each slot's minimum document rank."""
        parents = np.zeros((2, self._size + 1), np.int32)
        parents[1] = self._size
        min_ranks = np.concatenate([doc_ranks, np.zeros_like(doc_ranks)])
        for depth in range(1, int(self._shared.max()) + 1):
            boundaries = np.flatnonzero(self._shared <= depth)
            at_depth = self._shared[boundaries] == depth
            runs = np.flatnonzero(at_depth[1:] != at_depth[:-1]).reshape(-1, 2)
            spans = boundaries[runs + [0, 1]]
            parents[:, boundaries[at_depth]] = np.repeat(
                spans, runs[:, 1] - runs[:, 0], axis=0
            ).T
            min_ranks[self._slot(*spans.T)] = np.minimum.reduceat(
                min_ranks, spans.ravel()
            )[::2]
        return parents, min_ranks


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by successively longer prefixes, treating each terminator as a unique symbol."""
    is_end = text == _END_SYMBOL
    ranks = np.where(is_end, np.cumsum(is_end), is_end.sum() + text)
    prefix_length = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks
        for i in range(1, 63 // bits):
            keys = keys << bits | np.roll(ranks, -i * prefix_length)
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0)
        if ranks[suffix_array[-1]] == len(text):
            return suffix_array
        prefix_length *= 63 // bits


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent suffixes, padded with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    boundaries = np.arange(1, len(text))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while len(boundaries):
        symbols = text[left]
        matches = np.flatnonzero((symbols == text[right]) & (symbols != _END_SYMBOL))
        boundaries = boundaries[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lcp[boundaries] += 1
    return lcp.astype(np.min_scalar_type(lcp.max()))
