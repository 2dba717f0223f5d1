"""A covering code for 64-bit fingerprints, whose codewords serve as keys for a similarity join.

This is the length-63 Hamming code plus one free bit: a value is a codeword if the positions of its
set bits XOR to zero. Every fingerprint is at most one bit from its nearest codeword. Pairs within
distance d can therefore be found by *indexing* one under its nearest codeword while the other
*probes* every codeword within 1 + d (Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman,
2014). At most 64 distinct fingerprints are indexed under a codeword, regardless of data skew.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

from transfermart.llm import ragged
from transfermart.llm.tasks import slice_by_size

COVERING_RADIUS = 1

# Number of probes materialised per batch.
_PROBE_BATCH_SIZE = 1 << 16

_BITS = [1 << position for position in range(64)]
_PARITY_MASKS = [
    sum(bit for n, bit in enumerate(_BITS) if n >> check & 1) for check in range(6)
]


def compute_syndromes(fingerprints: np.ndarray) -> np.ndarray:
    """Return the XOR of each fingerprint's set bit positions, which is 0 for a codeword."""
    parities = (
        np.bitwise_count(fingerprints & np.uint64(mask)) & 1 for mask in _PARITY_MASKS
    )
    return sum(
        parity.astype(np.uint64) << check for check, parity in enumerate(parities)
    )


def find_nearest_codewords(fingerprints: np.ndarray) -> np.ndarray:
    """Return the nearest codeword to each fingerprint."""
    syndromes = compute_syndromes(fingerprints)
    return fingerprints ^ (syndromes != 0).astype(np.uint64) << syndromes


class CoveringCode:
    """Groups codewords by their first `cell_bits` bits into *cells*, which act as the shuffle key.

    At distance 2 a fingerprint probes about 680 codewords, but only 38 cells with an 8-bit prefix.
    It is shuffled to each cell once, then replicated locally to the codewords it probes there.
    """

    def __init__(self, distance: int, cell_bits: int):
        self._distance = distance
        self._cell_bits = cell_bits
        weights = range(COVERING_RADIUS + distance + 1)
        flip_masks = np.array(
            [sum(x) for n in weights for x in combinations(_BITS, n)], np.uint64
        )
        # A flip mask turns a fingerprint into a codeword if their syndromes match. A route key packs
        # the mask's syndrome with its cell delta.
        route_keys = compute_syndromes(flip_masks) << cell_bits | self.cells(flip_masks)
        self._flips = flip_masks[np.argsort(route_keys)]
        self._routes, self._sizes = np.unique(route_keys, return_counts=True)
        self._starts = ragged.lengths_to_offsets(self._sizes)

    def cells(self, codewords: np.ndarray) -> np.ndarray:
        """Return the cell id of each codeword."""
        return codewords >> 64 - self._cell_bits

    def visited_cells(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint repeated once per cell it probes, and the matching cell ids."""
        min_keys = compute_syndromes(fingerprints) << self._cell_bits
        start, end = np.searchsorted(
            self._routes, [min_keys, min_keys + (1 << self._cell_bits)]
        )
        queries = np.repeat(fingerprints, end - start)
        cell_deltas = (
            self._routes[ragged.ranges(start, end - start)] & (1 << self._cell_bits) - 1
        )
        return queries, self.cells(queries) ^ cell_deltas

    def close_pairs(
        self, cell: int, queries: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join `queries` to `indexed` on the codewords in `cell`; yield pairs within the distance."""
        indexed = indexed[np.argsort(find_nearest_codewords(indexed))]
        bucket_keys, bucket_starts, bucket_sizes = np.unique(
            find_nearest_codewords(indexed), True, False, True
        )
        bucket_index = pd.Index(bucket_keys)
        routes = compute_syndromes(queries) << self._cell_bits | self.cells(
            queries
        ) ^ np.uint64(cell)
        routes = np.searchsorted(self._routes, routes)
        for batch in slice_by_size(self._sizes[routes], _PROBE_BATCH_SIZE):
            sizes = self._sizes[routes[batch]]
            probes = np.repeat(queries[batch], sizes)
            codewords = (
                probes ^ self._flips[ragged.ranges(self._starts[routes[batch]], sizes)]
            )
            buckets = bucket_index.get_indexer(codewords)
            probes = probes[buckets >= 0]
            buckets = buckets[buckets >= 0]
            candidates = indexed[
                ragged.ranges(bucket_starts[buckets], bucket_sizes[buckets])
            ]
            probes = np.repeat(probes, bucket_sizes[buckets])
            # A pair is found at both fingerprints' nearest codewords, so keep only one ordering.
            is_match = (probes < candidates) & (
                np.bitwise_count(probes ^ candidates) <= self._distance
            )
            yield probes[is_match], candidates[is_match]


@cache
def covering(distance: int, cell_bits: int) -> CoveringCode:
    """Return a `CoveringCode`, cached per process."""
    return CoveringCode(distance, cell_bits)
