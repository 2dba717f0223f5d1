"""Byte-level BPE encoding and decoding. No step requires a shuffle.

Null or empty text produces no tokens and decodes to empty bytes. All other text is encoded without
truncation, with invalid UTF-8 replaced by U+FFFD. Pairs of equal rank merge leftmost first. Null
IDs and duplicate rows are encoded normally. Empty input produces empty output, and extra columns
are ignored.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from transfermart.llm import pretokenizer, ragged
from transfermart.llm.corpus import doc_id, valid_text
from transfermart.llm.tasks import Columns, map_chunks, map_partitions
from transfermart.llm.vocabulary import Vocabulary

# Capacity of the per-task LRU cache that maps short pieces to token IDs.
MAX_CACHED_PIECES = 200_000

# Pieces up to this length use the vectorized merge. It is quadratic, so longer pieces use a heap.
SHORT_PIECE_BYTES = 64

_NO_MERGE_RANK = (1 << 31) - 1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    `offsets` holds each token's starting byte offset within its text.
    """

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    vocabulary: Vocabulary

    def decoded(self) -> pa.BinaryArray:
        """Decode each text to bytes. Raise `ValueError` if offsets don't match token lengths."""
        data, starts = ragged.from_binary(self.vocabulary.tokens.take(self.ids))
        discontinuities = np.flatnonzero(np.diff(starts[:-1] - self.offsets)) + 1
        if not np.isin(discontinuities, self.bounds).all():
            raise ValueError(
                "the offsets do not fit the tokens; is this the right vocabulary?"
            )
        return ragged.as_binary(data, starts[self.bounds])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids`` and starting byte ``offsets``."""

    def to_columns(doc_ids: pa.Array, tokens: TokenBatch) -> Columns:
        return [
            doc_ids,
            *(ragged.as_lists(x, tokens.bounds) for x in (tokens.ids, tokens.offsets)),
        ]

    return map_tokens(
        docs, vocabulary, to_columns, "doc_id long, ids array<int>, offsets array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of `encode`, returning ``doc_id`` and the ``decoded`` bytes.

    Matching slices of the ``ids`` and ``offsets`` arrays are also accepted.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        (ids, bounds), (offsets, _) = (
            ragged.from_lists(chunk[x]) for x in ("ids", "offsets")
        )
        return [TokenBatch(ids, offsets, bounds, broadcast_vocab.value).decoded()]

    projected = encoded.select("doc_id", "ids", "offsets")
    return map_chunks(projected, decode_chunk, "decoded binary", carry=["doc_id"])


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``tokens`` and the ``decoded`` bytes.

    ``tokens`` packs the IDs as little-endian 32-bit integers, the format training jobs read.
    """

    def pack_and_decode(doc_ids: pa.Array, tokens: TokenBatch) -> Columns:
        packed = ragged.as_binary(tokens.ids.astype("<u4"), tokens.bounds)
        return [doc_ids, packed, tokens.decoded()]

    return map_tokens(
        docs, vocabulary, pack_and_decode, "doc_id long, tokens binary, decoded binary"
    )


def map_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[pa.Array, TokenBatch], Columns],
    schema: str,
) -> DataFrame:
    """Encode each chunk, then map its document IDs and tokens to `schema` columns with `func`."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(broadcast_vocab.value)
        for chunk in chunks:
            yield func(chunk["doc_id"], encoder.encode(chunk["text"]))

    return map_partitions(docs.select(doc_id(), valid_text()), encode_partition, schema)


class Encoder:
    """BPE encoder that reuses merge results across chunks through an LRU cache of pieces."""

    def __init__(self, vocabulary: Vocabulary, cache_size: int = MAX_CACHED_PIECES):
        self._vocabulary = vocabulary
        self._cached_pieces = cache_size
        left, right, ranks, merged = vocabulary.merges.T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, _NO_MERGE_RANK)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._merged[ranks] = merged
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_ids = (
            pc.index_in(single_bytes, vocabulary.tokens).to_numpy().astype(np.int64)
        )
        self._sizes = pc.binary_length(vocabulary.tokens).to_numpy()
        self._cache = pa.record_batch(
            [[], []], pa.schema({"piece": pa.binary(), "ids": _TOKEN_IDS_TYPE})
        )

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Tokenize `texts`, which must be valid UTF-8."""
        pieces, piece_bounds = pretokenizer.split(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, id_bounds = ragged.from_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        bounds = id_bounds[piece_bounds]
        starts = ragged.lengths_to_offsets(self._sizes.take(ids))
        offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
        return TokenBatch(ids, offsets, bounds, self._vocabulary)

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return token IDs for distinct `pieces` and move short ones to the front of the cache."""
        positions = pc.index_in(self._cache["piece"], pieces)
        cache_hits = self._cache.filter(positions.is_valid())
        unused = self._cache.filter(positions.is_null())
        hit_idx = positions.drop_null().to_numpy()
        is_miss = np.ones(len(pieces), bool)
        is_short = _is_short(pieces)
        is_miss[hit_idx] = False
        short_idx = np.flatnonzero(is_miss & is_short)
        long_idx = np.flatnonzero(is_miss & ~is_short)
        miss_idx = np.concatenate([short_idx, long_idx])
        merged_long = pa.array(
            [self._merge_long(x) for x in pieces.take(long_idx).to_pylist()],
            _TOKEN_IDS_TYPE,
        )
        merged = pa.concat_arrays(
            [self._merge_short(pieces.take(short_idx)), merged_long]
        )
        ids = pa.concat_arrays(
            [cache_hits["ids"], self._unless_whole(pieces.take(miss_idx), merged)]
        )
        ids = ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))
        recently_used = pa.record_batch([pieces, ids], self._cache.schema).filter(
            is_short
        )
        self._cache = pa.concat_batches([recently_used, unused])[: self._cached_pieces]
        return ids

    def _unless_whole(
        self, pieces: pa.BinaryArray, merged: pa.ListArray
    ) -> pa.ListArray:
        if not self._vocabulary.whole_pieces:
            return merged
        whole_piece_ids = pc.index_in(pieces, self._vocabulary.tokens)
        singleton_lists = ragged.as_lists(whole_piece_ids, np.arange(len(pieces) + 1))
        return pc.if_else(whole_piece_ids.is_valid(), singleton_lists, merged)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def _merge_short(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply BPE merges in vectorized passes, merging each piece's lowest-rank pair per pass.

        Each piece is terminated by a sentinel ID that never merges.
        """
        data, offsets = ragged.from_binary(pieces)
        sentinel = len(self._sizes)
        ids = np.insert(self._byte_ids[data], offsets[1:], sentinel)
        ranks = self._rank(ids, np.roll(ids, -1))
        lengths = np.diff(offsets) + 1
        positions = np.arange(len(ids))
        output_ids = np.full(len(ids), sentinel, np.int32)
        bounds = ragged.lengths_to_offsets(lengths)
        while len(ids):
            starts = ragged.lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 != _NO_MERGE_RANK
            is_active = np.repeat(can_merge, lengths)
            done_idx = np.flatnonzero(~is_active)
            output_ids[positions[done_idx]] = ids[done_idx]
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._rank(ids[merge_idx - 1], ids[merge_idx])
            ranks[merge_idx] = self._rank(ids[merge_idx], ids[merge_idx + 2])
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            lengths = lengths[can_merge] - 1
            ids = ids[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
        is_token = output_ids != sentinel
        return ragged.as_lists(
            output_ids[is_token], ragged.lengths_to_offsets(is_token)[bounds]
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges using a doubly linked list and a min-heap.

        Heap entries whose rank no longer matches the current pair are stale and are skipped.
        """
        sentinel = len(self._sizes)
        ids = [
            sentinel,
            *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(),
            sentinel,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))

        def rank_at(pos: int) -> int:
            return self._rank_of_pair.get(
                ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE_RANK
            )

        heap = sorted(rank_at(pos) << 32 | pos for pos in range(len(ids) - 1))
        while heap[0] >> 32 != _NO_MERGE_RANK:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == rank_at(pos):
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), sentinel
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, rank_at(changed_pos) << 32 | changed_pos)
        return [token for token in ids if token != sentinel]


def _is_short(pieces: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(pieces).to_numpy() <= SHORT_PIECE_BYTES
