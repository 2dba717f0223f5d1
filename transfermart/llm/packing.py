"""Pack tokenized documents into fixed-length training sequences with little padding.

Null or empty texts still produce an end token, and long texts are split but never truncated. Null
IDs and duplicate rows are packed like any other row. Empty input returns no rows. Extra document
columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from transfermart.llm import ragged
from transfermart.llm.bpe import TokenBatch, map_tokens
from transfermart.llm.corpus import pin_result
from transfermart.llm.tasks import Columns, map_groups
from transfermart.llm.vocabulary import Vocabulary

SEQUENCE_TOKENS = 1024

# Target number of pieces per packing shard. Shards receive only lengths, not tokens, and each gets
# the same length distribution.
SHARD_PIECES = 250_000

# Free-space thresholds for closing a sequence, as fractions of its capacity. Each shard tries all
# of them and keeps the best result: with few pieces, requiring exact fits wastes more than it saves.
_SLACKS = (0, 1 / 256, 1 / 64)


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``,
    and ``tokens`` as little-endian 32-bit IDs. Only a document's first piece can be partial. A null
    or empty text yields one piece containing only `eos_token_id`. Rows are not deduplicated.
    """

    def split_into_pieces(doc_ids: pa.Array, tokens: TokenBatch) -> Columns:
        token_ids = np.insert(tokens.ids.astype("<u4"), tokens.bounds[1:], eos_token_id)
        doc_lengths = np.diff(tokens.bounds) + 1
        counts = -(-doc_lengths // capacity)
        doc_idx = ragged.lengths_to_segment_ids(counts)
        piece_idx = ragged.ranges(np.zeros_like(counts), counts)
        ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        token_bytes = ragged.as_binary(token_ids, ragged.lengths_to_offsets(lengths))
        return [doc_ids.take(doc_idx), piece_idx, ends - lengths, lengths, token_bytes]

    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return map_tokens(docs, vocabulary, split_into_pieces, schema)


def pack(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are contiguous from offset 0. A full piece forms its own sequence and is never shuffled.
    Pieces of equal length are placed in input order. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and all others are preserved. Any length outside 1 to `capacity` fails the job.
    """
    length = col("length").cast("long")
    length_error = raise_error(lit(f"every length must be from 1 to {capacity}"))
    indexed_df = pin_result(
        pieces_df.select(
            monotonically_increasing_id().alias("number"),
            when(length.between(1, capacity), length)
            .otherwise(length_error)
            .alias("size"),
            struct("*").dropFields("sequence_id", "offset").alias("row"),
        )
    )
    full_df, partial_df = (indexed_df.filter(f"size {op} {capacity}") for op in "=<")
    num_shards = max(math.ceil(partial_df.count() / shard_pieces), 1)

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by([("size", "descending"), ("number", "ascending")])
        shard = shard.take(_placement_order(shard["size"].to_numpy(), capacity))
        sizes = shard["size"].to_numpy()
        packings = (
            pack_sum_of_squares(sizes, capacity, int(fraction * capacity))
            for fraction in _SLACKS
        )
        bin_ids, offsets = min(
            packings, key=lambda packing: np.count_nonzero(packing[1] == 0)
        )
        return [shard["number"], shard["number"].take(bin_ids), offsets]

    sharded_df = partial_df.select(
        "number", "size", pmod(xxhash64("number"), num_shards).alias("shard")
    )
    assignments_df = map_groups(
        sharded_df, ["shard"], pack_shard, "number long, sequence_id long, offset long"
    )
    packed_df = partial_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )
    return packed_df.union(full_df.select("row.*", "number", lit(0).cast("long")))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``tokens`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    grouped_df = packed_df.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "tokens"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    sizes: np.ndarray, capacity: int, slack: int = 0
) -> tuple[np.ndarray, ...]:
    """Pack items in order and return each item's bin ID and offset within that bin.

    A bin's ID is the index of its first item. With N(g) open bins that have a remaining gap of g,
    each item is placed to minimize the sum of N(g)^2 (Csirik, Johnson, Kenyon, Orlin, Shor and
    Weber, 2006), which keeps gaps of every size available. Ties go to the tightest fit. A bin with
    a gap of at most `slack` counts as closed.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum when a bin is added to or removed from a gap size. New bins start at `capacity`.
    add_cost = (np.arange(capacity) > slack).astype(float)
    remove_cost = np.append(np.full(capacity, np.inf), 0)
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    for item, size in enumerate(sizes.tolist()):
        new_gap = int((remove_cost[size:] + add_cost[: capacity + 1 - size]).argmin())
        old_gap = new_gap + size
        bin_id = item if old_gap == capacity else bins_by_gap[old_gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        bin_ids[item], offsets[item] = bin_id, capacity - old_gap
        for gap in {old_gap, new_gap} - {capacity}:
            count = len(bins_by_gap[gap])
            is_open = gap > slack
            add_cost[gap] = (1 + 2 * count) * is_open
            remove_cost[gap] = (1 - 2 * count) * is_open if count else np.inf
    return bin_ids, offsets


def _placement_order(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the placement order for items that are sorted by descending size.

    Pairs that fill a bin exactly come first, then items larger than half a bin, which each need
    their own. The rest follow round-robin from large to small, so that sizes stay mixed to the end.
    """
    rank_in_size = np.arange(len(sizes)) - np.searchsorted(-sizes, -sizes)
    unpaired_rank = (
        rank_in_size - np.bincount(sizes, minlength=capacity)[capacity - sizes]
    )
    paired = np.flatnonzero(unpaired_rank < 0)
    unpaired = np.flatnonzero(unpaired_rank >= 0)
    pair_order = np.lexsort(
        (rank_in_size[paired], np.minimum(sizes, capacity - sizes)[paired])
    )
    round_idx = np.where(2 * sizes > capacity, -1, unpaired_rank)
    return np.concatenate(
        [paired[pair_order], unpaired[np.argsort(round_idx[unpaired], kind="stable")]]
    )
