"""Near-duplicate detection using SimHash fingerprints and connected components.

Fingerprints are deduplicated, then bucketed into cells by the codewords of a covering code. Each
task emits only a spanning forest of the edges it finds, and the forests are merged into connected
components. No pair within the maximum Hamming distance is missed.

Null text is treated as empty, and long text is not truncated. A bit set in exactly half of the
shingle hashes is 0. Duplicate rows share a component, and null ids sort last. Empty input returns
no rows, and extra columns do not interfere.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from transfermart.llm import ragged
from transfermart.llm.corpus import (
    select_documents_by_key,
    pin,
    pin_result,
    row_key,
    text,
)
from transfermart.llm.covering_code import covering, find_nearest_codewords
from transfermart.llm.ragged import Words
from transfermart.llm.tasks import Columns, map_chunks, map_groups
from transfermart.operators.graph import connected_components
from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Target number of resident fingerprints per cell, which determines the cell count. A task compares
# at most about this many probes with as many residents; larger cells are split into such blocks.
FINGERPRINTS_PER_BLOCK = 500_000

_MIN_CELL_BITS = 8
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag per row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. ``component_id``
    is the smallest id in the connected component, or null if all its ids are null. Only the rows of
    one key with that id are kept. Texts without words get fingerprint 0, which is matched normally.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints_df = pin(compute_fingerprints(docs, shingle_words), scratch)
        distinct_df = pin(fingerprints_df.select("fingerprint").distinct(), scratch)
        components_df = connected_components(
            links(distinct_df, max_distance, scratch), scratch
        )
        joined_df = lookup(
            fingerprints_df,
            components_df.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
        )
        component = coalesce("component", "fingerprint").alias("component")
        members_df = pin(joined_df.select("key", "fingerprint", component), scratch)
        min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("first")
        return pin_result(
            lookup(
                members_df, members_df.groupBy("component").agg(min_key), ["component"]
            ).select(
                "key",
                "key.doc_id",
                "fingerprint",
                col("first.doc_id").alias("component_id"),
                (col("key") == col("first")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per `find_near_duplicates` component, preserving all columns."""
    return select_documents_by_key(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A non-empty text with fewer
    than `shingle_words` words forms a single shingle.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(pc.ascii_lower(chunk["text"]))
        sizes = np.minimum(words.counts, shingle_words)
        counts = words.counts - sizes + (sizes > 0)
        shingles = words.joined(
            ragged.ranges(words.offsets[:-1], counts), np.repeat(sizes, counts)
        )
        encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), "<u8")
        return [_majority_bits(hashes, counts)]

    return map_chunks(
        docs.select(row_key(), text()), fingerprint_chunk, "fingerprint long", ["key"]
    )


def links(
    distinct_df: DataFrame,
    max_distance: int,
    scratch: Scratch,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return edges that yield the same components as all fingerprint pairs within `max_distance`."""
    cell_bits = max(
        math.ceil(distinct_df.count() / block_size).bit_length(), _MIN_CELL_BITS
    )

    def assign_cells(chunk: pa.RecordBatch) -> Columns:
        code = covering(max_distance, cell_bits)
        fingerprints = _as_uint64(chunk["fingerprint"])
        probes, cells = code.visited_cells(fingerprints)
        cells = np.append(code.cells(find_nearest_codewords(fingerprints)), cells)
        assigned = np.append(fingerprints, probes)
        return [
            cells,
            assigned.view(np.int64),
            np.arange(len(assigned)) < len(fingerprints),
        ]

    def build_spanning_forest(block: pa.RecordBatch) -> Columns:
        fingerprints = _as_uint64(block["fingerprint"])
        is_resident = np.asarray(block["resident"])
        code = covering(max_distance, cell_bits)
        nodes = np.unique(fingerprints)
        cell = block["cell"][0].as_py()
        roots = np.arange(len(nodes))
        for pair in code.close_pairs(
            cell, fingerprints[~is_resident], fingerprints[is_resident]
        ):
            _union_pairs(roots, *np.searchsorted(nodes, pair))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return [
            nodes[endpoints].view(np.int64)
            for endpoints in (roots[non_roots], non_roots)
        ]

    cells_df = map_chunks(
        distinct_df, assign_cells, "cell long, fingerprint long, resident boolean"
    )
    blocks_df = _assign_blocks(cells_df, block_size, scratch)
    return map_groups(
        blocks_df, ["cell", "block"], build_spanning_forest, "source long, target long"
    )


def _assign_blocks(cells_df: DataFrame, block_size: int, scratch: Scratch) -> DataFrame:
    """Hash-partition each cell's residents and probes. A ``block`` pairs one partition of each."""
    is_resident = col("resident")
    grid_sizes_df = cells_df.groupBy("cell").agg(
        ceil(count_if(is_resident) / block_size).alias("rows"),
        ceil(count_if(~is_resident) / block_size).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    hash_value = xxhash64("fingerprint")
    row_start = pmod(hash_value, n_rows) * n_columns
    column_start = pmod(hash_value, n_columns)
    row_blocks = sequence(row_start, row_start + n_columns - 1)
    column_blocks = sequence(column_start, n_rows * n_columns - 1, n_columns)
    joined_df = lookup(
        cells_df, pin(grid_sizes_df.filter(n_rows > 0), scratch), ["cell"], "inner"
    )
    block = explode(when(is_resident, row_blocks).otherwise(column_blocks)).alias(
        "block"
    )
    return joined_df.select("cell", block, "fingerprint", "resident")


def _as_uint64(signed: pa.Array) -> np.ndarray:
    return signed.to_numpy().view(np.uint64)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a histogram per byte position."""
    bin_offsets = 256 * ragged.lengths_to_segment_ids(counts)
    majorities = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(bin_offsets + byte_values, minlength=256 * len(counts))
        set_bit_counts = histograms.reshape(-1, 256).astype(float) @ _BITS_OF_BYTE
        majorities.append(2 * set_bit_counts > counts[:, None])
    return np.packbits(np.hstack(majorities), bitorder="little").view("<i8")


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, with full path compression."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
