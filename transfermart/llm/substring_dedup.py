"""Remove substrings that already appear in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would be quadratic. Instead, the text is sharded
by content so that identical word windows always land in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of its n-grams of half the window length.
   Adjacent windows usually share an anchor, and together they form a *passage*.
2. A passage whose anchor occurs in only one document cannot match and is not shuffled.
3. The rest are partitioned by anchor. To limit skew and bound shard size, windows with a hot anchor
   are partitioned individually by their own hash, and identical passages are deduplicated.
4. Each shard indexes its passages and queries the index for the longest match with an earlier
   document at each word position. Matches of at least one window are emitted.

Hashes are only used to route passages and join the results back. The index compares actual words.

Null text is treated as empty, null ids sort last, and duplicate rows get the same result.
Long text is processed without truncation. Empty input returns no rows, and extra columns do not
interfere.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from transfermart.llm import ragged
from transfermart.llm.corpus import ROW_KEY_TYPE, doc_id, pin, pin_result, row_key, text
from transfermart.llm.fm_index import FMIndex
from transfermart.llm.ragged import Words
from transfermart.llm.tasks import Columns, map_chunks, map_groups, with_mapped_column
from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

WINDOW_WORDS = 13

# Target number of distinct passages per shard. A passage is shorter than two windows.
PASSAGES_PER_SHARD = 8_000

# An anchor with more passages than this is treated as a hot key.
HOT_ANCHOR_THRESHOLD = 4_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_DOC_ID = (1 << 63) - 1

_ANCHORS_SCHEMA = "row_hash long, anchor long, uses int"
_PASSAGES_SCHEMA = f"key {ROW_KEY_TYPE}, first_word int, route long, passage string"
_MATCHES_SCHEMA = "route long, name long, first_holder long, for_first_holder boolean, start int, end int"
_DEDUPED_SCHEMA = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, text string"


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_passages: int = PASSAGES_PER_SHARD,
    hot_passages: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every span of `window` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open ranges of word
    indices, and the ``text`` without those words and their trailing whitespace. Windows are matched
    against the original input. Duplicates within a document or across rows with the same id are not
    removed, and texts shorter than a window are unchanged.
    """
    matches_df = _find_matches(docs, window, shard_passages, hot_passages)
    joined_df = lookup(
        docs.select(row_key(), doc_id(), text()), matches_df, ["key"]
    ).drop("key")
    return map_chunks(
        joined_df, _remove_matched_spans, _DEDUPED_SCHEMA, carry=["doc_id"]
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate text as in `remove_duplicate_spans`, dropping fully removed documents.

    Text without matches, including null text, is unchanged. All other columns are preserved.
    """
    matches_df = _find_matches(docs, window, PASSAGES_PER_SHARD, HOT_ANCHOR_THRESHOLD)
    df = lookup(
        docs.select(row_key(), struct("*").alias("document")), matches_df, ["key"]
    )
    is_unmatched = isnull("matches")
    original_text = col("document.text")
    input_text = when(is_unmatched, "").otherwise(original_text).alias("text")
    df = with_mapped_column(
        df, "cut", [input_text, "matches"], _remove_matched_spans, _DEDUPED_SCHEMA
    )
    retained_df = df.filter(is_unmatched | (col("cut.n_removed") < col("cut.n_words")))
    deduped_text = when(is_unmatched, original_text).otherwise(col("cut.text"))
    return retained_df.select(
        col("document").withField("text", deduped_text).alias("kept")
    ).select("kept.*")


def _find_matches(
    docs: DataFrame, window: int, shard_passages: int, hot_passages: int
) -> DataFrame:
    """Return an array of possibly overlapping ``matches`` for each ``key`` that has any."""
    keyed_df = docs.select(row_key(), text()).withColumn("row_hash", xxhash64("key"))
    with Scratch(docs.sparkSession) as scratch:
        anchors_df = pin(
            map_chunks(keyed_df, partial(_count_anchors, window), _ANCHORS_SCHEMA),
            scratch,
        )
        shared_df = pin(
            _shared_anchors(anchors_df, hot_passages), scratch, replacing=anchors_df
        )

        candidates_df = lookup(keyed_df, shared_df, ["row_hash"], "inner")
        extracted_df = map_chunks(
            candidates_df, partial(_extract_passages, window), _PASSAGES_SCHEMA
        )
        passages_df = pin(
            extracted_df.withColumn("name", xxhash64("passage")),
            scratch,
            replacing=shared_df,
        )

        matches_df = pin(_search_passages(passages_df, window, shard_passages), scratch)
        joined_df = lookup(
            passages_df.drop("passage"), matches_df, ["route", "name"], "inner"
        )
        doc_matches_df = joined_df.filter(
            (_doc_id_nulls_last() == col("first_holder")) == col("for_first_holder")
        )
        span = struct(
            *((col("first_word") + col(x)).alias(x) for x in ("start", "end"))
        )
        return pin_result(
            doc_matches_df.groupBy("key").agg(collect_set(span).alias("matches"))
        )


def _doc_id_nulls_last() -> Column:
    return coalesce("key.doc_id", lit(_MAX_DOC_ID))


def _shared_anchors(anchors_df: DataFrame, hot_passages: int) -> DataFrame:
    """Return each row's anchors that also occur in another row, and the subset that is hot."""
    counts_df = anchors_df.groupBy("anchor").agg(
        count("*").alias("rows"), F.sum("uses").alias("uses")
    )
    shared_df = counts_df.filter("rows > 1").select(
        "anchor", (col("uses") > hot_passages).alias("hot")
    )
    hot_anchor = when(col("hot"), col("anchor"))
    return (
        lookup(anchors_df.drop("uses"), shared_df, ["anchor"], "inner")
        .groupBy("row_hash")
        .agg(
            collect_set("anchor").alias("shared"), collect_set(hot_anchor).alias("hot")
        )
    )


def _search_passages(
    passages_df: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Find each distinct passage's matches, for its earliest document and for all later ones."""
    (distinct_count,) = passages_df.agg(approx_count_distinct("name")).first()
    n_shards = max(math.ceil(distinct_count / shard_passages), 1)
    distinct_df = passages_df.groupBy("route", "name", "passage").agg(
        F.min(_doc_id_nulls_last()).alias("first_holder"),
        F.max(_doc_id_nulls_last()).alias("last_holder"),
    )
    sharded_df = distinct_df.withColumn("shard", pmod(xxhash64("route"), n_shards))
    return map_groups(
        sharded_df, ["shard"], partial(_search_shard, window), _MATCHES_SCHEMA
    )


def _search_shard(window: int, shard: pa.RecordBatch) -> Columns:
    """Query each passage for its earliest document, and once for later ones, which share a result."""
    words = Words.of(shard["passage"])
    word_ids, _ = words.numbered()
    min_doc_ids = shard["first_holder"].to_numpy()
    max_doc_ids = shard["last_holder"].to_numpy()
    index = FMIndex(word_ids, words.offsets, min_doc_ids)

    multi_doc_rows = np.flatnonzero(max_doc_ids > min_doc_ids)
    query_rows = np.concatenate([np.arange(len(shard)), multi_doc_rows])
    doc_ids = np.concatenate([min_doc_ids, max_doc_ids[multi_doc_rows]])
    sizes = words.counts[query_rows]
    query_word_ids = word_ids[ragged.ranges(words.offsets[query_rows], sizes)]
    offsets = ragged.lengths_to_offsets(sizes)
    lengths = index.matching_statistics(
        query_word_ids, offsets, doc_ids, at_least=window
    )

    # Skip a match that is shorter than the one at the previous word, since it is just its suffix.
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    query_ids = np.searchsorted(offsets, starts, "right") - 1
    matched_passages = shard.select(["route", "name", "first_holder"]).take(
        query_rows[query_ids]
    )
    local_starts = starts - offsets[query_ids]
    return [
        *matched_passages.columns,
        query_ids < len(shard),
        local_starts,
        local_starts + lengths[starts],
    ]


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. Word indices are relative to the chunk."""

    rows: np.ndarray
    first_words: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def _find_anchor_runs(words: Words, hashes: np.ndarray, window: int) -> _AnchorRuns:
    size = max(window // 2, 1)
    ngram_hashes = _ngram_hashes(hashes, size)
    ngrams_per_window = window - size + 1
    min_hashes = ngram_hashes.copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    counts = np.maximum(words.counts - window + 1, 0)
    rows = ragged.lengths_to_segment_ids(counts)
    starts = ragged.ranges(words.offsets[:-1], counts)
    anchors = min_hashes[starts]
    indices = np.arange(len(starts))
    is_boundary = (anchors != np.roll(anchors, 1)) | (np.diff(rows, prepend=-1) != 0)
    # Also split runs longer than `ngrams_per_window` windows, which only occur in periodic text.
    run_starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_boundary)) % ngrams_per_window
        == 0
    )
    return _AnchorRuns(
        rows[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        anchors[run_starts],
    )


def _word_hashes(words: Words) -> np.ndarray:
    word_ids, distinct_words = words.numbered()
    encoded = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64).take(word_ids)


def _ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each word position."""
    combined = hashes * _HASH_MULTIPLIER
    for shift in range(1, size):
        combined[:-shift] += hashes[shift:]
        combined *= _HASH_MULTIPLIER
    return combined.view(np.int64)


def _count_anchors(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    runs = _find_anchor_runs(words, _word_hashes(words), window)
    anchors = pa.table(
        {"row_hash": chunk["row_hash"].take(runs.rows), "anchor": runs.anchors}
    )
    counts = anchors.group_by(anchors.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [column.combine_chunks() for column in counts.columns]


def _extract_passages(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    hashes = _word_hashes(words)
    runs = _find_anchor_runs(words, hashes, window)
    is_shared, is_hot = (
        np.isin(runs.anchors, chunk[x].flatten().to_numpy()) for x in ("shared", "hot")
    )
    route_by_anchor = is_shared & ~is_hot
    hot_starts = ragged.ranges(runs.first_words[is_hot], runs.windows[is_hot])
    starts = np.concatenate([runs.first_words[route_by_anchor], hot_starts])
    window_counts = np.concatenate(
        [runs.windows[route_by_anchor], np.ones_like(hot_starts)]
    )
    routing_keys = np.concatenate(
        [runs.anchors[route_by_anchor], _ngram_hashes(hashes, window)[hot_starts]]
    )
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    passages = words.joined(starts, window_counts + window - 1)
    return [
        chunk["key"].take(rows),
        starts - words.offsets[rows],
        routing_keys,
        passages,
    ]


def _remove_matched_spans(chunk: pa.RecordBatch) -> Columns:
    data, byte_offsets = ragged.from_binary(chunk["text"])
    word_starts = ragged.word_starts(data, byte_offsets)
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    rows, starts, ends = _merged_spans(chunk["matches"], word_offsets)
    span_offsets = np.searchsorted(rows, np.arange(len(word_offsets)))

    byte_starts = word_starts[word_offsets[rows] + starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[word_offsets[rows] + ends],
        byte_offsets[rows + 1],
    )
    retained_bytes = np.delete(
        data, ragged.ranges(byte_starts, byte_ends - byte_starts)
    )
    texts = ragged.as_binary(
        retained_bytes,
        byte_offsets - ragged.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return [
        np.diff(word_offsets),
        ragged.segment_sums(ends - starts, span_offsets),
        ragged.as_lists(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        texts.view(pa.string()),
    ]


def _merged_spans(
    matches: pa.ListArray, word_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent matches and return each span's row, start and end, in order."""
    # Pad each text by one position so that spans in adjacent texts are never merged.
    padded_offsets = word_offsets + np.arange(len(word_offsets))
    shifts = np.repeat(padded_offsets[:-1], matches.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(
            matches.flatten().field(x).to_numpy() + shifts, minlength=padded_offsets[-1]
        )
        for x in ("start", "end")
    )
    is_covered = np.cumsum(start_counts - end_counts) > 0
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(padded_offsets, ends, "right") - 1
    return rows, starts - padded_offsets[rows], ends - padded_offsets[rows]
