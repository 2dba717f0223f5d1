"""Train a context-mixing language model on a corpus and use it to score documents.

The mixer processes every byte. Its hash tables are broadcast, so their size is capped. To cover
what they cannot hold of a large corpus, `UnigramModel` stores word counts in an unbounded
distributed table and adjusts the mixer's probability for each word.

The mixer's initial state and the unigram weight are learned from out-of-fold predictions on all
training texts.

Null texts are treated as empty, and long texts are processed in slices without truncation.
Duplicate rows are each counted and get the same score, up to rounding. IDs, including nulls, help
determine the training order and are passed through. Empty input returns no rows, and extra columns
are ignored.
"""

import math
from collections.abc import Buffer, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from transfermart.llm import ragged
from transfermart.llm.context_mixing import (
    Mixer,
    ByteStream,
    code_lengths,
    learn_from,
    counts_to_logits,
    count_table_cells,
)
from transfermart.llm.corpus import doc_id, pin, text
from transfermart.llm.folds import NUM_FOLDS, iter_texts_by_fold, text_fold
from transfermart.llm.tasks import Columns, map_chunks, map_partitions
from transfermart.llm.unigram import (
    FREQUENT_WORDS,
    PARTIAL_STATS_SCHEMA,
    PARTIAL_GAINS_SCHEMA,
    UnigramModel,
)
from transfermart.session import shuffle_partitions
from transfermart.storage.scratch import Scratch

# The tables grow with the corpus up to this many address bits, which gives a 64 MB broadcast.
# Each extra bit doubles that. All text is counted regardless; the cap only adds hash collisions.
# Training needs the same amount of memory again for each fold.
MAX_SLOT_BITS = 18

# Target bytes of text per mixer training task, which determines the number of tasks.
_LEARNING_BYTES = 1 << 23

# Each counting task builds and shuffles its own tables. About this much text amortizes that cost.
_COUNTING_BYTES = 1 << 26

_MIN_SLOT_BITS = 12
_SEGMENT_CELLS = 1 << 16

# Pre-aggregate counts in groups of this many tasks to limit the fan-in of each reducer.
_TASKS_PER_BUNDLE = 1_000

# Sparse encoding of one table segment: uint16 cell indices and float32 counts.
_SEGMENT_SCHEMA = "segment int, cells binary, counts binary"

# A task flushes its 32-bit counts after this many bytes, well before they could overflow.
_FLUSH_BYTES = 1 << 29


@dataclass(frozen=True)
class LanguageModel:
    """Predictor tables of ``2 ** slot_bits`` rows each, the initial mixer and the unigram model."""

    table: np.ndarray
    slot_bits: int
    mixer: Mixer
    unigrams: UnigramModel


@dataclass(frozen=True)
class _CompressedTable:
    """Wrapper that compresses a table when pickled and unpickles as a plain array.

    This saves disk space, because every executor stores a broadcast in its pickled form.
    """

    table: np.ndarray

    def __reduce__(self) -> tuple:
        return _decompress, (
            pa.compress(self.table, "zstd", asbytes=True),
            self.table.nbytes,
        )


def train(
    docs: DataFrame,
    most_slot_bits: int = MAX_SLOT_BITS,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Count all contexts and words in the corpus, then learn the mixing weights from all texts.

    A model trained on an empty corpus assigns eight bits to each byte.
    """
    spark = docs.sparkSession
    texts_df = docs.select(text(), text_fold())
    unigrams = UnigramModel.of(texts_df, frequent_words)
    corpus_bytes = unigrams.text_bytes
    slot_bits = max(min(corpus_bytes.bit_length() - 1, most_slot_bits), _MIN_SLOT_BITS)
    num_tasks = max(
        corpus_bytes // _COUNTING_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    table, out_of_fold_tables = _tables(texts_df.coalesce(num_tasks), slot_bits)

    # Use out-of-fold counts so that the mixer learns how much weight to give each predictor on
    # unseen text.
    broadcasts = [
        spark.sparkContext.broadcast(fold_counts)
        for fold_counts in zip(
            map(_CompressedTable, out_of_fold_tables), unigrams.outside
        )
    ]
    del out_of_fold_tables
    schema = f"fold int, n_bytes long, mixer_sums array<double>, {PARTIAL_GAINS_SCHEMA}"
    stats_df = map_partitions(
        _shuffle_for_training(docs, corpus_bytes),
        partial(_learn, slot_bits, broadcasts),
        schema,
    )
    try:
        with Scratch(spark) as scratch:
            stats_df = pin(stats_df, scratch)
            return LanguageModel(
                table,
                slot_bits,
                _average_mixers(stats_df),
                unigrams.fitted_to(stats_df),
            )
    finally:
        for fold_counts in broadcasts:
            fold_counts.destroy()


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability``.

    Byte counts include the `ByteStream` end marker, so an empty text has one byte. ``mixer_bits``
    is the code length under the mixer alone; see `UnigramModel.complete` for the other columns.
    Only rare words are shuffled.
    """
    payload = (
        _CompressedTable(model.table),
        model.slot_bits,
        model.mixer,
        model.unigrams.summary,
    )
    model_broadcast = docs.sparkSession.sparkContext.broadcast(payload)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        table, slot_bits, mixer, summary = model_broadcast.value
        stream = ByteStream(chunk["text"], slot_bits)
        bits, _ = code_lengths(stream, table, mixer)
        word_stats = summary.partial_figures(stream.words, stream.by_word(bits))
        return [
            np.diff(stream.offsets),
            ragged.segment_sums(bits, stream.offsets, np.float64),
            *word_stats,
        ]

    schema = f"n_bytes long, mixer_bits double, {PARTIAL_STATS_SCHEMA}"
    partial_scores_df = map_chunks(
        docs.select(doc_id(), text()), score_chunk, schema, ["doc_id"]
    )
    total_bits = col("mixer_bits") - col("saved_bits")
    return model.unigrams.complete(partial_scores_df).select(
        "*",
        total_bits.alias("bits"),
        (total_bits / col("n_bytes")).alias("bits_per_byte"),
        (total_bits * -math.log10(2)).alias("log10_probability"),
    )


def _decompress(packed: bytes, size: int) -> np.ndarray:
    table = np.empty(size, np.uint8)
    pa.input_stream(pa.py_buffer(packed), "zstd").readinto(table)
    return table.view(np.uint32)


def _tables(texts: DataFrame, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the full-corpus and out-of-fold logit tables using `counts_to_logits`.

    Each task counts into local tables and shuffles the non-zero cells by segment for aggregation.
    A frequent context therefore costs only one value per task and fold.
    """
    partials_df = map_partitions(
        texts, partial(_count_partition, slot_bits), _SEGMENT_SCHEMA
    )
    partials_df = partials_df.withColumn(
        "bundle", floor(spark_partition_id() / _TASKS_PER_BUNDLE)
    )
    subtotals_df = partials_df.groupBy("segment", "bundle").applyInArrow(
        _sum_segment_counts, _SEGMENT_SCHEMA
    )
    subtotals_df = subtotals_df.repartitionById(
        shuffle_partitions(texts.sparkSession), "segment"
    )
    totals_df = subtotals_df.groupBy("segment").applyInArrow(
        _sum_segment_counts, _SEGMENT_SCHEMA
    )
    counts = np.zeros((NUM_FOLDS, count_table_cells(slot_bits)), np.float32)
    with Scratch(texts.sparkSession) as scratch:
        for segment, *sparse_counts in pin(totals_df, scratch).toLocalIterator():
            counts.reshape(-1, _SEGMENT_CELLS)[segment] = _to_dense_counts(
                *sparse_counts
            )

    # Overwrite the per-fold counts with out-of-fold logits in place to save memory.
    table = np.empty(count_table_cells(slot_bits), np.uint32)
    out_of_fold_tables = counts.view(np.uint32)
    for start in range(0, len(table), _SEGMENT_CELLS):
        cells = slice(start, start + _SEGMENT_CELLS)
        totals = counts[:, cells].sum(axis=0, dtype=np.float64)
        table[cells] = counts_to_logits(totals)
        out_of_fold_tables[:, cells] = [
            counts_to_logits(totals - fold_counts) for fold_counts in counts[:, cells]
        ]
    return table, out_of_fold_tables


def _shuffle_for_training(docs: DataFrame, size: int) -> DataFrame:
    """Repartition and sort texts by hash so that training is independent of the input layout.

    Each partition holds a single fold. Hashing the ID spreads duplicate texts across that fold's
    partitions.
    """
    shards_per_fold = size // (NUM_FOLDS * _LEARNING_BYTES) + 1
    texts_df = docs.select(
        text(), text_fold(), xxhash64(doc_id(), text(), lit(0)).alias("lot")
    )
    partition_id = (col("fold") * shards_per_fold + pmod("lot", shards_per_fold)).cast(
        "int"
    )
    return texts_df.repartitionById(
        NUM_FOLDS * shards_per_fold, partition_id
    ).sortWithinPartitions("lot")


def _learn(
    slot_bits: int, shared: list[Broadcast], chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    mixer = Mixer()
    for fold, texts in iter_texts_by_fold(chunks):
        table, summary = shared[fold].value
        stream = ByteStream(texts, slot_bits)
        bits, mixer, mixer_sums = learn_from(stream, table, mixer)
        word_gains = summary.partial_gains(stream.words, stream.by_word(bits))
        yield [
            np.array([fold]),
            np.array([len(bits)]),
            pa.array([mixer_sums]),
            *word_gains,
        ]


def _average_mixers(stats_df: DataFrame) -> Mixer:
    """Return the byte-weighted average of the intermediate mixer states from all tasks."""
    by_position = stats_df.select("n_bytes", posexplode("mixer_sums")).groupBy("pos")
    means = sorted(by_position.agg(F.sum("col") / F.sum("n_bytes")).collect())
    return Mixer.of(np.array(means)[:, 1]) if means else Mixer()


def _count_partition(
    slot_bits: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros((NUM_FOLDS, count_table_cells(slot_bits)), "<u4")
    bytes_since_flush = 0
    for fold, texts in iter_texts_by_fold(chunks):
        stream = ByteStream(texts, slot_bits)
        stream.count_into(counts[fold])
        bytes_since_flush += len(stream.data)
        if bytes_since_flush > _FLUSH_BYTES:
            yield from _sparse_segments(counts)
            counts[:] = bytes_since_flush = 0
    if bytes_since_flush:
        yield from _sparse_segments(counts)


def _sparse_segments(counts: np.ndarray) -> Iterator[Columns]:
    for segment, segment_counts in enumerate(counts.reshape(-1, _SEGMENT_CELLS)):
        yield _to_sparse_batch(segment, segment_counts).columns


def _to_sparse_batch(segment: int, counts: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(counts != 0)
    binary_columns = (
        [array.tobytes()]
        for array in (cells.astype("<u2"), counts[cells].astype("<f4"))
    )
    return pa.record_batch(
        [np.int32([segment]), *binary_columns], ["segment", "cells", "counts"]
    )


def _to_dense_counts(cells: Buffer, counts: Buffer) -> np.ndarray:
    return np.bincount(
        np.frombuffer(cells, "<u2"), np.frombuffer(counts, "<f4"), _SEGMENT_CELLS
    )


def _sum_segment_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_SEGMENT_CELLS)
    for batch in batches:
        totals += _to_dense_counts(
            *(ragged.from_binary(batch[x])[0] for x in ("cells", "counts"))
        )
    yield _to_sparse_batch(key[0].as_py(), totals)
