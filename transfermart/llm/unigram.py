"""Exact word counts: the part of the language model that grows without bound with the corpus.

The counts have two uses. As a unigram model over ASCII-lowercased words plus one end-of-text token,
they are the baseline for better models. As a dictionary, they are interpolated with a byte-level
model to correct word probabilities where its short or crowded contexts cannot distinguish words.

The counts stay in a DataFrame: only the most frequent words are broadcast, and the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log10,
    log1p,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from transfermart.llm import ragged
from transfermart.llm.corpus import pin, pin_result, text
from transfermart.llm.folds import NUM_FOLDS, iter_texts_by_fold, text_fold
from transfermart.llm.ragged import Words
from transfermart.llm.tasks import Columns, map_partitions, partial_sum_by_key
from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

SMOOTHING = 0.5

# Candidate weights for mixing the dictionary with the byte-level model, from 1/1025 to 32/33.
_WEIGHTS = [1 / (1 + 2**power) for power in range(10, -6, -1)]

# Broadcast limits: the maximum number of words and the maximum bytes per word.
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 250_000, 32

# Each worker builds a hash table of the frequent words once, with 2**_SLOT_BITS slots.
_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.uint64([256**size - 1 for size in range(9)])

# Hash key: a word's first eight bytes, its last eight if it is longer, and its length. The key
# uniquely identifies words of up to _KEY_BYTES bytes.
_KEY = np.dtype([("first", np.uint64), ("last", np.uint64), ("size", np.int64)])
_KEY_BYTES = 16

_RARE_WORDS_FIELD = "rare array<struct<word: binary, odds: float>>"

# Per-text partial statistics from the frequent words, plus the rare words still to be joined.
PARTIAL_STATS_SCHEMA = (
    f"n_tokens long, known long, logs double, gain double, {_RARE_WORDS_FIELD}"
)

# Partial gain of each candidate weight on a chunk of training texts, plus the chunk's rare words.
PARTIAL_GAINS_SCHEMA = f"gains array<double>, {_RARE_WORDS_FIELD}"

# One column per fold, holding each word's out-of-fold count.
_OUT_OF_FOLD_COLUMNS = [f"outside_{fold}" for fold in range(NUM_FOLDS)]


@dataclass(frozen=True)
class UnigramSummary:
    """State sent to each task: corpus totals, `frequent` word counts and dictionary `weight`."""

    texts: int
    words: int
    distinct_words: int
    frequent: pa.Table
    weight: float = 0.5

    @property
    def byte_share(self) -> float:
        """The byte-level model's probability mass: its own weight plus the discounted mass.

        Each dictionary count is discounted by one, or one-off junk words would predict themselves.
        """
        return 1 - self.weight * (self.words - self.distinct_words) / max(self.words, 1)

    def partial_figures(self, words: Words, bits: np.ndarray) -> Columns:
        """Compute the `PARTIAL_STATS_SCHEMA` columns for each text.

        `bits` is each word's code length, including the whitespace or end token that follows it.
        """
        values = words.values.cast(pa.binary())
        log_odds = self._odds(words, bits)
        counts = self._counts_of(values)
        is_frequent, counts = (
            np.asarray(counts.is_valid()),
            counts.drop_null().to_numpy(),
        )
        offsets = ragged.lengths_to_offsets(is_frequent)[words.offsets]
        with np.errstate(divide="ignore"):
            gains = np.logaddexp(0, log_odds[is_frequent] + np.log(counts - 1))
        rare = [values.filter(~is_frequent), log_odds[~is_frequent]]
        return [
            words.counts + 1,
            np.diff(offsets),
            *(
                ragged.segment_sums(x, offsets, np.float64)
                for x in (np.log10(counts + SMOOTHING), gains)
            ),
            ragged.as_lists(
                pa.StructArray.from_arrays(rare, ["word", "odds"]),
                words.offsets - offsets,
            ),
        ]

    def partial_gains(self, words: Words, bits: np.ndarray) -> Columns:
        """Compute one `PARTIAL_GAINS_SCHEMA` row from the `words` and `bits` of held-out texts."""
        values = words.values.cast(pa.binary())
        log_odds = self._odds(words, bits)
        counts = self._counts_of(values)
        is_rare = np.asarray(counts.is_null())
        counts = counts.fill_null(0).to_numpy()
        rare = pa.StructArray.from_arrays(
            [values.filter(is_rare), log_odds[is_rare]], ["word", "odds"]
        )
        dict_log_odds = log_odds[counts > 1] + np.log(
            counts[counts > 1] - 1, dtype=np.float32
        )
        # Log-sum-exp trick: divide both probabilities by the larger one to avoid overflow.
        shift = np.maximum(dict_log_odds, 0)
        p_byte = np.exp(-shift)
        p_dict = np.exp(dict_log_odds - shift)
        byte_shares, odds_factors = self.candidates()
        gains = [
            np.log(p_byte + x * p_dict).sum(dtype=float) for x in odds_factors.tolist()
        ]
        gains = (
            np.array(gains) + shift.sum(dtype=float) + len(bits) * np.log(byte_shares)
        )
        return [
            ragged.as_lists(part, np.array([0, len(part)])) for part in (gains, rare)
        ]

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate weight's `byte_share` and its multiplier on the current odds."""
        byte_shares = np.array(
            [replace(self, weight=weight).byte_share for weight in _WEIGHTS]
        )
        return byte_shares, _WEIGHTS / byte_shares * self.byte_share / self.weight

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.BinaryArray]:
        """Hash index over `frequent`: slots, row keys, overflow rows and overflow words.

        Each slot holds a row index, or -1 if empty. A word overflows if it is too long for its key
        or loses its slot in a hash collision.
        """
        words = self.frequent["word"].combine_chunks()
        keys = _word_keys(words)
        hashes = _slots_of(keys)
        slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        rows_by_count = np.argsort(self.frequent["count"].to_numpy())
        slots[hashes[rows_by_count]] = rows_by_count
        overflow = np.flatnonzero(
            (slots[hashes] != np.arange(len(hashes))) | (keys["size"] > _KEY_BYTES)
        )
        # Empty slots (-1) point to the appended sentinel key.
        return slots, np.append(keys, np.zeros(1, _KEY)), overflow, words.take(overflow)

    def _counts_of(self, values: pa.BinaryArray) -> pa.ChunkedArray:
        """Look up each word's count, returning null for words not in `frequent`.

        Each word's key is compared with the key in its slot. On a mismatch, or if the word is too
        long for its key, the lookup falls back to the overflow words.
        """
        (slots, stored_keys, overflow, overflow_words), keys = self._index, _word_keys(
            values
        )
        rows = slots.take(_slots_of(keys))
        is_unresolved = (stored_keys.take(rows) != keys) | (keys["size"] > _KEY_BYTES)
        collisions = np.flatnonzero(is_unresolved & (rows >= 0))
        indices = pc.index_in(values.take(collisions), overflow_words).fill_null(-1)
        rows[collisions] = np.append(overflow, -1)[indices.to_numpy()]
        return self.frequent["count"].take(pa.array(rows, mask=rows < 0))

    def _odds(self, words: Words, bits: np.ndarray) -> np.ndarray:
        """Return the natural log-odds of one dictionary occurrence versus the byte-level model."""
        p_end = (self.texts + SMOOTHING) / (self.words + self.texts + 2 * SMOOTHING)
        occurrence_weight = self.weight / max(self.words, 1) / self.byte_share
        log_odds = bits * math.log(2) + math.log(occurrence_weight * (1 - p_end))
        log_odds[words.offsets[1:][words.counts > 0] - 1] += math.log(
            p_end / (1 - p_end)
        )
        return log_odds.astype(np.float32)


@dataclass(frozen=True)
class UnigramModel:
    """The full ``word``/``count`` table, materialized in the shared directory, and its summary.

    `outside` holds one out-of-fold summary per fold. `text_bytes` is the total size of the texts.
    """

    counts: DataFrame
    summary: UnigramSummary
    outside: list[UnigramSummary]
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> Self:
        """Build the model by counting every word in `docs`."""
        texts = docs.select(text(), text_fold())
        count_cols = ["count", *_OUT_OF_FOLD_COLUMNS]
        schema = ", ".join(["word binary", *(f"{name} long" for name in count_cols)])
        partial_counts = map_partitions(texts, _count_words, schema)
        counts = pin_result(
            partial_counts.groupBy("word").agg(*(F.sum(x).alias(x) for x in count_cols))
        )
        # Safe to collect: there are at most sqrt(2 * tokens) distinct counts.
        histogram = sorted(
            counts.groupBy("count").agg(count("*")).collect(), reverse=True
        )
        frequencies, n_words = np.array(histogram, np.int64).reshape(-1, 2).T
        cutoff = int(frequencies[np.cumsum(n_words) > frequent_words].max(initial=0))
        is_frequent = (col("count") > cutoff) & (
            octet_length("word") <= FREQUENT_WORD_BYTES
        )
        frequent = counts.filter(is_frequent).toArrow().combine_chunks()
        fold_stats = (
            texts.groupBy("fold").agg(count("*"), F.sum(octet_length("text"))).collect()
        )
        fold_sizes = {fold: n_texts for fold, n_texts, _ in fold_stats}
        corpus_totals = (
            sum(fold_sizes.values()),
            int(frequencies @ n_words),
            int(n_words.sum()),
        )
        agg_exprs = (
            array(zeroifnull(F.sum(x)), count_if(col(x) > 0))
            for x in _OUT_OF_FOLD_COLUMNS
        )
        oof_stats = enumerate(counts.agg(*agg_exprs).first())
        oof_totals = [
            (corpus_totals[0] - fold_sizes.get(fold, 0), *stats)
            for fold, stats in oof_stats
        ]
        summary, *oof_summaries = (
            UnigramSummary(
                *totals, pa.table({"word": frequent["word"], "count": frequent[name]})
            )
            for name, totals in zip(count_cols, [corpus_totals, *oof_totals])
        )
        return cls(
            counts, summary, oof_summaries, sum(n_bytes for *_, n_bytes in fold_stats)
        )

    def gains(self, df: DataFrame) -> np.ndarray:
        """Return the log-likelihood gain of each candidate weight, in nats.

        `df` must be pinned and contain ``fold`` and the `PARTIAL_GAINS_SCHEMA` columns. Rare words
        are joined to the counts table, so every word is scored with its out-of-fold count.
        """
        fold = col("fold")
        rare = lookup(
            df.select(fold, inline("rare")), self.counts.filter("count > 1"), ["word"]
        )
        # The log is null for words seen fewer than two times, so they contribute no gain.
        log_odds = col("odds") + log(array(*_OUT_OF_FOLD_COLUMNS)[fold] - 1)
        odds_factors = np.transpose(
            [summary.candidates()[1] for summary in self.outside]
        ).tolist()
        scored = rare.select(fold, log_odds.alias("odds")).filter(isnotnull("odds"))
        # As in `partial_gains`, compute each word's two probabilities once for all weights.
        scored = scored.withColumn("larger", greatest("odds", lit(0)))
        scored = scored.selectExpr(
            "*", "exp(-larger) AS mixed", "exp(odds - larger) AS counted"
        )
        shift, p_byte, p_dict = map(col, ("larger", "mixed", "counted"))
        rare_gains = scored.select(
            [shift + log(p_byte + lit(x)[fold] * p_dict) for x in odds_factors]
        )
        frequent_gains = df.selectExpr(
            *(f"gains[{n}] AS gain_{n}" for n in range(len(odds_factors)))
        )
        return np.array(
            [x or 0.0 for x in frequent_gains.union(rare_gains).groupBy().sum().first()]
        )

    def fitted_to(self, df: DataFrame) -> Self:
        """Return a copy of the model with the dictionary weight that maximizes `gains`."""
        weight = _WEIGHTS[self.gains(df).argmax()]
        return replace(self, summary=replace(self.summary, weight=weight))

    def complete(self, df: DataFrame) -> DataFrame:
        """Join the rare words and replace the `PARTIAL_STATS_SCHEMA` columns with final statistics.

        These are ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training
        total), ``unigram_log10`` (log probability under additive smoothing, with one class for all
        out-of-vocabulary tokens) and ``saved_bits`` (saved by the dictionary; may be negative).
        """
        summary = self.summary
        has_end_token = int(summary.texts > 0)
        train_tokens = summary.words + summary.texts
        log_normalizer = math.log10(
            train_tokens + SMOOTHING * (summary.distinct_words + has_end_token + 1)
        )

        def merge_partials(name: str) -> Column:
            return col(name) + zeroifnull(f"rare_{name}")

        log_count_sum = merge_partials("logs") + math.log10(summary.texts + SMOOTHING)
        gain = merge_partials("gain") + (col("n_tokens") - 1) * math.log(
            summary.byte_share
        )
        with Scratch(df.sparkSession) as scratch:
            indexed_df = pin(
                df.withColumn("row", monotonically_increasing_id()), scratch
            )
            return pin_result(
                indexed_df.join(self._rare_figures(indexed_df), "row", "left").select(
                    *df.drop("known", "logs", "gain", "rare").columns,
                    (merge_partials("known") + has_end_token).alias("n_known"),
                    lit(train_tokens).cast("long").alias("train_tokens"),
                    (log_count_sum - col("n_tokens") * log_normalizer).alias(
                        "unigram_log10"
                    ),
                    (gain / math.log(2)).alias("saved_bits"),
                )
            )

    def _rare_figures(self, indexed_df: DataFrame) -> DataFrame:
        rare = lookup(indexed_df.select("row", inline("rare")), self.counts, ["word"])
        # The log is null for words seen fewer than two times, so they contribute no gain.
        log_odds = col("odds") + log(col("count") - 1)
        return rare.groupBy("row").agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
            F.sum(_softplus(log_odds)).alias("rare_gain"),
        )


def _word_keys(words: pa.BinaryArray) -> np.ndarray:
    """Build the `_KEY` record for each word."""
    data, offsets = ragged.from_binary(words)
    byte_windows = np.ndarray(len(data) + 1, "V8", np.pad(data, (0, 8)), strides=(1,))
    keys = np.zeros(len(words), _KEY)
    sizes = np.diff(offsets)
    keys["first"] = byte_windows[offsets[:-1]].view("<u8") & _PREFIX_MASKS.take(
        sizes, mode="clip"
    )
    keys["size"], long_indices = sizes, np.flatnonzero(sizes > 8)
    keys["last"][long_indices] = byte_windows[offsets[1:].take(long_indices) - 8].view(
        "<u8"
    )
    return keys


def _slots_of(keys: np.ndarray) -> np.ndarray:
    """Hash the word bytes in each key to a slot index."""
    return (
        (keys["first"] * _HASH_MULTIPLIER + keys["last"]) * _HASH_MULTIPLIER
        >> 64 - _SLOT_BITS
    ).view(np.int64)


def _softplus(log_odds: Column) -> Column:
    return greatest(log_odds, lit(0)) + log1p(exp(-F.abs(log_odds)))


def _count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(pc.ascii_lower(chunk["text"]))
        word_ids, vocab = words.numbered()
        flat_indices = (
            np.repeat(chunk["fold"].to_numpy(), words.counts) * len(vocab) + word_ids
        )
        fold_counts = np.bincount(
            flat_indices, minlength=NUM_FOLDS * len(vocab)
        ).reshape(NUM_FOLDS, -1)
        total_counts = fold_counts.sum(axis=0)
        return [vocab, total_counts, *(total_counts - fold_counts)]

    return partial_sum_by_key(map(count_chunk, chunks))
