"""Queries that run each operator on the full ``documents`` table, given ``(spark, data_dir)``.

Large outputs, such as text and token ids, are hashed so that two runs can be compared.
Models are trained on all but one fold of the ids, and ``held_out`` flags the evaluation rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from transfermart.llm import (
    bpe,
    exact_dedup,
    license_scan,
    lm_scoring,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)
from transfermart.llm.corpus import (
    in_fold,
    pin_result,
    read_documents,
    read_labels,
    collapse_whitespace,
)
from transfermart.llm.vocabulary import Vocabulary, tokenizer_file

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(tokenizer_file(MULTILINGUAL_RANKS))
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        (octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and output text hash."""
    normalized_text = trim(collapse_whitespace(col("text")))
    return substring_dedup.remove_duplicate_spans(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and word unigram models."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    return lm_scoring.score(docs, lm_scoring.train(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
        "n_bytes",
        "mixer_bits",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, failed quality rules, and whether it and its host pass."""
    basic_rules = lit(["few_words", "repeated_words"])
    return quality_rules.judge(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", basic_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    held_out = in_fold(0, 5)
    stats_df = pin_result(
        quality_classifier.document_statistics(read_documents(spark, data_dir))
    )
    model = quality_classifier.fit(
        stats_df, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _predictions(
        stats_df.select("doc_id", model.probability().alias("score")), held_out
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return exact_dedup.find_duplicates(read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = toxicity.train(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _predictions(toxicity.score(docs, model), held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed training sequences and its token id checksum."""
    return packing.pack(training_pieces(read_documents(spark, data_dir)).drop("tokens"))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Run `packing.tokenize_and_split` with the training vocabulary and add ``ids_crc32``."""
    vocabulary = Vocabulary.from_json(tokenizer_file(TRAINING_TOKENIZER))
    return packing.tokenize_and_split(docs, vocabulary, END_ID).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "tokens",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and license labels.

    ``score`` is the highest notice containment, 0.5 if a license is only mentioned, and otherwise 0.
    """
    mention_score = when(size("mentions") > 0, 0.5).otherwise(0.0)
    return license_scan.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        coalesce(array_max("notices.containment"), mention_score).alias("score"),
    )


def _predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
