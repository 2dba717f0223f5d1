"""Corpus table readers and the column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from transfermart.session import session_settings
from transfermart.storage.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"

# The type of `row_key` as read back from Parquet. Mismatched join key types would add a shuffle.
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and `label_col`, aliased to ``label``, from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    label = col("label").cast("int")
    valid = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    bounds = valid.groupBy(doc_id()).agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return bounds.filter("label = highest").drop("highest")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to `fold` out of `num_folds`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text()).alias("text")


def row_key() -> Column:
    """Return the key for joining results back to documents, since ids may be duplicated or null."""
    return (
        struct(doc_id(), xxhash64(text()).alias("text_hash"))
        .cast(ROW_KEY_TYPE)
        .alias("key")
    )


def words(texts: Column, pattern: str = WORD) -> Column:
    """Tokenise each text into an array of words."""
    return regexp_extract_all(texts, lit(pattern), 0)


def collapse_whitespace(texts: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(texts, _IRREGULAR_WHITESPACE_PATTERN, " ")


def ascii_lower(texts: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(texts) == length(texts)
    translated = translate(texts, _UPPER_CASE, _UPPER_CASE.lower())
    return when(is_ascii, lower(texts)).otherwise(translated)


def pin(
    df: DataFrame, scratch: Scratch, replacing: DataFrame | None = None
) -> DataFrame:
    """Materialise a corpus-sized `df` via `Scratch.pin`, with zstd and shuffle cleanup."""
    with session_settings(df.sparkSession, _LOW_DISK_CONF):
        return scratch.pin(df, replacing)


def pin_result(df: DataFrame) -> DataFrame:
    """Materialise `df` in its own scratch space, so the upstream one can be cleaned up."""
    return pin(df, Scratch(df.sparkSession))


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all columns of the documents whose `row_key` matches a ``key`` in `keys`.

    Rows with the same id and text are deduplicated, breaking ties by a hash of the other columns.
    """
    document = struct("*")
    tie_break = xxhash64(to_json(document.dropFields("text")))
    deduped = docs.select(
        row_key(), document.alias("document"), tie_break.alias("tie_break")
    )
    deduped = deduped.groupBy("key").agg(
        min_by("document", "tie_break").alias("document")
    )
    return deduped.join(keys.select("key").distinct(), "key", "semi").select(
        "document.*"
    )
