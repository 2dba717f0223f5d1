"""Exact deduplication with a stateful streaming query, using only built-in expressions.

Texts are compared after collapsing each run of whitespace to one space. Input batches are appended
to a store of normalised texts. A stream over the store keeps one RocksDB entry per digest, with no
watermark or TTL: the copy count, the smallest id, and the file and row containing that document's
text. A repeated digest only marks a candidate duplicate. Candidates are then compared byte for
byte, so a hash collision never drops a document.

Null texts are treated as empty, long texts are compared in full, and null ids sort last. Identical
rows are reduced to one. Empty input produces no rows, and extra columns are allowed.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from transfermart.llm.corpus import (
    ROW_KEY_TYPE,
    select_documents_by_key,
    pin,
    pin_result,
    row_key,
    collapse_whitespace,
    text,
)
from transfermart.operators.joins import lookup
from transfermart.sources.tables import stream_files
from transfermart.storage.files import Folder, TempFolder
from transfermart.storage.scratch import Scratch
from transfermart.streaming.runner import MicroBatch, start_stream

_TEXTS_SCHEMA = f"key {ROW_KEY_TYPE}, text string, digest binary"


def sha256(texts: Column) -> Column:
    """Return each text's SHA-256 digest as 32 bytes."""
    return unhex(sha2(texts, 256))


class DuplicateStore:
    """Stores all ingested texts and the streaming state in a `folder` shared by the executors.

    Reopening the folder with the same `digest` function resumes from its checkpoint. A store
    supports one writer at a time and requires a file system with atomic directory renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._folder = folder
        self._digest = digest
        self._texts, self._entries, self._progress = (
            f"{folder}/{subdir}" for subdir in ("texts", "entries", "progress")
        )

    def add(
        self,
        docs: DataFrame,
        files_per_batch: int | None = None,
        name: str | None = None,
    ) -> None:
        """Ingest `docs` atomically, then run the stream over all unprocessed files.

        Ingestion is idempotent per `name`, so a failed call can be retried.
        Without a name, every call ingests a new batch.
        """
        ingest_id = (
            uuid.uuid4() if name is None else uuid.uuid5(uuid.NAMESPACE_URL, name)
        )
        self._store_once(docs, ingest_id.hex)
        stream = stream_files(
            self._spark, self._texts, _TEXTS_SCHEMA, max_files=files_per_batch
        )
        entries = (
            _with_text_location(stream)
            .groupBy("digest")
            .agg(count("*").alias("copies"), F.min("holder").alias("keeper"))
        )
        start_stream(entries, self._log_entries, self._progress).awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

        Each duplicate group keeps exactly one row, with the smallest id, regardless of arrival
        order. Null and empty texts form one group. Requires at least one prior call to `add`.
        """
        reader = self._spark.read.schema(_TEXTS_SCHEMA)
        stored = _with_text_location(
            reader.parquet(self._texts, recursiveFileLookup=True)
        )
        # Copy counts only increase, so the highest count identifies an entry's latest state.
        changelog = self._spark.read.parquet(self._entries).filter("copies > 1")
        entries = changelog.groupBy("digest").agg(
            max_by("keeper", "copies").alias("keeper")
        )
        with Scratch(self._spark) as scratch:
            # Use a shuffle hash join with the entries as the build side to avoid sorting the texts.
            candidates = pin(
                lookup(stored, entries.hint("shuffle_hash"), ["digest"], "inner"),
                scratch,
            )
            groups = _verify_duplicate_groups(candidates, scratch)
            joined = stored.drop("text").join(groups, "holder", "left")
            canonical = coalesce("keeper", "holder")
            return pin_result(
                joined.select(
                    "holder.key",
                    "holder.key.doc_id",
                    canonical["key"]["doc_id"].alias("keep_id"),
                    coalesce("group_size", lit(1)).alias("group_size"),
                    (canonical == col("holder")).alias("kept"),
                    "digest",
                )
            )

    def _store_once(self, docs: DataFrame, ingest_id: str) -> None:
        texts_dir = Folder(self._spark, self._texts)
        if texts_dir.has(ingest_id):
            return
        texts = docs.select(row_key(), collapse_whitespace(text()).alias("text"))
        hashed = texts.withColumn("digest", self._digest(col("text")))
        staging_dir = TempFolder(self._spark, self._folder, "incoming")
        try:
            hashed.write.parquet(staging_dir.path, compression="zstd")
            staging_dir.publish(texts_dir, ingest_id)
        finally:
            staging_dir.remove()

    def _log_entries(self, batch: MicroBatch) -> None:
        """Append a micro-batch's entries to the changelog. Duplicates from a replay are harmless."""
        batch.rows.write.parquet(self._entries, mode="append")


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Ingest `docs` into a temporary store and return its `DuplicateStore.verdicts`."""
    with Scratch(docs.sparkSession) as scratch:
        store = DuplicateStore(docs.sparkSession, scratch.location("store"))
        store.add(docs)
        return store.verdicts()


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_duplicates` marks as ``kept``, with all their columns."""
    return select_documents_by_key(docs, find_duplicates(docs).filter("kept"))


def _with_text_location(df: DataFrame) -> DataFrame:
    """Add a ``holder`` struct that locates each row's text and sorts the canonical row first."""
    metadata_cols = ("_metadata.file_name", "_metadata.row_index")
    location = struct(isnull("key.doc_id").alias("lacks_id"), "key", *metadata_cols)
    return df.select("digest", location.alias("holder"), "text")


def _verify_duplicate_groups(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each candidate's ``keeper`` and ``group_size`` among rows with byte-identical text.

    On a hash collision, texts that differ from the digest's canonical text are grouped by content.
    """
    canonical = candidates.filter("holder = keeper").select(
        "digest", col("text").alias("original")
    )
    colliding_text = when(col("text") != col("original"), col("text")).alias(
        "differing"
    )
    joined = lookup(candidates, canonical, ["digest"], "inner")
    members = pin(
        joined.select("holder", struct("digest", colliding_text).alias("group")),
        scratch,
    )
    groups = members.groupBy("group").agg(
        F.min("holder").alias("keeper"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["group"], "inner").drop("group")
