"""Split training texts into folds, so each text can be scored with out-of-fold counts."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64

from transfermart.llm.corpus import text

# Each text belongs to one fold. Every extra fold adds a copy of the context tables to each task.
NUM_FOLDS = 2


def text_fold() -> Column:
    """Assign a ``fold`` by text hash, so duplicate texts cannot leak across folds."""
    return pmod(xxhash64(text()), NUM_FOLDS).cast("int").alias("fold")


def iter_texts_by_fold(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(fold, texts)`` for each fold present in each batch."""
    for batch in batches:
        for fold in batch["fold"].unique():
            yield fold.as_py(), batch["text"].filter(pc.equal(batch["fold"], fold))
