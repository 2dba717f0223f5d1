"""Run vectorized NumPy and Arrow functions in Spark tasks, on chunks of bounded size."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transfermart.llm.ragged import lengths_to_offsets

# Target bytes of text per chunk, exceeded by at most one document. An operator's working memory
# is a small multiple of this.
CHUNK_BYTES = 1 << 21

Columns = Sequence[np.ndarray | pa.Array]

# Arrow batches are capped at the chunk size unless the session already sets this option. Spark's
# default is 64 MB, and both the JVM and the Python worker hold several copies.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_CHUNKS_PER_AGGREGATION = 16
_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply `function` to each chunk of `rows`, producing columns that match `schema`.

    Pass-through columns in `carry` are prepended, which requires one output row per input row.
    """
    fields = [*(rows.schema[name] for name in carry), *StructType.fromDDL(schema)]

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield [*(chunk[name] for name in carry), *function(chunk)]

    return map_partitions(rows, process_chunks, StructType(fields).toNullable())


def with_mapped_column(
    rows: DataFrame,
    output_col: str,
    input_cols: Sequence[Column | str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to `input_cols` and add its per-row result as a struct matching `schema`.

    All other columns stay in the JVM, so they may be of any size and type.
    """
    spark_schema, arrow_schema = _prepare(rows, schema)

    def process_batch(struct_array: pa.Array) -> pa.Array:
        chunks = _iter_chunks([pa.RecordBatch.from_struct_array(struct_array)])
        results = [_record_batch(function(chunk), arrow_schema) for chunk in chunks]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in each filter on its result.
    map_udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    return rows.withColumn(output_col, map_udf(struct(*input_cols)))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like `map_chunks`, but `function` iterates over a partition's chunks and may aggregate them."""
    spark_schema, arrow_schema = _prepare(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(_iter_chunks(batches)):
            yield _record_batch(columns, arrow_schema)
        # Release memory because the Python worker is reused by other tasks.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to columns that match `schema`. The caller must keep group sizes bounded."""
    spark_schema, arrow_schema = _prepare(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_record_batch(function(batch), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def partial_sum_by_key(
    chunks: Iterable[Columns], batch_size: int = _CHUNKS_PER_AGGREGATION
) -> Iterator[Columns]:
    """Group by the first column and sum the rest, `batch_size` chunks at a time, to reduce shuffle."""
    for batch in batched(chunks, batch_size):
        key_col, *value_cols = names = [str(i) for i in range(len(batch[0]))]
        table = pa.concat_tables(pa.table(list(chunk), names) for chunk in batch)
        totals = table.group_by(key_col, use_threads=False).aggregate(
            [(x, "sum") for x in value_cols]
        )
        yield [column.combine_chunks() for column in totals.columns]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below `target_size`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            yield from (
                batch[row_slice] for row_slice in slice_by_size(sizes, CHUNK_BYTES)
            )
        elif batch.num_rows:
            yield batch


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = (
        column if isinstance(column, pa.Array) else pa.array(column)
        for column in columns
    )
    cast_arrays = [
        array.cast(field.type) for array, field in zip(arrays, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(cast_arrays, schema=schema)


def _prepare(rows: DataFrame, schema: str | StructType) -> tuple[StructType, pa.Schema]:
    spark = rows.sparkSession
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(sc: SparkContext) -> None:
    """Distribute this package to current and future executors, as ``--py-files`` would.

    The archive is written under the `SparkFiles` root, which Spark serves and deletes on shutdown.
    """
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE.is_dir():
            return
        name = f"{_PACKAGE.name}-{uuid.uuid4().hex}"
        path = Path(SparkFiles.getRootDirectory(), name, f"{name}.zip")
        path.parent.mkdir()
        with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        sc.addPyFile(str(path))
        _shipped_contexts.add(sc)
