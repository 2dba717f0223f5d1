"""A lookup that enriches rows and clusters them by time for writing, in a single shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from transfermart.operators import hot_keys
from transfermart.storage.scratch import Scratch

# Target partition size bounds: large enough to avoid small files, small enough to sort in memory.
FEWEST_TASK_ROWS, MOST_TASK_ROWS = 10_000, 150_000


def clustered_lookup(
    facts: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    census: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Apply `enrich` to the distinct `keys`, including nulls, and add its columns to `facts`.

    `keys` must include ``hour``. Each partition holds a range of whole hours or part of a large
    hour, and the partition count scales with the input. Hot keys are salted across the partitions
    of their hour.

    `census` supplies the keys and row counts used for partitioning. It must have at least as many
    rows per key as `facts`, and may be cheaper to count.
    """
    key_counts = scratch.pin(census.groupBy(*keys).agg(count("*").alias("key_size")))
    enriched_keys = enrich(key_counts.select(*keys))
    added_columns = [name for name in enriched_keys.columns if name not in keys]
    dimension = enriched_keys.select(*keys, struct(*added_columns).alias("entry"))
    hour_partitions, num_partitions = _assign_hour_partitions(key_counts, keys)

    unioned = facts.unionByName(dimension, allowMissingColumns=True)
    assigned = unioned.join(
        broadcast(hour_partitions), col("hour").eqNullSafe(col("task_hour")), "left"
    )
    key_hash = xxhash64(*keys)
    span = col("task_span")
    offsets = (
        when(~array_contains("hot_hashes", key_hash), array(pmod(key_hash, span)))
        .when(isnull("entry"), array(pmod(xxhash64(*facts.columns), span)))
        .otherwise(sequence(lit(0).cast("long"), span - 1))
    )
    partition_id = (col("first_task") + col("task_offset")).cast("int").alias("task")
    salted = assigned.withColumn("task_offset", explode(offsets)).select(
        *unioned.columns, partition_id
    )

    # A join would reshuffle on all of its keys, whereas a window reuses the existing partitioning.
    matched_entry = first("entry", ignorenulls=True).over(
        Window.partitionBy(key_hash, "task", *keys)
    )
    enriched = salted.repartitionById(num_partitions, "task").withColumn(
        "own_entry", matched_entry
    )
    return enriched.filter(isnull("entry")).select(*facts.columns, "own_entry.*")


def _assign_hour_partitions(
    key_counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each hour's partition range and hot key hashes, and the total partition count."""
    (total_rows,) = key_counts.agg(zeroifnull(F.sum("key_size"))).first()
    rows_per_core = (
        total_rows // key_counts.sparkSession.sparkContext.defaultParallelism + 1
    )
    rows_per_partition = min(max(rows_per_core, FEWEST_TASK_ROWS), MOST_TASK_ROWS)
    hot_hash = when(col("key_size") > hot_keys.HOT_KEY_ROWS, xxhash64(*keys))
    hourly_stats = key_counts.groupBy(col("hour").alias("task_hour")).agg(
        F.sum("key_size").alias("hour_size"), collect_list(hot_hash).alias("hot_hashes")
    )
    # One row per clock hour keeps both the unpartitioned window and the broadcast small.
    preceding_rows = F.sum("hour_size").over(Window.orderBy("task_hour")) - col(
        "hour_size"
    )
    hour_partitions = hourly_stats.select(
        "task_hour",
        "hot_hashes",
        floor(preceding_rows / rows_per_partition).alias("first_task"),
        greatest(floor(col("hour_size") / rows_per_partition), lit(1)).alias(
            "task_span"
        ),
    )
    return hour_partitions, total_rows // rows_per_partition + 1
