"""Graph algorithms on an edge table with the columns ``source`` and ``target``.

Each iteration is a join and an aggregation whose result is checkpointed to shared storage. A node's
neighbours are aggregated rather than collected, so high-degree nodes need no extra memory.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

# PageRank shards a node's outgoing edges across tasks once their number exceeds this threshold.
EDGES_PER_SHARD = 100_000

# Reusing a seed lets a contracted cluster keep its low hash and quickly absorb its neighbours.
# Reseeding periodically preserves the convergence guarantee for long chains.
_STEPS_PER_SEED = 5


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest connected node) and component size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with its
    lowest-hashing neighbour, itself included, and self-loops are dropped. Each iteration removes
    a constant fraction of the nodes, so even a long chain converges in few iterations.
    """
    label_mappings = []
    remaining = scratch.pin(_undirected(edges))
    for iteration in count():
        mapping = scratch.pin(
            _min_neighbour_labels(remaining, seed=iteration // _STEPS_PER_SEED)
        )
        label_mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining, "source", mapping), "target", mapping
        )
        remaining = scratch.pin(
            _undirected(relabelled).filter("source != target"), replacing=remaining
        )
        if remaining.isEmpty():
            break

    # Later mappings are smaller, so compose them in reverse order.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "label", labels)
    labels = scratch.pin(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(labels, components, ["label"]).drop("label")


def _undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    ordered = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return ordered.distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("source", "target")
    source_hash, target_hash = (
        xxhash64(lit(seed), name) for name in ("source", "target")
    )
    min_endpoint = when(source_hash <= target_hash, col("source")).otherwise(
        col("target")
    )
    candidates = edges.select(
        explode(endpoints).alias("node"),
        min_endpoint.alias("label"),
        least(source_hash, target_hash).alias("priority"),
    )
    return candidates.groupBy("node").agg(min_by("label", "priority").alias("label"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unmapped nodes unchanged."""
    labels = mapping.select(col("node").alias(column), col("label").alias("renamed"))
    joined = lookup(df, labels, [column])
    return joined.withColumn(column, coalesce("renamed", column)).drop("renamed")


def page_rank(
    edges: DataFrame,
    scratch: Scratch,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with ``in_links``, ``out_links`` and its PageRank ``score``.

    Duplicate edges add weight. Dangling nodes distribute their score across all nodes, so the
    scores sum to 1. The edges are partitioned once; each iteration shuffles only scores.
    """
    weighted_edges = scratch.pin(
        edges.groupBy("source", "target").agg(F.count("*").alias("links"))
    )
    nodes = scratch.pin(_numbered_nodes(weighted_edges, edges_per_shard))
    node_count = max(nodes.count(), 1)
    transitions = (
        _routes(weighted_edges, nodes)
        .repartition("id", "shard")
        .sortWithinPartitions("id", "shard")
    )
    transitions.persist()

    # Each score has two parts: contributions from incoming edges and a uniform `base_score`.
    scores = nodes.select("id", "shards", lit(0.0).alias("inflow"))
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            source_scores = scores.filter("shards > 0").select(
                "id",
                explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
                (damping * (col("inflow") + base_score)).alias("passed"),
            )
            contributions = transitions.join(source_scores, ["id", "shard"]).select(
                col("receiver").alias("id"),
                lit(0).alias("shards"),
                (col("passed") * col("share")).alias("inflow"),
            )
            new_scores = (
                contributions.unionByName(
                    nodes.select("id", "shards", lit(0.0).alias("inflow"))
                )
                .groupBy("id")
                .agg(F.max("shards").alias("shards"), F.sum("inflow").alias("inflow"))
            )
            inflow_observation = Observation()
            new_scores = new_scores.observe(
                inflow_observation, F.sum("inflow").alias("total")
            )
            scores = scratch.pin(new_scores, replacing=scores)
            base_score = (1 - (inflow_observation.get["total"] or 0.0)) / node_count
    finally:
        transitions.unpersist()
    ranked = nodes.join(
        scores.select("id", (col("inflow") + base_score).alias("score")), "id"
    )
    return ranked.select("node", "in_links", "out_links", "score")


def _numbered_nodes(weighted_edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Return each node's degrees, a numeric ID and the shard count for its outgoing edges."""
    endpoints = array(
        struct(col("source").alias("node"), lit(True).alias("sends")),
        struct(col("target").alias("node"), lit(False).alias("sends")),
    )
    is_source, links = col("sends"), col("links")
    degrees = (
        weighted_edges.select(inline(endpoints), "links")
        .groupBy("node")
        .agg(
            F.sum(when(~is_source, links).otherwise(0)).alias("in_links"),
            F.sum(when(is_source, links).otherwise(0)).alias("out_links"),
            ceil(count_if(is_source) / edges_per_shard).cast("int").alias("shards"),
        )
    )
    # Sort first so that IDs are deterministic across task retries.
    return degrees.sortWithinPartitions("node").withColumn(
        "id", monotonically_increasing_id()
    )


def _routes(weighted_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's shard and transition probability (its share of the source's score)."""
    sources = nodes.select(col("node").alias("source"), "id", "out_links", "shards")
    targets = nodes.select(col("node").alias("target"), col("id").alias("receiver"))
    indexed_edges = lookup(
        lookup(weighted_edges, sources, ["source"]), targets, ["target"]
    )
    return indexed_edges.select(
        "id",
        pmod(F.hash("receiver"), "shards").alias("shard"),
        "receiver",
        (col("links") / col("out_links")).alias("share"),
    )


def earliest_arrivals(
    edges: DataFrame, origins: DataFrame, max_hops: int, scratch: Scratch
) -> DataFrame:
    """Find the nodes reachable from `origins` along paths with non-decreasing edge ``time``.

    Returns each non-origin ``node`` with the minimum ``hops`` and earliest ``arrival`` over paths
    of at most `max_hops`. An earlier arrival can only make more edges traversable, so one time per
    node is sufficient state, and only nodes whose arrival just improved are expanded.
    """
    edges = scratch.pin(edges.select("source", "target", "time").distinct())
    null_time = lit(None).cast(edges.schema["time"].dataType)
    visited = origins.select("node").distinct()
    visited = visited.withColumns(
        {"hops": lit(0), "arrival": null_time, "improved": lit(True)}
    )
    for hop in range(1, max_hops + 1):
        frontier = visited.filter("improved").select(
            col("node").alias("source"), "arrival"
        )
        if frontier.isEmpty():
            break
        candidates = (
            lookup(edges, frontier, ["source"], "inner")
            .filter(col("arrival").isNull() | (col("time") >= col("arrival")))
            .select(col("target").alias("node"), col("time").alias("offer"))
        )
        merged = (
            visited.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(*(F.min(name).alias(name) for name in ("hops", "arrival", "offer")))
        )
        improved = col("hops").isNull() | (col("offer") < col("arrival"))
        visited = scratch.pin(
            merged.select(
                "node",
                coalesce("hops", lit(hop)).alias("hops"),
                when(improved, col("offer")).otherwise(col("arrival")).alias("arrival"),
                improved.eqNullSafe(True).alias("improved"),
            ),
            replacing=visited,
        )
    return visited.filter("hops > 0").drop("improved")
