"""Graph analytics on transfers between addresses, across all chains and tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lower

from transfermart.models.events import (
    PARTIES,
    is_peer_transfer,
    lower_addresses,
    read_events,
)
from transfermart.operators.graph import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

MAX_HOPS = 6


def links(events: DataFrame) -> DataFrame:
    """Convert events to graph edges, excluding mints, burns and self-transfers."""
    peer_transfers = lower_addresses(events).filter(is_peer_transfer())
    edges = peer_transfers.withColumnsRenamed(
        {"from_address": "source", "to_address": "target", "block_timestamp": "time"}
    )
    return edges.filter(col("source") != col("target"))


def find_address_clusters(events: DataFrame) -> DataFrame:
    """Label each address in the graph with its connected component's smallest address and size."""
    components = connected_components(links(events), Scratch(events.sparkSession))
    return components.withColumnRenamed("node", "address")


def compute_address_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank for each address in the graph, counting every transfer as one edge."""
    ranks = page_rank(links(events), Scratch(events.sparkSession))
    return ranks.withColumnRenamed("node", "address")


def trace_funds(
    events: DataFrame, labels: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find unwatched addresses reachable from watched addresses through time-ordered transfers."""
    edges = links(events).filter(isnotnull("time") & (col("raw_amount") > 0))
    watched = labels.filter("watched").select(lower("address").alias("node"))
    reachable = earliest_arrivals(
        edges, watched, max_hops, Scratch(events.sparkSession)
    )
    return reachable.withColumnsRenamed(
        {"node": "address", "hops": "min_hops", "arrival": "first_reached"}
    )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the transfer graph."""
    return find_address_clusters(read_events(spark, data_dir, *PARTIES))


def address_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address by its direct and indirect incoming transfers using PageRank."""
    return compute_address_pagerank(read_events(spark, data_dir, *PARTIES))


def watched_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that funds from watched addresses could have reached within six hops."""
    events = read_events(spark, data_dir, *PARTIES, "raw_amount")
    return trace_funds(events, read_source(spark, data_dir, "address_labels"))
