"""Tests for graph algorithms on difficult topologies: long chains, hubs and indirect paths."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import make_df
from transfermart.operators.graph import (
    connected_components,
    earliest_arrivals,
    page_rank,
)

EDGE_SCHEMA = "source int, target int"


def test_connected_components_separates_chain_hub_and_pair(spark, scratch):
    chain_edges = [(node + 1, node) for node in range(299)]
    hub_edges = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = make_df(
        spark, EDGE_SCHEMA, [*chain_edges, *hub_edges, (2001, 2000), (2000, 2001)]
    )
    expected = [
        (node, min_node, size)
        for min_node, size in [(0, 300), (1000, 100), (2000, 2)]
        for node in range(min_node, min_node + size)
    ]
    assert_same_rows(connected_components(edges_df, scratch).collect(), expected)


def test_sharding_hub_does_not_change_page_rank(sliced_finely, scratch):
    hub_edges = [(0, leaf) for leaf in range(1, 40)]
    edges_df = make_df(
        sliced_finely, EDGE_SCHEMA, [*hub_edges, (0, 1), (1, 0), (2, 1), (50, 2)]
    )
    unsharded, sharded = (
        page_rank(edges_df, scratch, iterations=3, edges_per_shard=size).collect()
        for size in (100, 4)
    )
    assert_same_rows(sharded, unsharded)
    assert sum(row.score for row in unsharded) == pytest.approx(1)


def test_longer_path_with_earlier_arrival_reaches_more_nodes(spark, scratch):
    direct_path = [(0, 2, 9)]
    indirect_path = [(0, 1, 1), (1, 2, 1)]
    downstream = [(2, 3, 5), (3, 4, 4), (3, 5, 6), (3, 0, 7)]
    edges_df = make_df(
        spark, f"{EDGE_SCHEMA}, time int", direct_path + indirect_path + downstream
    )
    arrivals_df = earliest_arrivals(
        edges_df, make_df(spark, "node int", [(0,), (0,)]), 3, scratch
    )
    assert_same_rows(arrivals_df.collect(), [(1, 1, 1), (2, 1, 1), (3, 3, 5)])
