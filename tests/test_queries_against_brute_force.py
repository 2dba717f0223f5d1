"""Test queries without a SQL spec against Python reference implementations or error bounds."""

import math
import re
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from transfermart.catalog import get_all_queries
from transfermart.functions.logs import TRANSFER_SIGNATURE, ZERO_ADDRESS
from transfermart.sql_specs import load_sql_spec, with_shared_definitions

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


class SourceTables:
    """Query a directory of source tables with DuckDB, returning rows as tuples."""

    def __init__(self, data_dir):
        self.connection = connect_duckdb(data_dir)

    def rows(self, sql):
        return self.connection.sql(with_shared_definitions(sql)).fetchall()

    def links(self, columns="", condition="true"):
        return self.rows(
            f"""SELECT lower(from_address) AS a, lower(to_address) AS b, {columns}
                FROM earliest_copies
                WHERE a <> b AND '{ZERO_ADDRESS}' NOT IN (a, b) AND {condition}"""
        )


def assert_estimates_within_tolerance(pairs):
    """Assert that at least 95% of estimates are within max(2, 5%) and all within max(5, 15%)."""
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(5, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


@check
def exact_log_amounts(rows, tables):
    expected = []
    for *key, data in tables.rows(
        f"""SELECT file_name, transaction_hash, log_index, data FROM staged_logs
            WHERE topics[1] = '{TRANSFER_SIGNATURE}'"""
    ):
        if not re.fullmatch("0x[0-9a-fA-F]{1,64}", data or ""):
            expected.append((*key, "invalid", None, None))
        elif (value := int(data, 16)) >= 10**38:
            expected.append((*key, "overflow", str(value), None))
        else:
            expected.append((*key, "ok", str(value), Decimal(value)))
    assert_same_rows(rows, expected)


@check
def address_components(rows, tables):
    components = {}
    for src, dst in tables.links():
        small, large = sorted(
            (components.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if small is not large:
            large |= small
            components |= dict.fromkeys(small, large)
    unique_components = {id(nodes): nodes for nodes in components.values()}
    labels = {object_id: min(nodes) for object_id, nodes in unique_components.items()}
    assert_same_rows(
        rows, [(a, labels[id(nodes)], len(nodes)) for a, nodes in components.items()]
    )


@check
def address_influence(rows, tables):
    edges = tables.links()
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = {*out_degree, *in_degree}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(rows, [(n, in_degree[n], out_degree[n], scores[n]) for n in nodes])


@check
def watched_fund_tracing(rows, tables):
    watched = {
        a
        for (a,) in tables.rows(
            "SELECT lower(address) FROM address_labels WHERE watched"
        )
    }
    edges = tables.links(
        "block_timestamp", "raw_amount > 0 AND block_timestamp IS NOT NULL"
    )
    frontier, arrivals = dict.fromkeys(watched, datetime.min), defaultdict(list)
    for depth in range(1, 7):
        reached = [
            (dst, time)
            for src, dst, time in edges
            if frontier.get(src, datetime.max) <= time
        ]
        frontier = dict(sorted(reached, reverse=True))
        for address, time in frontier.items():
            arrivals[address].append((depth, time))
    expected = [
        (a, *map(min, zip(*visits)))
        for a, visits in arrivals.items()
        if a not in watched
    ]
    assert_same_rows(rows, expected)


@check
def gains_from_opening_balances(rows, tables):
    balances = tables.rows(
        """SELECT blockchain, token_address, holder, raw_amount, usd_price / unit
           FROM (SELECT * REPLACE (lower(token_address) AS token_address, lower(holder) AS holder)
                 FROM opening_balances WHERE raw_amount > 0)
           LEFT JOIN any_case_units USING (blockchain, token_address)
           ORDER BY raw_amount, usd_price NULLS FIRST"""
    )
    realized_gains_fifo(
        rows, tables, {row[:3]: deque([[int(row[3]), row[4]]]) for row in balances}
    )


@check
def realized_gains_fifo(rows, tables, first_lots=()):
    lots = defaultdict(deque, first_lots)
    totals = defaultdict(Counter)
    for chain, token, sender, receiver, time, raw_amount, usd in tables.rows(
        """SELECT blockchain, lower(token_address), lower(from_address), lower(to_address),
                  block_timestamp, raw_amount, amount_usd
           FROM valued_events WHERE coalesce(raw_amount, 1) > 0
           ORDER BY block_timestamp, event_index, transaction_hash"""
    ):
        for holder in (
            {sender, receiver} - {None, ZERO_ADDRESS} if sender != receiver else ()
        ):
            queue, total = lots[chain, token, holder], totals[chain, token, holder]
            total["disposals"] += holder == sender
            if time is None or raw_amount is None:
                total["skipped"] += 1
                continue
            remaining = int(raw_amount)
            price = None if usd is None else usd / raw_amount
            if holder == receiver:
                queue.append([remaining, price])
                continue
            total["disposed"] += remaining
            while remaining and queue:
                quantity = min(remaining, queue[0][0])
                cost = queue[0][1]
                if price is None or cost is None:
                    total["unpriced"] += quantity
                else:
                    total.update(
                        matched=quantity,
                        proceeds=quantity * price,
                        cost=quantity * cost,
                    )
                    total["turnover"] += quantity * (abs(price) + abs(cost))
                remaining, queue[0][0] = remaining - quantity, queue[0][0] - quantity
                if not queue[0][0]:
                    queue.popleft()
            total["uncovered"] += remaining
    expected = [
        (*key, total["disposals"], total["skipped"])
        + tuple(
            float(total[name])
            for name in ("disposed", "matched", "unpriced", "uncovered")
        )
        + (float(total["proceeds"]), float(total["cost"]))
        for key, total in totals.items()
        if total["disposals"]
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    for row in rows:
        turnover = totals[row[:3]]["turnover"]
        assert row.gain_usd == pytest.approx(
            row.proceeds_usd - row.cost_usd, abs=1e-9 * turnover
        )


@check
def approx_transaction_counts(rows, tables):
    exact_rows = tables.rows(
        """SELECT grain, min(date_trunc(if(grain = 'all', 'day', grain), block_timestamp)),
                  count(*), count(DISTINCT transaction_hash)
           FROM token_transfers, (VALUES ('hour'), ('day'), ('all')) grains(grain)
           WHERE block_timestamp IS NOT NULL
           GROUP BY grain, date_trunc(nullif(grain, 'all'), block_timestamp)"""
    )
    exact_counts = {row[:3]: row[3] for row in exact_rows}
    assert_same_rows([row[:3] for row in rows], exact_counts)
    assert_estimates_within_tolerance((row[3], exact_counts[row[:3]]) for row in rows)


@check
def approx_active_addresses(rows, tables):
    counts, active = Counter(), defaultdict(set)
    for *key, sender, receiver in tables.rows(
        """SELECT blockchain, token_address, block_timestamp::DATE AS day, lower(from_address),
                  lower(to_address) FROM earliest_copies WHERE day IS NOT NULL"""
    ):
        counts[*key] += 1
        active[*key] |= {sender, receiver} - {None, ZERO_ADDRESS}

    def get_weekly_active(chain, token, day):
        return set().union(
            *(active[chain, token, day - timedelta(lag)] for lag in range(7))
        )

    assert_same_rows(
        [row[:4] for row in rows], [(*key, count) for key, count in counts.items()]
    )
    assert_estimates_within_tolerance(
        (r.day_estimate, len(active[r[:3]])) for r in rows
    )
    assert_estimates_within_tolerance(
        (r.week_estimate, len(get_weekly_active(*r[:3]))) for r in rows
    )


@check
def approx_transfer_quantiles(rows, tables):
    groups = tables.rows(
        """SELECT blockchain, token_address, list(amount_usd ORDER BY amount_usd)
           FROM valued_events WHERE amount_usd IS NOT NULL GROUP BY ALL"""
    )
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(amounts)) for *key, amounts in groups]
    )
    estimates = {row[:2]: row[3:] for row in rows}
    for *key, amounts in groups:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[*key]):
            low = amounts[max(math.floor((quantile - 0.01) * len(amounts)), 1) - 1]
            high = amounts[
                min(math.ceil((quantile + 0.01) * len(amounts)), len(amounts) - 1)
            ]
            assert low - 1e-9 * abs(low) <= estimate <= high + 1e-9 * abs(high)


@check
def approx_heavy_receivers(rows, tables):
    receivers = tables.rows(
        "SELECT blockchain, lower(to_address) FROM token_transfers WHERE to_address IS NOT NULL"
    )
    counts = Counter(receivers)
    chain_totals = Counter(chain for chain, _ in receivers)
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.005 * chain_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows} and len(
        {row[:2] for row in rows}
    ) == len(rows)
    for chain, address, total, estimate in rows:
        assert total == chain_totals[chain] and counts[chain, address] >= 0.004 * total
        assert abs(estimate - counts[chain, address]) <= 0.001 * total


@check
def address_kind_classifier(rows, tables):
    addresses = tables.rows(
        "SELECT lower(unnest([from_address, to_address])) FROM token_transfers"
    )
    assert sorted(row.address for row in rows) == sorted(
        {a for (a,) in addresses if a is not None}
    )
    for address, held_out, score, kind in rows:
        assert held_out == address.endswith(tuple("0123")) and 0 <= score <= 1
        assert kind == ("dapp" if score >= 0.5 else "eoa")
    labels = dict(
        tables.rows(
            """SELECT lower(address), min(kind) FROM address_labels WHERE kind IN ('eoa', 'dapp')
               GROUP BY 1 HAVING min(kind) = max(kind)"""
        )
    )
    held_out = [row for row in rows if row.held_out]
    dapp_scores, eoa_scores = (
        np.array(
            [row.dapp_score for row in held_out if labels.get(row.address) == kind]
        )
        for kind in ("dapp", "eoa")
    )
    if min(len(dapp_scores), len(eoa_scores)) >= 50:
        assert (np.sign(dapp_scores[:, None] - eoa_scores).mean() + 1) / 2 >= 0.8


@check
def address_segments(rows, tables):
    counts = tables.rows(
        f"""SELECT address, count(*) FILTER (sends), count(*) FILTER (NOT sends),
                   count(DISTINCT lower(token_address)), count(DISTINCT block_timestamp::DATE)
            FROM (SELECT *, lower(if(sends, from_address, to_address)) AS address
                  FROM earliest_copies, (VALUES (true), (false)) sides(sends))
            WHERE address <> '{ZERO_ADDRESS}' GROUP BY 1"""
    )
    assert_same_rows([row[:5] for row in rows], counts)
    if not rows:
        return
    rows = sorted(rows, key=lambda row: (np.log1p(row[1:5]).sum(), row.address))
    points = np.log1p([row[1:5] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(6))
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})

    def compute_inertia(groups):
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    segment_ids = np.unique(segments)
    clusters = [points[segments == segment] for segment in segment_ids]
    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(points, 6)) + 1e-9
    )
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (segment_ids[np.argmin(distances, axis=0)] == segments).mean() >= 0.97


@check
def hourly_activity_forecast(rows, tables):
    hourly_rows = tables.rows(
        """SELECT blockchain, date_trunc('hour', block_timestamp), count(DISTINCT transaction_hash)
           FROM earliest_copies WHERE block_timestamp IS NOT NULL GROUP BY ALL"""
    )
    counts = Counter({(chain, hour): count for chain, hour, count in hourly_rows})
    train_start = datetime(2025, 3, 1)
    train_end = datetime(2025, 3, 13)

    def compute_baseline(chain, hour):
        return (
            sum(
                counts[chain, datetime(2025, 3, day, hour.hour)] for day in range(1, 13)
            )
            / 12
        )

    expected = [
        (chain, hour, counts[chain, hour], compute_baseline(chain, hour))
        for chain in {
            chain for chain, hour in counts if train_start <= hour < train_end
        }
        for hour in (train_end + timedelta(hours=offset) for offset in range(48))
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    if rows:
        actual, baseline, forecast = np.array([row[2:] for row in rows]).T
        rmse = [
            np.sqrt(np.mean((predicted - actual) ** 2))
            for predicted in (forecast, baseline)
        ]
        assert (forecast >= 0).all() and rmse[0] <= 1.2 * rmse[1] + 0.5


@check
def suspicious_transfer_scores(rows, tables):
    events = tables.rows(
        "SELECT blockchain, transaction_hash, event_index FROM earliest_copies"
    )
    assert_same_rows([row[:3] for row in rows], events)
    assert all(0 <= row.score < math.inf for row in rows)
    labels = {row[:3]: row[3] for row in tables.rows("SELECT * FROM transfer_reviews")}
    flagged, cleared = (
        [r.score for r in rows if labels.get(r[:3]) is v] for v in (True, False)
    )
    if len(flagged) > 100:
        assert np.searchsorted(sorted(cleared), flagged).mean() / len(cleared) > 0.8


@check
def warehouse_catalog(rows, tables):
    derived_relations = {
        "transfer_view": ("transfer_source_view", "token_transfers"),
        "price_view": ("price_metadata_view", "asset_metadata,token_prices"),
        "enriched_transfers": ("enriched_transfers_full", "price_view,transfer_view"),
    }
    assert len({row[:2] for row in rows}) == len(rows) == 52
    for relation, column, description, depends_on, *counts, estimate in rows:
        query, dependencies = derived_relations.get(relation, (None, None))
        source = f"({load_sql_spec(query)})" if query else relation
        statement = (
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column})"
        )
        *expected, distinct = tables.connection.execute(
            f"{statement} FROM {source}"
        ).fetchone()
        assert description and depends_on == dependencies and counts == expected
        assert abs(estimate - distinct) <= max(5, 0.15 * distinct)


CASES = [
    (name, data)
    for data in ("odd", "sf0.001", "sf0.1", "single", "empty")
    for name in CHECKS
]


@pytest.fixture(scope="module")
def results(spark, data_dirs, run_ahead):
    queries = get_all_queries()

    def run_query(name: str, dataset: str) -> list:
        return queries[name](spark.newSession(), data_dirs[dataset]).collect()

    return run_ahead(run_query)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_passes_reference_check(case, results, data_dirs):
    name, dataset = case
    CHECKS[name](results[case].result(), SourceTables(data_dirs[dataset]))
