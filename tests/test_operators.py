"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from duetlens import plain_sql
from duetlens.operators.clustering import fit_kmeans
from duetlens.operators.components import components_by_joins, connected_components
from duetlens.operators.joins import asof_join, null_safe_join, lookup_join
from duetlens.operators.order_statistics import exact_quantiles, with_descending_rank
from duetlens.operators.overlap import set_overlaps
from duetlens.operators.sessions import with_session_start
from duetlens.operators.skipping import filter_by_keys
from duetlens.plans.catalog import sharing
from duetlens.plans.reports.stitching import stitch
from duetlens.registry import QUERIES
from tests.comparison import assert_same_table, run_sql
from tests.support import collect_multiset, day, make_df, make_timestamp


def make_grouped_values() -> list[tuple]:
    """Build (group, value) rows with ties, nulls, both signs, nearby values in one bucket, and the int64 limits."""
    rng = Random(1)
    pool = (
        [0] * 20
        + [None, -1, 1, 2**63 - 1, 2**63 - 2, -(2**63)]
        + [10**9 + offset for offset in range(20)]
    )
    values = [
        rng.choice([*pool, *(rng.randint(-5000, 10**7) for _ in range(40))])
        for _ in range(600)
    ]
    return [(rng.choice(["big", "big", "small", None]), value) for value in values] + [
        ("one", 5),
        ("none", None),
    ]


def test_descending_rank_counts_greater_values_per_group(spark):
    rows = make_grouped_values()

    def compute_rank(group, value):
        return (
            None
            if value is None
            else 1 + sum(g == group and v is not None and v > value for g, v in rows)
        )

    ranked_df = with_descending_rank(
        make_df(spark, "g string, v bigint", rows), ["g"], "v", "rank"
    )
    assert collect_multiset(ranked_df) == Counter(
        (group, value, compute_rank(group, value)) for group, value in rows
    )


def test_quantiles_are_exact(spark):
    rows = [
        (group, value)
        for group, value in make_grouped_values()
        if value is None or abs(value) < 2**53
    ]
    levels = {"least": 0.0, "low": 0.13, "median": 0.5, "greatest": 1.0}
    quantiles_df = exact_quantiles(
        make_df(spark, "g string, v bigint", rows), ["g"], "v", levels
    )
    stats_by_group = {row.g: row for row in quantiles_df.collect()}
    assert set(stats_by_group) == {"big", "small", "one", None}
    for group, row in stats_by_group.items():
        values = [v for g, v in rows if g == group and v is not None]
        expected = (
            len(values),
            np.mean(values),
            *np.quantile(values, list(levels.values())),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-12)


def in_small_shares(edges):
    return connected_components(edges, edges_per_task=12)


def test_ensemble_groups_match_sql_with_distributed_passes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sharing, "connected_components", in_small_shares)
    groups = QUERIES["ensemble_groups"](spark, odd_dir).toArrow()
    assert_same_table(
        groups, run_sql(plain_sql.build_statement("ensemble_groups"), odd_dir)
    )


@pytest.mark.parametrize(
    "components", [in_small_shares, connected_components, components_by_joins]
)
def test_connected_components_on_chain_star_and_random_edges(spark, components):
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        collect_multiset(components(make_df(spark, "a bigint, b bigint", edges)))
        == expected
    )


def test_small_graph_is_split_across_partitions(spark, monkeypatch):
    partition_sizes = Counter()

    def record_partition_sizes(edges_df):
        partition_sizes.update(
            collect_multiset(edges_df.selectExpr("spark_partition_id() AS task"))
        )
        return edges_df

    monkeypatch.setattr(
        "duetlens.operators.components._collapse_within_tasks", record_partition_sizes
    )
    assert (
        connected_components(
            spark.range(1, 401, numPartitions=1).selectExpr("id", "0L AS hub")
        ).count()
        == 400
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) <= 200


@pytest.mark.parametrize("block_size", [3, 1000])
def test_set_overlaps_are_exact_with_hot_members(spark, block_size):
    rng = Random(3)
    sets = {
        f"o{i:02}": {"hot", "also hot", *rng.sample("abcdefgh", i % 4)}
        for i in range(30)
    }
    sets |= {"apart": {"own"}, "near": {"a"}}
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    expected = Counter(
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    )
    assert (
        collect_multiset(
            set_overlaps(
                make_df(spark, "o string, m string", rows), "o", "m", block_size
            )
        )
        == expected
    )


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    rng = Random(4)
    gap = timedelta(minutes=5)
    microsecond = timedelta(microseconds=1)
    expected = []
    for key in ("a", None):
        session_start = event_time = make_timestamp(1)
        for interval in [
            timedelta(0),
            *rng.choices(
                [timedelta(0), microsecond, gap / 3, gap, gap + microsecond, 3 * gap],
                k=150,
            ),
        ]:
            event_time += interval
            session_start = event_time if interval > gap else session_start
            expected.append((key, event_time, session_start))
    events_df = make_df(spark, "k string, at timestamp", [row[:2] for row in expected])
    assert collect_multiset(
        with_session_start(events_df, ["k"], "at", gap, "start")
    ) == Counter(expected)


def test_null_keys_match_in_null_safe_join_but_not_lookup_join(spark):
    left_df = make_df(spark, "k string, a int", [("x", 1), (None, 2)])
    right_df = make_df(spark, "k string, b int", [("y", 3), (None, 4)])
    assert collect_multiset(
        null_safe_join(left_df, right_df, ["k"], "full")
    ) == Counter([("x", 1, None), (None, 2, 4), ("y", None, 3)])
    assert collect_multiset(lookup_join(left_df, right_df, ["k"])) == Counter(
        [("x", 1, None), (None, 2, None)]
    )


@pytest.mark.parametrize("keys", [[], [None, 7, 7], list(range(0, 300, 3))])
def test_filter_by_keys_returns_matching_rows_for_any_key_count(spark, keys):
    df = make_df(spark, "k int", [(key,) for key in [None, *range(300)]])
    filtered_df = filter_by_keys(
        df, make_df(spark, "k int", [(key,) for key in keys]), "k"
    )
    assert collect_multiset(filtered_df) == Counter(
        (key,) for key in set(keys) - {None}
    )


def test_asof_join_never_looks_ahead(spark):
    expected = [
        ("a", day(1), None),
        ("a", day(2), 20),
        ("a", day(4), 20),
        ("a", day(9), None),
        ("a", None, None),
    ]
    expected += [(None, day(9), None), ("b", day(9), None)]
    df = make_df(spark, "k string, on date", [row[:2] for row in expected])
    history_df = make_df(
        spark,
        "k string, on date, v int",
        [("a", day(2), 20), ("a", day(5), None), (None, day(1), 1)],
    )
    assert collect_multiset(asof_join(df, history_df, ["k"], "on")) == Counter(expected)


def test_kmeans_recovers_clusters_in_descending_centroid_order(spark):
    rng = Random(5)
    rows = [
        (
            true_label,
            centroid + rng.uniform(-0.04, 0.04),
            centroid + rng.uniform(-0.04, 0.04),
        )
        for true_label, (centroid, size) in enumerate([(0.9, 20), (0.5, 50), (0.1, 30)])
        for _ in range(size)
    ]
    points_df = make_df(spark, "planted int, x double, y double", rows)
    clusters_by_label = defaultdict(set)
    for true_label, cluster in points_df.select(
        "planted", fit_kmeans(points_df, ["x", "y"], 3)
    ).collect():
        clusters_by_label[true_label].add(cluster)
    assert clusters_by_label == {0: {0}, 1: {1}, 2: {2}}


def test_kmeans_accepts_fewer_distinct_points_than_clusters(spark):
    points_df = make_df(spark, "x double", [(0.5,)] * 3)
    assert collect_multiset(
        points_df.select(fit_kmeans(points_df, ["x"], 4).alias("cluster"))
    ) == Counter({(0,): 3})


@pytest.mark.parametrize("slot", [timedelta(days=1), timedelta(days=30)])
def test_stitching_is_independent_of_time_bucket_size(spark, odd_dir, slot):
    stitched_df = stitch(QUERIES["interest_series_scan"](spark, odd_dir), slot)
    assert_same_table(
        stitched_df.toArrow(),
        run_sql(plain_sql.build_statement("interest_series_stitch"), odd_dir),
    )
