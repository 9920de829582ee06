"""Test join, quantile, time series and graph operators against reference calculations."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrhythm.operators import routes, series
from roadrhythm.operators.components import connected_components
from roadrhythm.operators.joins import fits_broadcast, join_lookup
from roadrhythm.operators.quantiles import Histogram
from roadrhythm.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows, tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = ["hot"] * 200 + [None] * 100 + ["unlisted"] * 50 + ["cold"]
    df = spark.createDataFrame(list(zip(keys, range(len(keys)))), "key string, id int")
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, v int")
    salted_df = join_lookup(df, lookup_df, ["key"], ["id"], how, rows_per_task=10)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(spark, configure, no_broadcast):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df, lookup_df = (
        spark.range(size).withColumn("key", F.col("id") * 0) for size in (4000, 1)
    )
    joined_df = join_lookup(df, lookup_df.drop("id"), ["key"], ["id"], rows_per_task=50)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200


def test_only_small_tables_are_broadcastable(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**12))


def test_histogram_statistics_are_exact(spark):
    rng = random.Random(3)
    groups = {
        n: [rng.choice([-7, 0, 3, 3, 10, 2**40]) for _ in range(n)]
        for n in range(1, 25)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram = Histogram(["key"], "value")
    counts_df = histogram.of(
        spark.createDataFrame([*rows, (0, None)], "key int, value bigint")
    )
    quantiles = [0, 0.25, 0.5, 0.95, 1]
    aggregates = [
        histogram.count(),
        histogram.sum(),
        histogram.mean(),
        *map(histogram.quantile, quantiles),
    ]
    actual_df = counts_df.groupBy("key").agg(
        *(expr.alias(f"m{i}") for i, expr in enumerate(aggregates))
    )
    expected = [
        (k, k, sum(v), np.mean(v), *np.quantile(v, quantiles))
        for k, v in groups.items()
    ]
    assert_same_rows(actual_df, [*expected, (0, 0, 0, *[None] * 6)])


def test_moving_average_spans_12_preceding_to_11_following(spark):
    rows = [("gaps", i, None if i in (0, 15, 29) else i) for i in range(30)] + [
        ("silent", 0, None)
    ]
    imputed_df = spark.createDataFrame(rows, "key string, i int, v int").withColumn(
        "filled", series.MovingWindow(["key"], "i").impute("v")
    )
    expected = [
        ("gaps", 0, 6.0),
        ("gaps", 15, 333 / 23),
        ("gaps", 29, 22.5),
        ("silent", 0, 0.0),
    ]
    assert (
        tuples(imputed_df.filter("NOT v <=> filled"), "key", "i", "filled") == expected
    )


def test_minmax_scale_maps_constant_group_to_zero(spark):
    df = spark.createDataFrame(
        [(1, 10), (1, 20), (1, 50), (2, 7), (2, 7)], "key int, v int"
    )
    scaled = tuples(series.minmax_scale(df, ["key"], "v"), "key", "scaled_v")
    assert scaled == [(1, 0), (1, 0.25), (1, 1), (2, 0), (2, 0)]


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1100), 2000]
    ]
    assert tuples(roots_df) == expected


@pytest.mark.parametrize("single_hops", [routes.SINGLE_HOP_PASSES, 1])
def test_shortest_paths_break_ties_by_hops_then_predecessor(
    spark, monkeypatch, single_hops
):
    monkeypatch.setattr(routes, "SINGLE_HOP_PASSES", single_hops)
    monkeypatch.setattr(routes, "LINKS_PER_BLOCK", 30)
    rng = random.Random(2)
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(110)}
    edges = [(tail, head, rng.choice([0.5, 1.0, 1.5])) for tail, head in sorted(pairs)]
    paths_df = routes.shortest_paths(
        spark.createDataFrame(edges, "tail int, head int, length double"),
        spark.createDataFrame([(edges[0][0],)], "node int"),
    )
    expected = brute_force.dijkstra(edges, edges[0][0])
    assert len(expected) > 20
    assert_same_rows(paths_df, expected)


def test_shortest_paths_handle_thousands_of_hops(spark):
    edges_df = spark.range(5000).selectExpr(
        "id AS tail", "id + 1 AS head", "0.5D AS length"
    )
    paths_df = routes.shortest_paths(edges_df, spark.range(1).toDF("node"))
    assert tuples(paths_df) == [
        (n, n / 2, n, n - 1 if n else None) for n in range(5001)
    ]


def test_long_path_with_shuffled_ids_converges_in_few_block_passes(spark, monkeypatch):
    across_blocks_spy = Mock(wraps=routes._across_blocks)
    monkeypatch.setattr(routes, "_across_blocks", across_blocks_spy)
    monkeypatch.setattr(routes, "SINGLE_HOP_PASSES", 1)
    monkeypatch.setattr(routes, "LINKS_PER_BLOCK", 300)
    nodes = random.Random(4).sample(range(1000), 1000)
    edges = [(tail, head, 1.0) for tail, head in zip(nodes, nodes[1:])]
    paths_df = routes.shortest_paths(
        materialize(spark.createDataFrame(edges, "tail int, head int, length double")),
        spark.createDataFrame([(nodes[0],)], "node int"),
    )
    assert_same_rows(paths_df, brute_force.dijkstra(edges, nodes[0]))
    assert across_blocks_spy.call_count < 25
