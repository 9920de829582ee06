"""Shortest paths by iterative edge relaxation. Each pass is materialized to truncate lineage."""

import heapq
from collections import defaultdict
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import Workspace, materialize

SINGLE_HOP_PASSES = 24
LINKS_PER_BLOCK = 200_000
# Number of passes between compactions of the per-pass results into one table.
_PASSES_PER_MERGE = 12

_RANKING_COLUMNS = ("cost", "hops", "previous")


def shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, cost, hops, previous)`` for every node reachable from ``sources``.

    ``links`` has ``tail``, ``head`` and a positive ``length``; ``sources`` has ``node``. Ties on
    cost are broken by fewest hops, then by smallest previous node.

    Each pass extends the routes improved by the previous pass (Bellman 1958), initially by one hop,
    and saves only its own improvements. A search that exceeds `SINGLE_HOP_PASSES` is following long
    paths, which would need one Spark job per link, so later passes run Dijkstra's algorithm within
    blocks of connected links.
    """
    initial_routes = sources.select(
        "node",
        F.lit(0.0).alias("cost"),
        F.lit(0).alias("hops"),
        F.lit(None).cast(sources.schema["node"].dataType).alias("previous"),
    )
    with Workspace(links.sparkSession) as workspace:
        frontier, metrics = workspace.save_and_measure(initial_routes, new=F.count("*"))
        routes, expand, passes = frontier, partial(_expand_frontier, links), 0
        while metrics["new"]:
            if passes == SINGLE_HOP_PASSES:
                expand = partial(
                    _across_blocks, workspace.save(_partition_links(workspace, links))
                )
            candidates = expand(frontier)
            existing = routes.join(candidates, "node", "left_semi").withColumn(
                "is_new", F.lit(False)
            )
            best = _select_best_routes(
                existing.unionByName(candidates.withColumn("is_new", F.lit(True))),
                "is_new",
            )
            improved = best.filter("is_new").drop("is_new")
            frontier, metrics = workspace.save_and_measure(improved, new=F.count("*"))
            routes, passes = routes.unionByName(frontier), passes + 1
            if passes % _PASSES_PER_MERGE == 0:
                routes = workspace.save(_select_best_routes(routes))
        return materialize(_select_best_routes(routes))


def _select_best_routes(routes: DataFrame, *tiebreakers: str) -> DataFrame:
    best = F.min(F.struct(*_RANKING_COLUMNS, *tiebreakers)).alias("best")
    return routes.groupBy("node").agg(best).select("node", "best.*")


def _expand_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    outgoing = join_lookup(
        links, frontier.withColumnRenamed("node", "tail"), ["tail"], ["head"]
    )
    return outgoing.selectExpr(
        "head AS node", "cost + length AS cost", "hops + 1 AS hops", "tail AS previous"
    )


def _partition_links(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Range-partition links into blocks by locality key, to colocate neighbouring links."""
    num_blocks = links.count() // LINKS_PER_BLOCK + 1
    if num_blocks == 1:
        return links.select(F.lit(0).alias("block"), "tail", "head", "length")
    keyed = join_lookup(
        links, _compute_locality_keys(workspace, links), ["tail"], ["head"], "left"
    )
    partitioned = keyed.repartitionByRange(num_blocks, "address", "tail", "head")
    return partitioned.select(
        F.spark_partition_id().alias("block"), "tail", "head", "length"
    )


def _compute_locality_keys(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Return each ``tail``'s ``address``: its cluster IDs from the coarsest level to the finest.

    Each level coarsens the graph by assigning every node to whichever of itself and its neighbours
    has the smallest hash, roughly halving a path. The clusters become the nodes of the next level.
    """
    both_directions = "stack(2, tail, head, head, tail) AS (tail, head)"
    edges = links.selectExpr(both_directions)
    levels = []
    while not edges.isEmpty():
        neighbours = edges.select(
            "tail", F.explode(F.array("tail", "head")).alias("near")
        )
        leader = F.min_by("near", F.xxhash64("near", F.lit(len(levels)))).alias(
            "leader"
        )
        levels.append(workspace.save(neighbours.groupBy("tail").agg(leader)))
        for _ in range(2):
            with_leader = join_lookup(edges, levels[-1], ["tail"], ["head"])
            edges = with_leader.selectExpr("head AS tail", "leader AS head")
        edges = workspace.save(edges.filter("tail != head").distinct())

    def extend_addresses(addresses: DataFrame, level: DataFrame) -> DataFrame:
        parents = addresses.selectExpr("tail AS leader", "address")
        members = join_lookup(level, parents, ["leader"], ["tail"], "left")
        address = F.array_append(F.coalesce("address", F.array()), F.xxhash64("leader"))
        return workspace.save(members.select("tail", address.alias("address")))

    root_addresses = levels.pop().select(
        "tail", F.array(F.xxhash64("leader")).alias("address")
    )
    return reduce(extend_addresses, reversed(levels), root_addresses)


def _across_blocks(links: DataFrame, frontier: DataFrame) -> DataFrame:
    columns = [*_RANKING_COLUMNS, "node"]

    def run_dijkstra(block: pa.Table, seeds: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for link in block.to_pylist():
            adjacency[link["tail"]].append((link["head"], link["length"]))
        seeds, visited = seeds.select(columns), {}
        queue = sorted(tuple(seed.values()) for seed in seeds.to_pylist())
        while queue:
            cost, hops, _, node = route = heapq.heappop(queue)
            if node not in visited:
                visited[node] = dict(zip(columns, route))
                for head, length in adjacency[node]:
                    heapq.heappush(queue, (cost + length, hops + 1, node, head))
        return pa.Table.from_pylist(list(visited.values()), seeds.schema)

    node_blocks = links.select(
        F.col("block").alias("entered"), F.col("tail").alias("node")
    ).distinct()
    blocks = links.groupBy("block").cogroup(
        frontier.join(node_blocks, "node").groupBy("entered")
    )
    return blocks.applyInArrow(run_dijkstra, frontier.select(columns).schema)
