"""Connected components using iterative joins. Each pass is materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import Workspace, materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for the undirected edges between ``left`` and ``right``.

    The root is the component's smallest node and has no row of its own. Alternating large-star
    and small-star steps (Kiveris et al. 2014) flatten a chain in a logarithmic number of passes.
    """
    edges = links_df.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    with Workspace(links_df.sparkSession) as workspace:
        edges = workspace.save(edges.distinct())
        changed = True
        while changed:
            changed = False
            for step in (_large_star, _small_star):
                updated_df = (
                    step(edges)
                    .groupBy("high", "low")
                    .agg(F.max("is_new").alias("is_new"))
                )
                edges, metrics = workspace.save_and_measure(
                    updated_df, new=F.count_if("is_new")
                )
                changed |= metrics["new"] > 0
        return materialize(edges.selectExpr("high AS node", "low AS root"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined_df = join_lookup(
        edges, _min_neighbours(edges, "low"), ["low"], ["high"], "left"
    )
    return joined_df.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS is_new"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "high"), ["high"], ["low"])
    return joined_df.selectExpr(
        "if(low > least, low, high) AS high", "least AS low", "low > least AS is_new"
    )
