"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task collects a node's full adjacency list.
The iteration count is logarithmic in the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starkeep.operators.joins import look_up
from starkeep.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `edges` must have two non-null columns of the same type.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = stage(_drop_self_loops_and_duplicates(directed_edges))
    while not _is_star_forest(directed_edges):
        directed_edges = stage(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest neighbor."""
    min_neighbors = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = look_up(edges, min_neighbors, "root")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = look_up(edges, min_neighbors, "node", "inner")
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return _drop_self_loops_and_duplicates(
        joined.select(child.alias("node"), col("smallest").alias("root"))
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    is_unconverged = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
