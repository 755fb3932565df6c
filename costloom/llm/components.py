"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014).

Each step is a per-node min aggregation and a join, so no task ever collects a node's adjacency list, and even a
chain converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from costloom.llm.frames import stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges with ``node > root``, return one row per node with its component's smallest node as ``root``.

    The root nodes themselves have no row in the result.
    """
    edges_df = stored(edges_df, "links")
    while True:
        parents_df = _find_parents(edges_df)
        with_grandparent_df = parents_df.join(
            parents_df.select(col("node").alias("parent")), "parent", "semi"
        )
        if parents_df.filter("several").unionByName(with_grandparent_df).isEmpty():
            return parents_df.select("node", col("parent").alias("root"))
        edges_df = stored(
            _small_star(stored(_large_star(edges_df, parents_df), "links")), "links"
        )


def _find_parents(edges_df: DataFrame) -> DataFrame:
    has_multiple_roots = (F.min("root") < F.max("root")).alias("several")
    return stored(
        edges_df.groupBy("node").agg(F.min("root").alias("parent"), has_multiple_roots),
        "parents",
    )


def _large_star(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        parents_df.select(col("node").alias("root"), "parent"), "root", "left"
    )
    return joined_df.select("node", coalesce("parent", "root").alias("root")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_find_parents(edges_df), "node")
    child_node = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    return joined_df.select(child_node.alias("node"), col("parent").alias("root"))
