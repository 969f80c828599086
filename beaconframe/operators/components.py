"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It takes
about log n steps for a chain of n nodes, and no step increases the number of edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.operators.skew import HotKeys, salted_join
from beaconframe.runtime import HOT_KEY_ROWS, materialize_as_table


def find_component_roots(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is the smallest node in its component."""
    edges = _canonicalize_edges(raw_edges, F.col(src_col), F.col(dst_col))
    while (hubs := _find_hubs_unless_converged(edges)) is not None:
        edges = _small_star(_large_star(edges, hubs), hubs)
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, orient edges from the larger node (child) to the smaller (parent), and deduplicate."""
    endpoints = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    return materialize_as_table(df.filter(src != dst).select(*endpoints).distinct())


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = salted_join(edges, grandparents, "parent", "left", hot=hubs)
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Keep only each child's smallest parent, and attach its other parents to that node."""
    joined = salted_join(edges, _min_parents(edges), "child", hot=hubs)
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return _canonicalize_edges(joined, new_child, F.col("least"))


def _find_hubs_unless_converged(edges: DataFrame) -> HotKeys | None:
    """Return the nodes with too many edges for one task, or None once every child's only edge points to a root."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    is_unconverged = F.bool_or(F.col("role") == "child") & (F.count("*") > 1)
    node_stats = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), is_unconverged.alias("unsettled")
    )
    any_unconverged, max_degree = node_stats.agg(
        F.bool_or("unsettled"), F.max("edges")
    ).collect()[0]
    if not any_unconverged:
        return None
    return (
        HotKeys.find(endpoints, "node")
        if max_degree > HOT_KEY_ROWS.of(edges.sparkSession)
        else HotKeys()
    )
