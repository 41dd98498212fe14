"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in the longest path, and no iteration increases the edge count. Each step is an
aggregation and a join, so the edges of a high-degree node are never collected into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.execution import prepare_skewed_join
from starloom.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from a two-column edge list.

    Each component is identified by its minimum node, which has no output row of its own.
    """
    endpoints = edges.columns
    graph = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    graph = stage(graph.where("node != parent").distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(_large_star(graph)))
    return graph.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum parent, if it has one."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(min_parents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and attach its other parents to that parent."""
    joined = edges.join(_get_min_parents(edges), "node")
    reparented = joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return reparented.distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_skewed_join(
        edges.groupBy("node").agg(F.min("parent").alias("least"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (end, is_child)")
    nodes = endpoints.groupBy("end").agg(
        F.expr("count(*) > 1 AND max(is_child) = 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
