"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
min aggregation with a map-side combine, plus a join that adaptive query execution can split, so a
node's neighbours never have to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.execution import prepare_skewed_join
from starloom.storage import stage


def star_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for an undirected edge list with two integer columns.

    ``root`` is the smallest node in the component. Roots have no row of their own. Self-loops,
    duplicate edges and edges with a null endpoint do not affect the result.
    """
    valid_edges = edge_list.toDF("one", "other").where("one != other")
    edges = stage(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skewed_join(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("is_larger").alias("is_leaf")
    )
    return degrees.where("is_leaf AND n > 1").isEmpty()
