"""Exact frequent itemset mining by level-wise pattern growth, for baskets of any size.

A basket's *projection* on a frequent prefix is the list of its later items that extend the prefix
to another frequent itemset. An itemset is extended only if its support across all baskets meets
the threshold, so cost scales with the frequent itemsets rather than the subsets of a large basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.reshape import union_all
from starloom.storage import stage


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Return ``(items, baskets)`` for each frequent itemset of two or more items, items sorted.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets. ``df`` must contain
    distinct (basket, item) pairs and is read twice.
    """
    df = df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
    candidates = df.withColumn("prefix", F.slice(F.array("item"), 1, 0))
    levels = [_filter_by_min_support(candidates, min_baskets)]
    while len(levels) < 2 or not levels[-1].isEmpty():
        candidates = _extend_candidates(
            candidates.join(levels[-1], ["prefix", "item"], "left_semi")
        )
        levels.append(_filter_by_min_support(candidates, min_baskets))
    return union_all(levels[1:]).selectExpr(
        "array_append(prefix, item) AS items", "baskets"
    )


def _filter_by_min_support(candidates: DataFrame, min_baskets: int) -> DataFrame:
    counts = candidates.groupBy("prefix", "item").agg(F.count("*").alias("baskets"))
    return stage(counts.where(F.col("baskets") >= min_baskets))


def _extend_candidates(candidates: DataFrame) -> DataFrame:
    """Append each item of a projection to the prefix and emit the later items as new candidates.

    A projection's length is bounded by the number of frequent items. Its extensions are
    repartitioned before they are exploded, which spreads a large basket across many tasks.
    """
    items = F.sort_array(F.collect_list("item")).alias("items")
    projections = stage(
        candidates.groupBy("basket", "prefix").agg(items).where("size(items) > 1")
    )
    extensions = projections.select("*", F.posexplode("items")).selectExpr(
        "basket",
        "array_append(prefix, col) AS prefix",
        "slice(items, pos + 2, size(items)) AS rest",
    )
    repartitioned = extensions.repartition("basket", "prefix")
    return repartitioned.select("basket", "prefix", F.explode("rest").alias("item"))
