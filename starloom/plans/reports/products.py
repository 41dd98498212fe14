"""Product reports: top sellers, market basket analysis and duplicate product detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import ratio, total
from starloom.operators.components import connected_components
from starloom.operators.execution import prepare_skewed_join
from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.ranking import top_n_per_key
from starloom.plans.inputs import read_orders
from starloom.plans.warehouse.model import LINE_KEY, PRODUCT
from starloom.plans.warehouse.rebuild import get_current_members
from starloom.plans.warehouse.sales_lines import read_sales_lines
from starloom.storage import stage

# A frequent itemset must reach both a minimum basket count and a minimum share (1/N) of baskets.
_MIN_SUPPORT_COUNT = 3
_MIN_SUPPORT_DENOMINATOR = 2000


def top_products(
    spark: SparkSession, data_dir: str, root: str | None = None, top_n: int = 10
) -> DataFrame:
    """Rank the best-selling products per year and category, using current product attributes."""
    fields = ["row_id", "order_id", *PRODUCT.columns, "order_date", "sales", "profit"]
    lines = stage(read_sales_lines(spark, data_dir, root, fields))
    yearly_sales = lines.groupBy(
        F.year("order_date").alias("order_year"), "product_id"
    ).agg(total("sales").alias("sales"), total("profit").alias("profit"))
    yearly_sales = stage(
        yearly_sales.join(get_current_members(lines, PRODUCT), "product_id")
    )
    group_keys = ["order_year", "category"]
    top_sellers = top_n_per_key(
        yearly_sales,
        group_keys,
        [F.desc("sales"), F.asc("product_id")],
        top_n,
        "sales_rank",
    )
    totals = yearly_sales.groupBy(*group_keys).agg(F.sum("sales").alias("group_sales"))
    share = ratio("sales", "group_sales").alias("sales_share")
    return top_sellers.join(totals, group_keys).select(
        *group_keys,
        "sales_rank",
        "product_id",
        "product_name",
        "sales",
        "profit",
        share
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find all frequent itemsets of two or more products ordered together."""
    lines = stage(read_sales_lines(spark, data_dir, root, LINE_KEY).drop("batch_id"))
    basket_count = lines.select("order_id").distinct().count()
    min_support = max(_MIN_SUPPORT_COUNT, -(-basket_count // _MIN_SUPPORT_DENOMINATOR))
    return frequent_itemsets(lines, "order_id", "product_id", min_support).select(
        F.array_join("items", ",").alias("product_ids"),
        F.array_size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        ratio("baskets", F.lit(basket_count)).alias("support"),
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicates by grouping product ids transitively linked by shared names.

    Each id gets an edge only to the minimum id for each of its names, so the edge count is linear
    rather than quadratic in the number of ids that share a name.
    """
    orders = read_orders(spark, data_dir).where("product_id IS NOT NULL")
    product_names = stage(orders.select("product_id", "product_name").distinct())
    min_id_by_name = (
        product_names.dropna()
        .groupBy("product_name")
        .agg(F.min("product_id").alias("least_id"))
    )
    edges = product_names.join(
        prepare_skewed_join(min_id_by_name), "product_name"
    ).select("product_id", "least_id")
    components = connected_components(edges).toDF("product_id", "group_id")

    # Each name belongs to exactly one group, so count it once, under its minimum product id.
    name_counts = min_id_by_name.selectExpr("least_id AS product_id", "1L AS names")
    products = product_names.selectExpr("product_id", "0L AS names").union(name_counts)
    products = products.groupBy("product_id").agg(F.sum("names").alias("names"))
    members = products.join(components, "product_id", "left")
    members = stage(
        members.withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names").alias("name_count")
    )
    return members.join(stage(group_sizes), "group_id").select(
        "product_id", "group_id", "group_size", "name_count"
    )
