"""Data quality checks and profiling for bronze orders, including returned and superseded rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import try_int
from starloom.functions.text import normalize_case_and_padding
from starloom.operators import constraints
from starloom.operators.profiling import profile_text, value_counts
from starloom.operators.reshape import union_all
from starloom.plans.inputs import ORDER_FIELDS, RETURN_FIELDS, read_bronze, read_orders
from starloom.plans.warehouse.model import LINE_KEY, PARSERS
from starloom.plans.warehouse.silver import exclude_returns

_KEY_AND_NAME_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "city",
    "product_id",
    "product_name",
)


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze values that are present but cannot be converted to their silver type."""
    id_cols = ["batch_id", "row_id", *LINE_KEY]
    return constraints.conversion_failures(
        read_orders(spark, data_dir), PARSERS, keep=id_cols
    )


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order, product) keys within each batch."""
    return constraints.duplicate_keys(
        read_orders(spark, data_dir), ["batch_id", *LINE_KEY]
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order and return values that exceed the warehouse's 255-character limit."""
    orders, returns = read_bronze(spark, data_dir)
    tables = {
        "order_rows": (orders, ORDER_FIELDS),
        "return_rows": (returns, RETURN_FIELDS),
    }
    id_cols = ["table_name", "batch_id", "order_id"]
    return union_all(
        constraints.length_violations(
            df.withColumn("table_name", F.lit(name)), fields, id_cols
        )
        for name, (df, fields) in tables.items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column per batch: completeness, cardinality, length and inferred type."""
    return profile_text(read_orders(spark, data_dir), ORDER_FIELDS, by=["batch_id"])


def row_order_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines whose max row id differs between string and numeric ordering."""
    orders, returns = read_bronze(spark, data_dir)
    parsed = orders.withColumn("number", try_int("row_id")).where("number IS NOT NULL")
    lines = parsed.groupBy("batch_id", *LINE_KEY).agg(
        F.max("row_id").alias("text_winner"),
        F.max("number").alias("numeric_winner"),
        F.count("*").alias("row_count"),
    )
    is_mismatch = try_int("text_winner") != F.col("numeric_winner")
    return exclude_returns(lines.where("row_count > 1").where(is_mismatch), returns)


def text_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and names that differ only by case or trailing spaces.

    The warehouse treats them as distinct, while a case-insensitive database would merge them.
    """
    bronze = union_all(read_bronze(spark, data_dir))
    variants = value_counts(bronze, _KEY_AND_NAME_COLUMNS).where("value IS NOT NULL")
    frequency_sort_key = F.struct(F.negative("row_count").alias("rarity"), "value")
    groups = variants.groupBy(
        "column_name", normalize_case_and_padding("value").alias("folded")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("row_count").alias("row_count"),
        F.min(frequency_sort_key)["value"].alias("usual_spelling"),
    )
    return groups.where("spellings > 1")
