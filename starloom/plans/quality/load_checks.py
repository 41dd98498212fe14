"""Detailed reports of the violations that would make silver or gold reject a batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import try_int
from starloom.operators import constraints
from starloom.operators.calendar import dim_date
from starloom.operators.constraints import (
    duplicate_keys,
    key_counts,
    null_violations,
    text_mismatches,
)
from starloom.operators.dimensions import Dimension, latest_members
from starloom.operators.reshape import unpivot_cases, union_all
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.dimensions import (
    DIMENSION_FIELDS,
    check_dimensions,
    check_members,
)
from starloom.plans.warehouse.model import (
    CALENDAR_END,
    CALENDAR_START,
    CUSTOMER,
    DATE_FIELDS,
    GOLD_REQUIRED_FIELDS,
    LINE_KEY,
    SILVER_CONSTRAINTS,
)
from starloom.plans.warehouse.silver import clean_history, get_top_ranked_rows
from starloom.storage import stage


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per batch in the columns required by silver or gold, after deduplication."""
    required = [*SILVER_CONSTRAINTS.required, *GOLD_REQUIRED_FIELDS]
    counts = null_violations(
        get_top_ranked_rows(*read_bronze(spark, data_dir)), required, by=["batch_id"]
    )
    layer = F.when(F.col("column_name").isin(*GOLD_REQUIRED_FIELDS), "gold").otherwise(
        "silver"
    )
    return counts.select(
        "batch_id", "column_name", layer.alias("layer"), "row_count", "null_count"
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that violate silver's two unique constraints or replay an earlier batch's line."""
    rows = get_top_ranked_rows(*read_bronze(spark, data_dir))
    keys = stage(rows.select("batch_id", try_int("row_id").alias("row_id"), *LINE_KEY))
    duplicate_row_ids = duplicate_keys(
        keys.dropna(subset=["row_id"]), ["batch_id", "row_id"]
    )

    # Aggregation leaves one row per order line and batch, so the window partitions are small.
    line_counts = key_counts(
        keys.dropna(subset=list(LINE_KEY)), ["batch_id", *LINE_KEY]
    )
    line_counts = line_counts.withColumn(
        "first", F.min("batch_id").over(Window.partitionBy(*LINE_KEY))
    )
    rules = {
        "order_line": {"broken": F.expr("row_count > 1")},
        "replay": {"broken": F.expr("batch_id > first")},
    }
    line_violations = line_counts.select("*", unpivot_cases("rule", rules)).where(
        "broken"
    )
    violations = union_all(
        [duplicate_row_ids.withColumn("rule", F.lit("row_id")), line_violations]
    )
    return violations.select("batch_id", "rule", "row_id", *LINE_KEY, "row_count")


def find_missing_members(
    silver: DataFrame, members: Mapping[Dimension, DataFrame], calendar: DataFrame
) -> DataFrame:
    """Return ``(batch_id, foreign_key, key_value, postal_code, row_count)`` for orphaned keys.

    A dimension member only matches from its ``first_batch_id`` onward. Keys containing a null
    are excluded.
    """

    def find_orphans(
        key_name: str, parent: DataFrame, join_keys: dict[str, str], condition: str
    ) -> DataFrame:
        first_key, *other_keys = join_keys
        orphans = constraints.foreign_key_violations(
            silver, parent, join_keys, ["batch_id"], condition
        )
        key_exprs = f"'{key_name}' AS foreign_key", f"string({first_key}) AS key_value"
        return orphans.selectExpr("batch_id", *key_exprs, *other_keys, "row_count")

    as_of_condition = "parent.first_batch_id <= child.batch_id"
    member_violations = [
        find_orphans(
            dimension.name,
            rows,
            {name: name for name in dimension.natural_key},
            as_of_condition,
        )
        for dimension, rows in members.items()
    ]
    date_violations = [
        find_orphans(role, calendar, {role: "date"}, "true") for role in DATE_FIELDS
    ]
    violations = union_all([*member_violations, *date_violations])
    return violations.select(
        "batch_id", "foreign_key", "key_value", "postal_code", "row_count"
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver values with no dimension member, for the fact table's five foreign keys."""
    silver = clean_history(
        *read_bronze(spark, data_dir), [*DIMENSION_FIELDS, *DATE_FIELDS]
    )
    first_seen = F.min("batch_id").alias("first_batch_id")
    members = {
        dimension: checked.rows.groupBy(*dimension.natural_key).agg(first_seen)
        for dimension, checked in check_dimensions(silver.rows).items()
    }
    return find_missing_members(
        silver.rows, members, dim_date(spark, CALENDAR_START, CALENDAR_END)
    )


def customer_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer names between silver and the dimension, flagging non-ASCII characters."""
    silver = clean_history(*read_bronze(spark, data_dir), CUSTOMER.columns)
    members = check_members(CUSTOMER, silver.rows).rows
    gold_names = latest_members(members, CUSTOMER).selectExpr(
        "customer_id", "customer_name AS gold_name"
    )
    silver_names = silver.rows.groupBy(
        "customer_id", F.col("customer_name").alias("silver_name")
    ).agg(F.count("*").alias("row_count"), F.max("batch_id").alias("last_batch_id"))
    return text_mismatches(
        silver_names, gold_names, ["customer_id"], "silver_name", "gold_name"
    ).select(
        "customer_id",
        "silver_name",
        "gold_name",
        "row_count",
        "last_batch_id",
        "non_ascii",
    )
