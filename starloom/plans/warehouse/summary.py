"""Monthly aggregate table over the star schema, refreshed incrementally after each batch.

Each batch adds its own facts. If it overwrites a dimension attribute used for grouping, that
member's earlier facts are reclassified: subtracted from the old group and added to the new one.
Dimensions keep no history (SCD Type 1), so attribute values are tracked in a separate change log.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import any_of
from starloom.functions.numbers import TOTAL
from starloom.operators.dimensions import Dimension
from starloom.operators.execution import run_concurrently, prepare_repeated_join
from starloom.operators.matching import changed_members
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_bronze, string_columns_ddl
from starloom.plans.warehouse.batches import filter_after_batch, report_rejections
from starloom.plans.warehouse.dimensions import check_dimensions, upsert_members
from starloom.plans.warehouse.facts import iter_batch_overlaps, load_fact
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.model import CITY, CUSTOMER, PRODUCT
from starloom.plans.warehouse.silver import clean_history
from starloom.storage import Table, job_root, stage, staging_scope

_ATTRIBUTES = {CUSTOMER: "segment", CITY: "region", PRODUCT: "category"}
_GROUP_COLUMNS = ("order_month", *_ATTRIBUTES.values())
_SUM_COLUMNS = ("sales", "quantity", "profit")
_METRIC_COLUMNS = ("line_count", *_SUM_COLUMNS)
_SCHEMA = f"""
    order_month date, {string_columns_ddl(*_ATTRIBUTES.values())}, line_count bigint,
    sales {TOTAL}, quantity {TOTAL}, profit {TOTAL}, changed_batch_id bigint
"""
_LOG_SCHEMA = "attribute string, key bigint, value string, batch_id bigint"


def summary_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/gold/sales_summary", _SCHEMA)


def refresh_summary(summary: Table, gold: Gold, batch_id: int) -> None:
    """Idempotently refresh the summary after ``batch_id`` has been loaded into gold."""
    if summary.has_applied(batch_id):
        return
    watermark = summary.version.load_id
    facts = gold.facts.read()
    members = gold.members()
    log_df = _log_attribute_changes(summary, members, batch_id)
    members = gold.for_batch_joins(members)
    if (
        watermark is None
        or (prior_log_df := log_df.where(F.col("batch_id") <= watermark)).first()
        is None
    ):
        # No earlier values to compare against, so reverse the current totals and re-add every fact.
        reversals_df = summary.read().selectExpr(
            *_GROUP_COLUMNS, *[f"-{name} AS {name}" for name in _METRIC_COLUMNS]
        )
        deltas_df = _compute_signed_deltas(
            facts.withColumn("sign", F.lit(1)), members
        ).union(reversals_df)
    else:
        previous_df = _get_latest_values(prior_log_df)
        current_df = _get_latest_values(filter_after_batch(log_df, watermark))
        reclassified_df = _get_reclassified_facts(
            facts.where(F.col("batch_id") <= watermark), previous_df, current_df
        )
        new_facts_df = filter_after_batch(facts, watermark).withColumn("sign", F.lit(1))
        deltas_df = _compute_signed_deltas(
            new_facts_df.unionByName(reclassified_df, allowMissingColumns=True), members
        )

    is_delta = F.isnull("changed_batch_id")
    has_changed = any_of(
        F.sum(F.when(is_delta, F.col(name))) != 0 for name in _METRIC_COLUMNS
    )
    grouped = (
        summary.read()
        .unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(*_GROUP_COLUMNS)
    )
    refreshed_df = grouped.agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS],
        F.when(has_changed, batch_id)
        .otherwise(F.max("changed_batch_id"))
        .alias("changed_batch_id"),
    )
    summary.replace(refreshed_df.where("line_count > 0"), load_id=batch_id)


def sales_summary_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the star schema batch by batch, refreshing the monthly summary after each one."""
    root = job_root(spark, "summary", root)
    gold = Gold(spark, root)
    summary = summary_table(spark, root)
    gold.create()
    orders, returns = read_bronze(spark, data_dir)
    silver = clean_history(
        filter_after_batch(orders, summary.version.load_id), returns, by="batch_id"
    )
    validated_dims = check_dimensions(silver.rows, by="batch_id")
    for result in (silver, *validated_dims.values()):
        report_rejections(spark, root, result.rejections)
    for batch_id, overlap in iter_batch_overlaps(gold, silver.rows, silver.batch_ids):
        upserts = [
            partial(
                upsert_members,
                gold.dimensions[dimension],
                dimension,
                members.within([batch_id]),
            )
            for dimension, members in validated_dims.items()
        ]
        with staging_scope():
            run_concurrently(spark, upserts)
            rejections = load_fact(gold, silver.rows, [batch_id], compared=overlap)
            report_rejections(spark, root, rejections)
            refresh_summary(summary, gold, batch_id)
    return summary.read()


def _log_attribute_changes(
    summary: Table, members: Mapping[Dimension, DataFrame], batch_id: int
) -> DataFrame:
    """Append new or updated grouping attribute values to the change log and return the full log."""
    log_table = Table(summary.spark, f"{summary.path}_attributes", _LOG_SCHEMA)
    if not log_table.has_applied(batch_id):
        attribute_dfs = [
            members[dimension].selectExpr(
                f"'{attribute}' AS attribute",
                f"{dimension.key} AS key",
                f"{attribute} AS value",
            )
            for dimension, attribute in _ATTRIBUTES.items()
        ]
        changed_df = union_all(attribute_dfs).exceptAll(
            _get_latest_values(log_table.read())
        )
        log_table.append(
            changed_df.withColumn("batch_id", F.lit(batch_id)), load_id=batch_id
        )
    return log_table.read()


def _get_latest_values(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("attribute", "key").agg(
        F.max_by("value", "batch_id").alias("value")
    )


def _get_reclassified_facts(
    facts: DataFrame, previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return two rows, with ``sign`` -1 and 1, for each fact whose grouping attributes changed.

    Each attribute with changes adds an ``old_<attribute>`` column, null for unchanged members.
    """
    # Both sides are already grouped by the join key, so a merge join needs no shuffle or broadcast.
    changed_df = changed_members(
        previous_df.hint("merge"), current_df, ["attribute", "key"], ["value"]
    )
    # As long as few members have changed, the facts are scanned without being shuffled.
    overwritten_df = stage(changed_df.drop("incoming"))
    change_counts = dict(overwritten_df.groupBy("attribute").count().collect())
    is_reclassified = F.lit(False)
    for dimension, attribute in _ATTRIBUTES.items():
        if attribute in change_counts:
            old_values_df = overwritten_df.where(
                F.col("attribute") == attribute
            ).selectExpr(f"key AS {dimension.key}", f"stored AS old_{attribute}")
            facts = facts.join(
                prepare_repeated_join(old_values_df, change_counts[attribute]),
                dimension.key,
                "left",
            )
            is_reclassified |= F.isnotnull(f"old_{attribute}")
    return facts.where(is_reclassified).withColumn("sign", F.explode(F.lit([-1, 1])))


def _compute_signed_deltas(
    facts: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each fact's grouping columns and its metrics multiplied by ``sign``.

    Rows with a negative ``sign`` use the old attribute values where present.
    """
    for dimension, attribute in _ATTRIBUTES.items():
        attribute_df = members[dimension].select(dimension.key, attribute)
        facts = facts.join(attribute_df, dimension.key, "left")
        if (old_column := f"old_{attribute}") in facts.columns:
            value_expr = f"if(sign < 0 AND {old_column} IS NOT NULL, {old_column}.value, {attribute})"
            facts = facts.withColumn(attribute, F.expr(value_expr))
    return facts.selectExpr(
        "make_date(order_date_key DIV 10000, order_date_key DIV 100 % 100, 1) AS order_month",
        *_ATTRIBUTES.values(),
        "bigint(sign) AS line_count",
        *[f"sign * {name} AS {name}" for name in _SUM_COLUMNS],
    )
