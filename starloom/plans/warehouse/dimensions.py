"""Load the customer, city and product dimensions incrementally and report their change history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import first_violated_row_rule
from starloom.operators.dimensions import (
    Dimension,
    batch_members,
    changed_attributes,
    latest_members,
    member_changes,
    scd1_upsert,
    scd2_history,
)
from starloom.operators.execution import run_concurrently
from starloom.operators.matching import changed_members, new_members
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.batches import (
    Checked,
    Rejection,
    filter_after_batch,
    first_then_rest,
    validate_batches,
    get_accepted_batch_ids,
    filter_batches,
    report_rejections,
)
from starloom.plans.warehouse.gold import Gold, dimension_table
from starloom.plans.warehouse.model import CITY, CUSTOMER, DIMENSIONS, PRODUCT
from starloom.plans.warehouse.silver import clean_history
from starloom.storage import Table, job_root, stage, staging_scope
from starloom.storage.merging import merge_changes, read_with_parts

DIMENSION_FIELDS = tuple(name for dimension in DIMENSIONS for name in dimension.columns)


def check_members(
    dimension: Dimension, silver: DataFrame, by: str | None = None
) -> Checked:
    """Extract dimension members from silver rows and reject batches that violate a constraint.

    A batch is rejected if a member lacks a required value or has conflicting versions. Members
    are staged so they are computed only once, optionally partitioned by the ``by`` column.
    """
    members = batch_members(silver, dimension)
    # Rebalance to write a few files per partition value instead of one from every task.
    members = stage(members.hint("rebalance", by) if by else members, by)
    flagged_df = members.withColumn(
        "fault", first_violated_row_rule(dimension.constraints)
    )
    accepted_ids, rejections = validate_batches(
        flagged_df, dimension.natural_key, dimension.name
    )
    return Checked(filter_batches(members, accepted_ids), accepted_ids, rejections)


def check_dimensions(
    silver: DataFrame, by: str | None = None
) -> dict[Dimension, Checked]:
    """Validate silver rows against each of the three dimensions independently."""
    validation_tasks = [
        partial(check_members, dimension, silver, by) for dimension in DIMENSIONS
    ]
    return dict(
        zip(DIMENSIONS, run_concurrently(silver.sparkSession, validation_tasks))
    )


def upsert_members(table: Table, dimension: Dimension, members: Checked) -> None:
    """Upsert accepted batches into the dimension table, skipping those already applied."""
    pending = members.within(
        [batch_id for batch_id in members.batch_ids if not table.has_applied(batch_id)]
    )
    if pending.batch_ids:
        with staging_scope():
            existing_df, last_key = read_with_parts(table), table.version.last_key
            changes, last_key = scd1_upsert(
                existing_df, pending.rows, dimension, last_key
            )
            commit_metadata = {"load_id": pending.batch_ids[-1], "last_key": last_key}
            merge_changes(table, changes, dimension.natural_key, **commit_metadata)


def load_dimensions(
    gold: Gold,
    silver: DataFrame,
    batch_ids: Sequence[int],
    stop_at_rejection: bool = False,
) -> list[Rejection]:
    """Validate the given silver batches and upsert the accepted members into each dimension.

    With ``stop_at_rejection``, a batch rejected by one dimension is skipped for subsequent ones.
    Validation does not depend on stored tables, so all three can still be processed concurrently.
    """
    rejections, upsert_tasks = [], []
    for dimension, validated in check_dimensions(silver).items():
        eligible_ids = (
            get_accepted_batch_ids(batch_ids, rejections)
            if stop_at_rejection
            else batch_ids
        )
        members = validated.within(eligible_ids)
        rejections += members.rejections
        upsert_tasks.append(
            partial(upsert_members, gold.dimensions[dimension], dimension, members)
        )
    run_concurrently(gold.spark, upsert_tasks)
    return rejections


def maintain_dimension(
    dimension: Dimension, orders: DataFrame, returns: DataFrame, root: str | None = None
) -> DataFrame:
    """Incrementally load a dimension table from bronze history and return its rows."""
    spark = orders.sparkSession
    root = job_root(spark, dimension.name, root)
    table = dimension_table(spark, root, dimension)
    silver = clean_history(
        filter_after_batch(orders, table.version.load_id), returns, dimension.columns
    )
    members = check_members(dimension, silver.rows)
    report_rejections(spark, root, silver.rejections + members.rejections)
    for batch_ids in first_then_rest(members.batch_ids):
        upsert_members(table, dimension, members.within(batch_ids))
    return table.read()


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the customer dimension: overwrite name and segment, and insert new customers."""
    return maintain_dimension(CUSTOMER, *read_bronze(spark, data_dir), root)


def dim_city_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the city dimension, using city name and postal code as the natural key."""
    return maintain_dimension(CITY, *read_bronze(spark, data_dir), root)


def dim_product_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the product dimension, resolving conflicting names in a batch to the maximum."""
    return maintain_dimension(PRODUCT, *read_bronze(spark, data_dir), root)


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members that each batch inserts or updates, and which attributes it changes."""
    silver = clean_history(*read_bronze(spark, data_dir), DIMENSION_FIELDS)
    changes = union_all(
        member_changes(members.rows, dimension).select(
            F.lit(dimension.name).alias("dimension"),
            "batch_id",
            F.col(dimension.natural_key[0]).alias("natural_key"),
            *dimension.natural_key[1:],
            F.expr("nvl2(previous, 'update', 'insert') AS change_kind"),
            F.array_join(changed_attributes(dimension), ",").alias("changed_columns"),
        )
        for dimension, members in check_dimensions(silver.rows).items()
    )
    return changes.select(
        "dimension",
        "batch_id",
        "natural_key",
        "postal_code",
        "change_kind",
        "changed_columns",
    )


def customer_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the latest accepted batch's customer inserts and updates, with old and new values."""
    silver = clean_history(*read_bronze(spark, data_dir), CUSTOMER.columns)
    members = check_members(CUSTOMER, silver.rows)
    existing_df = latest_members(
        filter_batches(members.rows, members.batch_ids[:-1]), CUSTOMER
    )
    incoming_df = filter_batches(members.rows, members.batch_ids[-1:])
    natural_key = CUSTOMER.natural_key
    attributes = CUSTOMER.attributes
    inserts = new_members(incoming_df, existing_df, natural_key)
    updates = changed_members(existing_df, incoming_df, natural_key, attributes)
    old_value_exprs = [f"stored.{name} AS old_{name}" for name in attributes]
    return union_all(
        [
            inserts.selectExpr(*natural_key, "'insert' AS change_kind", *attributes),
            updates.selectExpr(
                *natural_key, "'update' AS change_kind", "incoming.*", *old_value_exprs
            ),
        ]
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with the effective batch range of each version."""
    silver = clean_history(*read_bronze(spark, data_dir), CUSTOMER.columns)
    return scd2_history(check_members(CUSTOMER, silver.rows).rows, CUSTOMER)
