"""Slowly changing dimensions (SCD) and star schema lookups.

Incoming rows carry a ``batch_id``. Multiple batches are processed in one pass, with the same result
as applying them sequentially, so catching up on a backlog updates a dimension only once.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.columns import any_of
from starloom.operators.constraints import Constraints
from starloom.operators.execution import prepare_repeated_join
from starloom.operators.numbering import KeyAssignment, assign_keys
from starloom.operators.ranking import aggregate_max_by_key
from starloom.storage import stage


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension's natural key and attributes.

    Within a batch, a member's rows must have identical attributes, except for those in
    ``settled_by_max``, which resolve to the maximum. Only ``optional`` attributes are nullable.
    """

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    optional: tuple[str, ...] = ()
    settled_by_max: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key."""
        return f"{self.name}_key"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.natural_key, *self.attributes)

    @property
    def agreed(self) -> tuple[str, ...]:
        """The attributes that must be identical across a member's rows within a batch."""
        return tuple(
            name for name in self.attributes if name not in self.settled_by_max
        )

    @property
    def schema(self) -> str:
        """The table's DDL schema, with the batch IDs that inserted and last updated each member."""
        columns_ddl = ", ".join(f"{name} string" for name in self.columns)
        return f"{self.key} bigint, {columns_ddl}, first_batch_id bigint, changed_batch_id bigint"

    @property
    def constraints(self) -> Constraints:
        required = tuple(name for name in self.columns if name not in self.optional)
        return Constraints(required=required, unique=(self.natural_key,))


def batch_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct members of each batch, as ``batch_id`` and the dimension's columns."""
    group_columns = ["batch_id", *dimension.natural_key, *dimension.agreed]
    return aggregate_max_by_key(df, group_columns, dimension.settled_by_max)


def member_history_window(dimension: Dimension) -> WindowSpec:
    """Return a window over each member's rows in batch order.

    Validated members have at most one row per batch.
    """
    return Window.partitionBy(*dimension.natural_key).orderBy("batch_id")


def member_changes(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return members that are new or changed since their previous batch (null-safe comparison).

    ``previous`` is a struct of the prior attribute values, or null for a new member.
    """
    return _flag_changes(members, dimension).where("is_change").drop("is_change")


def changed_attributes(dimension: Dimension) -> Column:
    """Return the sorted names of the changed attributes for a :func:`member_changes` row."""
    names = [
        F.when(~F.equal_null(name, f"previous.{name}"), name)
        for name in sorted(dimension.attributes)
    ]
    return F.when(F.isnotnull("previous"), F.array_compact(F.array(*names)))


def latest_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's latest attributes, ``first_batch_id`` and ``changed_batch_id``."""
    change = F.struct(F.expr("batch_id AS changed_batch_id"), *dimension.attributes)
    latest = F.max(F.when(F.col("is_change"), change))
    return (
        _flag_changes(members, dimension)
        .groupBy(*dimension.natural_key)
        .agg(F.min("batch_id").alias("first_batch_id"), latest.alias("latest"))
        .select(*dimension.natural_key, "first_batch_id", "latest.*")
    )


def scd1_upsert(
    target: DataFrame, members: DataFrame, dimension: Dimension, last_key: int
) -> KeyAssignment:
    """Compute the rows to upsert into an SCD Type 1 dimension.

    Existing members take their latest attributes, including nulls, and keep their surrogate key and
    any extra ``target`` columns. New members are assigned keys after ``last_key`` in batch order.
    Unchanged members are omitted, and no members are deleted. The tables are joined only once.
    """
    natural_key = list(dimension.natural_key)
    existing = target.select(
        *natural_key, F.struct(*target.drop(*natural_key).columns).alias("old")
    )
    differs = any_of(
        ~F.equal_null(name, f"old.{name}") for name in dimension.attributes
    )
    is_change = F.expr("old IS NULL OR changed_batch_id > first_batch_id") | differs
    incoming = latest_members(members, dimension)
    preserved_columns = [
        f"old.{name}" for name in target.columns if name not in incoming.columns
    ]
    changes = stage(
        incoming.join(prepare_repeated_join(existing, last_key), natural_key, "left")
        .where(is_change)
        .withColumn(
            "first_batch_id", F.coalesce("old.first_batch_id", "first_batch_id")
        )
        .select(*incoming.columns, *preserved_columns)
    )
    is_new = F.isnull(dimension.key)
    inserts = assign_keys(
        changes.where(is_new), dimension.key, natural_key, last_key, "first_batch_id"
    )
    return inserts._replace(rows=changes.where(~is_new).unionByName(inserts.rows))


def scd2_history(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 history: one row per member version, with its start and end batch IDs."""
    window = member_history_window(dimension)
    versions = member_changes(members, dimension).select(
        *dimension.natural_key,
        F.row_number().over(window).alias("version_no"),
        *dimension.attributes,
        F.col("batch_id").alias("from_batch_id"),
        F.lead("batch_id").over(window).alias("to_batch_id"),
    )
    return versions.withColumn("is_current", F.isnull("to_batch_id"))


def lookup_keys(df: DataFrame, members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add each row's surrogate key, or null if the member did not exist as of the row's batch.

    Unless ``members`` has a join hint, Spark broadcasts it if its measured size is small enough,
    and otherwise uses a shuffle join and splits skewed partitions.
    """
    keys = members.selectExpr(dimension.key, "first_batch_id", *dimension.natural_key)
    key_as_of_batch = F.expr(f"if(first_batch_id <= batch_id, {dimension.key}, NULL)")
    joined = df.join(keys, list(dimension.natural_key), "left")
    return joined.withColumn(dimension.key, key_as_of_batch).drop("first_batch_id")


def star_join(facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Join facts to their dimensions, adding natural keys and current attributes."""
    for dimension, members in dimensions.items():
        new_columns = [name for name in dimension.columns if name not in facts.columns]
        facts = facts.join(
            members.select(dimension.key, *new_columns), dimension.key, "left"
        )
    return facts


def _flag_changes(members: DataFrame, dimension: Dimension) -> DataFrame:
    attributes = F.struct(*dimension.attributes)
    members = members.withColumn(
        "previous", F.lag(attributes).over(member_history_window(dimension))
    )
    return members.withColumn("is_change", ~F.equal_null("previous", attributes))
