"""Full refresh of the gold layer from the complete sales line history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import audit, enforce
from starloom.operators.dimensions import Dimension
from starloom.operators.execution import run_concurrently
from starloom.operators.numbering import assign_keys, number_staged_rows
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.facts import resolve_foreign_keys
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.model import (
    CITY,
    CUSTOMER,
    DIMENSIONS,
    FACT_CONSTRAINTS,
    FOREIGN_KEYS,
    LINE_KEY,
    MEASURES,
    PRODUCT,
)
from starloom.plans.warehouse.sales_lines import clean_lines
from starloom.storage import Draft, job_root, stage
from starloom.storage.merging import ROWS_PER_PART

# Sort key that orders sales lines from oldest to latest.
_RECENCY_COLUMNS = ("batch_id", "row_id", *LINE_KEY)


def get_current_members(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per member with the attributes of its latest sales line, including nulls.

    Attributes in ``settled_by_max`` use the maximum value from the member's latest batch.
    """
    max_aggregations = [
        F.max(F.struct("batch_id", name))[name].alias(name)
        for name in dimension.settled_by_max
    ]
    members = lines.groupBy(*dimension.natural_key).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max(F.struct(*_RECENCY_COLUMNS, *dimension.agreed)).alias("latest"),
        *max_aggregations,
    )
    latest_columns = [f"latest.{name}" for name in dimension.agreed]
    return members.selectExpr(
        "*", *latest_columns, "latest.batch_id AS changed_batch_id"
    ).drop("latest")


def rebuild_gold(gold: Gold, lines: DataFrame) -> None:
    """Overwrite the dimension and fact tables, committing only if all four pass the audit."""
    lines, _ = run_concurrently(
        gold.spark, [partial(stage, lines, by="batch_id"), gold.create]
    )

    def write_dimension_draft(dimension: Dimension) -> tuple[Draft, int]:
        members = get_current_members(lines, dimension)
        keyed = assign_keys(
            members, dimension.key, dimension.natural_key, 0, "first_batch_id"
        )
        partition_expr = F.expr(f"{dimension.key} DIV {ROWS_PER_PART}")
        return (
            gold.dimensions[dimension].draft(keyed.rows, by=partition_expr),
            keyed.last_key,
        )

    drafts = run_concurrently(
        gold.spark, [partial(write_dimension_draft, dim) for dim in DIMENSIONS]
    )
    members = {
        dimension: draft.read() for dimension, (draft, _) in zip(DIMENSIONS, drafts)
    }
    keyed = number_staged_rows(lines, "sales_key", after=0, ascending_in="batch_id")
    fact_draft = gold.facts.draft(
        resolve_foreign_keys(keyed.rows, members, gold.calendar.read()), by="batch_id"
    )

    audits = [
        audit(dimension_df, dimension.constraints)
        for dimension, dimension_df in members.items()
    ]
    enforce(union_all([*audits, audit(fact_draft.read(), FACT_CONSTRAINTS)]), "gold")
    last_batch_id = max(fact_draft.parts(), default=None)
    # Truncate the fact table first so an interrupted rebuild never leaves stale foreign keys.
    gold.facts.truncate()
    for draft, last_key in [*drafts, (fact_draft, keyed.last_key)]:
        draft.table.replace(draft, load_id=last_batch_id, last_key=last_key)


def star_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the star schema from all clean sales lines and return facts joined to dimensions."""
    gold = Gold(spark, job_root(spark, "star", root))
    rebuild_gold(gold, clean_lines(*read_bronze(spark, data_dir)))
    dimension_columns = [*CUSTOMER.columns, *CITY.columns, *PRODUCT.attributes]
    return gold.star().select(*LINE_KEY, *FOREIGN_KEYS, *dimension_columns, *MEASURES)
