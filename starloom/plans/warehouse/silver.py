"""Silver layer: typed, deduplicated and validated bronze batches, excluding returned orders.

Validation is strict: one invalid row left after cleaning rejects its whole batch. For the
permissive alternative, see :mod:`starloom.plans.warehouse.sales_lines`.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import unique_key_rule_name
from starloom.operators.execution import prepare_skewed_join
from starloom.operators.ranking import keep_top_with_tie_marker, keep_top_ranked
from starloom.plans.inputs import ORDER_FIELDS
from starloom.plans.warehouse.batches import (
    Checked,
    Rejection,
    validate_batches,
    get_accepted_batch_ids,
    filter_batches,
    read_new_batches,
    report_rejections,
)
from starloom.plans.warehouse.conversion import convert_types
from starloom.plans.warehouse.model import BATCH_LINE_KEY, LINE_KEY, SILVER_SCHEMA
from starloom.storage import Table, job_root, stage

RowOrder = Literal["text", "numeric"]


def silver_table(spark: SparkSession, root: str) -> Table:
    """Return the silver table, which holds the typed order lines of the last accepted batch."""
    return Table(spark, f"{root}/silver/orders", SILVER_SCHEMA)


def returned_orders(returns: DataFrame) -> DataFrame:
    """Select distinct ``batch_id`` and ``order_id`` pairs, ignoring the returned flag's value."""
    return prepare_skewed_join(returns.select("batch_id", "order_id").distinct())


def exclude_returns(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Drop all lines of orders listed as returned in the same batch."""
    return orders.join(returned_orders(returns), ["batch_id", "order_id"], "left_anti")


def get_top_ranked_rows(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Keep each unreturned line's bronze rows with the highest ``row_id`` string, ties included."""
    return exclude_returns(keep_top_ranked(orders, BATCH_LINE_KEY, "row_id"), returns)


def build_silver_candidates(
    orders: DataFrame,
    returns: DataFrame,
    fields: Sequence[str] = ORDER_FIELDS,
    row_order: RowOrder = "text",
) -> DataFrame:
    """Deduplicate unreturned lines and select ``batch_id``, ``row_id``, ``fields`` and ``fault``.

    Row ids are compared as strings (``9`` ranks above ``10``) unless ``row_order`` is ``numeric``.
    A tie, even between identical rows, adds a second row whose ``fault`` is a unique key violation.
    """
    rank_column = {"text": "row_text", "numeric": "row_id"}[row_order]
    top_ranked_df = keep_top_with_tie_marker(
        convert_types(orders, "silver"), BATCH_LINE_KEY, rank_column
    )
    return exclude_returns(top_ranked_df, returns).selectExpr(
        *dict.fromkeys(["batch_id", "row_id", *fields]),
        f"if(is_rival, '{unique_key_rule_name(LINE_KEY)}', fault) AS fault",
    )


def load_silver(
    table: Table,
    orders: DataFrame,
    returns: DataFrame,
    batch_ids: Sequence[int],
    row_order: RowOrder = "text",
) -> list[Rejection]:
    """Clean all batches in one pass, then overwrite the table with each accepted batch in order."""
    candidates_df = build_silver_candidates(orders, returns, row_order=row_order)
    draft = table.draft(candidates_df, by="batch_id", notes=["fault"])
    _, rejections = validate_batches(draft.read(), ["row_id"], "silver")
    for batch_id in get_accepted_batch_ids(batch_ids, rejections):
        table.replace(draft.only([batch_id]), load_id=batch_id)
    return rejections


def clean_history(
    orders: DataFrame,
    returns: DataFrame,
    fields: Sequence[str] = ORDER_FIELDS,
    by: str | None = None,
) -> Checked:
    """Apply the silver rules to the full bronze history, for jobs that need only some ``fields``.

    The rows are staged, optionally partitioned by the ``by`` column.
    """
    candidates_df = stage(build_silver_candidates(orders, returns, fields), by)
    accepted_ids, rejections = validate_batches(candidates_df, ["row_id"], "silver")
    return Checked(
        filter_batches(candidates_df, accepted_ids).drop("fault"),
        accepted_ids,
        rejections,
    )


def silver_orders_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each new bronze batch into silver and return the rows of all accepted batches."""
    root = job_root(spark, "silver", root)
    table = silver_table(spark, root)
    orders, returns, batch_ids = read_new_batches(spark, data_dir, table)
    report_rejections(spark, root, load_silver(table, orders, returns, batch_ids))
    return table.read_loads()
