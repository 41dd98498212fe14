"""Maintain a current product table from order rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ranking import deduplicate_by_order
from starloom.plans.inputs import read_stream, string_columns_ddl
from starloom.plans.warehouse.model import PRODUCT
from starloom.storage import Table, job_root, stage
from starloom.storage.merging import merge_changes, read_with_parts
from starloom.streaming.run import run_available_now

_PRECEDENCE_COLUMNS = ("batch_id", "product_name", "category", "sub_category")


def products_table(spark: SparkSession, root: str) -> Table:
    schema = (
        f"product_id string, batch_id bigint, {string_columns_ddl(*PRODUCT.attributes)}"
    )
    return Table(spark, f"{root}/products", schema)


def get_complete_product_rows(orders: DataFrame) -> DataFrame:
    """Select ``batch_id`` and the product columns, dropping rows that contain nulls."""
    return orders.select("batch_id", *PRODUCT.columns).dropna()


def upsert_products(root: str, sightings: DataFrame, micro_batch: int) -> None:
    """Upsert each product's highest-precedence row, ranked by batch and then by name.

    Taking the maximum makes the result independent of arrival order.
    """
    table = products_table(sightings.sparkSession, root)
    if table.has_applied(micro_batch):
        return
    precedence = F.struct(*_PRECEDENCE_COLUMNS)
    existing = read_with_parts(table).select(
        "product_id", "stored_part", precedence.alias("stored")
    )
    candidates = deduplicate_by_order(
        sightings.distinct(), ["product_id"], _PRECEDENCE_COLUMNS
    )
    is_change = F.isnull("stored") | (precedence > F.col("stored"))
    changes = stage(
        candidates.join(existing, "product_id", "left").where(is_change).drop("stored")
    )
    merge_changes(table, changes, ["product_id"], load_id=micro_batch)


def stream_product_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream upserts into the product table. An older batch never overwrites a newer one."""
    root = job_root(spark, "product-stream", root)
    run_available_now(
        get_complete_product_rows(read_stream(spark, data_dir, "order_rows")),
        upsert_products,
        root,
    )
    return products_table(spark, root).read()
