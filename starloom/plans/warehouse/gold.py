"""Gold-layer star schema: city, customer, product and date dimensions, and the sales fact table."""

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.calendar import CALENDAR_SCHEMA, dim_date
from starloom.operators.dimensions import Dimension, star_join
from starloom.operators.execution import prepare_repeated_join
from starloom.operators.reshape import union_all
from starloom.plans.warehouse.batches import filter_batches
from starloom.plans.warehouse.model import (
    CALENDAR_END,
    CALENDAR_START,
    DIMENSIONS,
    FACT_SCHEMA,
)
from starloom.storage import Table


def dimension_table(spark: SparkSession, root: str, dimension: Dimension) -> Table:
    return Table(spark, f"{root}/gold/dim_{dimension.name}", dimension.schema)


class Gold:
    """The five gold tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dimensions = {dim: dimension_table(spark, root, dim) for dim in DIMENSIONS}
        self.calendar = Table(spark, f"{root}/gold/dim_date", CALENDAR_SCHEMA)
        self.facts = Table(
            spark, f"{root}/gold/fact_sales", FACT_SCHEMA, sorted_by="order_id"
        )

    @property
    def tables(self) -> list[Table]:
        return [*self.dimensions.values(), self.calendar, self.facts]

    def create(self) -> None:
        """Create any missing tables, populating the date dimension on first creation."""
        if not self.calendar.exists():
            self.calendar.replace(dim_date(self.spark, CALENDAR_START, CALENDAR_END))
        for table in self.tables:
            table.create()

    def members(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Return the current rows of the given dimensions, defaulting to all three."""
        return {dim: self.dimensions[dim].read() for dim in dimensions or DIMENSIONS}

    def for_batch_joins(
        self, members: Mapping[Dimension, DataFrame]
    ) -> dict[Dimension, DataFrame]:
        """Prepare DataFrames with one row per member for single-batch joins.

        Each dimension's last surrogate key serves as its row count.
        """
        return {
            dim: prepare_repeated_join(
                dimension_df, self.dimensions[dim].version.last_key
            )
            for dim, dimension_df in members.items()
        }

    def growth(self, batch_ids: Collection[int]) -> Counter[tuple[int, str]]:
        """Count rows inserted by the given batches, by batch id and ``fact`` or dimension name."""
        insert_dfs = [
            self.facts.read_parts(batch_ids).selectExpr("batch_id", "'fact' AS name")
        ]
        for dim, dimension_df in self.members().items():
            inserts = dimension_df.selectExpr(
                "first_batch_id AS batch_id", f"'{dim.name}' AS name"
            )
            insert_dfs.append(filter_batches(inserts, batch_ids))
        counts = union_all(insert_dfs).groupBy("batch_id", "name").count().collect()
        return Counter({(batch_id, name): count for batch_id, name, count in counts})

    def star(self, *dimensions: Dimension) -> DataFrame:
        """Join every fact to its dimensions' natural keys and current attributes."""
        return star_join(self.facts.read(), self.members(*dimensions))
