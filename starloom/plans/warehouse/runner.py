"""End-to-end warehouse pipeline from source files to the star schema, resumable at every stage."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendar import resolve_date_roles
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_deliveries
from starloom.plans.warehouse.batches import (
    Rejection,
    all_at_once,
    batch_ids_of,
    first_then_rest,
    log_rejections,
)
from starloom.plans.warehouse.bronze import (
    bronze_table,
    decode_by_kind,
    decode_large_files,
    load_bronze,
)
from starloom.plans.warehouse.dimensions import load_dimensions
from starloom.plans.warehouse.facts import OnExisting, load_fact
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.model import (
    CITY,
    CUSTOMER,
    DATE_FIELDS,
    FIELDS_BY_KIND,
    LINE_KEY,
    MEASURES,
    PRODUCT,
    apply_collation,
)
from starloom.plans.warehouse.progress import STEPS, ProgressTracker
from starloom.plans.warehouse.silver import (
    RowOrder,
    build_silver_candidates,
    load_silver,
    silver_table,
)
from starloom.sources.decoded import DecodeResult
from starloom.storage import Table, job_root, staging_scope

log = logging.getLogger(__name__)

PassPlanner = Callable[[Sequence[int]], list[list[int]]]


class Warehouse:
    """Manages the eight warehouse tables under ``root``, per-batch progress and the run log.

    Batches run in ascending order through six stages: bronze, silver, city, customer, product and
    fact. A batch stops at the first stage that rejects it; earlier stages are not rolled back.

    All progress is persisted, so a new instance resumes where the previous one stopped. A step
    that committed a table but failed to record its progress is safe to rerun, because each table
    tracks the last batch applied to it.

    ``row_order`` controls how row ids are ranked when deduplicating an order line. ``on_existing``
    controls whether a line already in the fact table rejects its batch or is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        row_order: RowOrder = "text",
        on_existing: OnExisting = "reject",
    ):
        self.spark = spark
        self.root = root
        self.row_order = row_order
        self.on_existing = on_existing
        self.bronze = {kind: bronze_table(spark, root, kind) for kind in FIELDS_BY_KIND}
        self.silver = silver_table(spark, root)
        self.gold = Gold(spark, root)

    @property
    def tables(self) -> list[Table]:
        return [*self.bronze.values(), self.silver, *self.gold.tables]

    def create_layers(self, collation: str = "UTF8_BINARY") -> None:
        """Create any missing tables, and populate the calendar if it is newly created.

        String comparison is exact by default. Call this before the first load with the collation
        ``UNICODE_CI_RTRIM`` to ignore case and trailing spaces in keys, joins and change
        detection, as many SQL databases do. A table's collation is fixed once it is created.
        """
        for table in self.tables:
            if table is not self.gold.calendar:
                table.create(apply_collation(table.schema, collation))
        self.gold.create()

    def register_views(self) -> None:
        """Register temp views of the current tables (e.g. ``gold_fact_sales``) and ``run_log``."""
        layers = {
            "bronze": self.bronze.values(),
            "silver": [self.silver],
            "gold": self.gold.tables,
        }
        for layer, tables in layers.items():
            for table in tables:
                table.read().createOrReplaceTempView(f"{layer}_{table.name}")
        self.run_log().createOrReplaceTempView("run_log")

    def load_batch(
        self, batch_id: int, orders: DataFrame, returns: DataFrame | None = None
    ) -> list[Rejection]:
        """Load one batch from its orders and returns files, and return any rule violations.

        Both DataFrames have one row per file, with ``file_id`` and ``content`` columns.
        """
        deliveries = union_all(
            files.withColumns(
                {"batch_id": F.lit(batch_id).cast("bigint"), "kind": F.lit(kind)}
            )
            for kind, files in {"orders": orders, "returns": returns}.items()
            if files is not None
        )
        return self._run_batch(decode_by_kind(deliveries), batch_id)

    def load_large_batch(
        self, batch_id: int, orders_path: str, returns_path: str | None = None
    ) -> list[Rejection]:
        """Like :meth:`load_batch`, but takes paths to CSV files too large to fit in a single row.

        Each file is split across tasks and validated with the same rules.
        """
        deliveries = {
            kind: decode_large_files(self.spark, batch_id, kind, path)
            for kind, path in {"orders": orders_path, "returns": returns_path}.items()
        }
        return self._run_batch(deliveries, batch_id)

    def load(
        self, files: DataFrame, pass_planner: PassPlanner = first_then_rest
    ) -> None:
        """Load every unfinished batch from a DataFrame of source files.

        ``pass_planner`` groups the batch ids into passes. Batches in a pass share their Spark jobs
        and a single rewrite of each dimension. The grouping does not affect the tables or the log.
        """
        for step, batch_ids in self.steps(
            decode_by_kind(files), pass_planner(batch_ids_of(files))
        ):
            log.info("%s done for batches %s", step, batch_ids)

    def steps(
        self,
        deliveries: Mapping[str, DecodeResult],
        batch_groups: Iterable[Sequence[int]],
    ) -> Iterator[tuple[str, list[int]]]:
        """Run the load step by step, yielding each step and its batch ids once persisted."""
        self.create_layers()
        progress = ProgressTracker(self.spark, self.root)
        for group in filter(None, map(progress.not_ended, batch_groups)):
            for step in STEPS:
                if pending_ids := progress.waiting_for(step, group):
                    with staging_scope():
                        rejections = self._run_step(step, deliveries, pending_ids)
                    log_rejections(rejections)
                    progress.record_step(pending_ids, rejections)
                    yield step, pending_ids
            progress.end(group, self.gold.growth(group))

    def rejections(self, batch_id: int) -> list[Rejection]:
        """Return the rule violations of a finished batch, each with its stage."""
        return ProgressTracker(self.spark, self.root).rejections(batch_id)

    def faulty_lines(self, batch_id: int) -> DataFrame:
        """Return the keys and ``fault`` of each line in a batch that fails silver validation."""
        orders, returns = (
            table.read_loads([batch_id]) for table in self.bronze.values()
        )
        return build_silver_candidates(orders, returns, LINE_KEY, self.row_order).where(
            "fault IS NOT NULL"
        )

    def run_log(self) -> DataFrame:
        """Return each finished batch's status and the gold table row counts at that point.

        The status is ``loaded`` or the name of the stage that rejected the batch.
        """
        return ProgressTracker(self.spark, self.root).run_log()

    def sales(self) -> DataFrame:
        """Return all fact rows joined to their dates and current dimension attributes."""
        star_df = resolve_date_roles(
            self.gold.star(), self.gold.calendar.read(), DATE_FIELDS
        )
        dim_columns = [*CUSTOMER.columns, *CITY.columns, *PRODUCT.attributes]
        return star_df.select(
            *LINE_KEY, "batch_id", *DATE_FIELDS, "ship_mode", *dim_columns, *MEASURES
        )

    def _run_batch(
        self, deliveries: Mapping[str, DecodeResult], batch_id: int
    ) -> list[Rejection]:
        executed_steps = list(self.steps(deliveries, [[batch_id]]))
        if not executed_steps:
            log.warning(
                "batch %d had been processed before, so these files were ignored",
                batch_id,
            )
        return self.rejections(batch_id)

    def _run_step(
        self, step: str, deliveries: Mapping[str, DecodeResult], batch_ids: list[int]
    ) -> list[Rejection]:
        if step == "bronze":
            return load_bronze(self.bronze, deliveries, batch_ids)
        if step == "silver":
            orders, returns = (
                table.read_loads(batch_ids) for table in self.bronze.values()
            )
            return load_silver(self.silver, orders, returns, batch_ids, self.row_order)
        silver_df = self.silver.read_loads(batch_ids)
        if step == "dimensions":
            return load_dimensions(
                self.gold, silver_df, batch_ids, stop_at_rejection=True
            )
        return load_fact(self.gold, silver_df, batch_ids, self.on_existing)


def warehouse_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all deliveries into the warehouse in batch order and return the denormalized sales."""
    warehouse = Warehouse(spark, job_root(spark, "warehouse", root))
    warehouse.load(read_deliveries(spark, data_dir))
    return warehouse.sales()


def warehouse_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill all pending deliveries in a single pass and return the denormalized sales."""
    warehouse = Warehouse(spark, job_root(spark, "warehouse", root))
    warehouse.load(read_deliveries(spark, data_dir), all_at_once)
    return warehouse.sales()


def warehouse_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a run mid-batch, resume it and return the run log.

    The run is interrupted after bronze, and again between the dimension and fact loads. Each time
    a new :class:`Warehouse` resumes using only the persisted state.
    """
    root = job_root(spark, "warehouse", root)
    files = read_deliveries(spark, data_dir)
    deliveries = decode_by_kind(files)
    batch_groups = all_at_once(batch_ids_of(files))
    for stop_after in ("bronze", "dimensions", None):
        for step, _ in Warehouse(spark, root).steps(deliveries, batch_groups):
            if step == stop_after:
                break
    return Warehouse(spark, root).run_log()
