"""Approximate data profiling with fixed-size sketches, in one scan and without shuffling values.

Spark evaluates the arguments of a sketch aggregate in interpreted mode, so expensive expressions
are precomputed in a projection, where they benefit from code generation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import record
from starloom.functions.numbers import AMOUNT, try_decimal_comma
from starloom.operators.execution import with_columns_evaluated_once
from starloom.operators.reshape import unpivot_cases
from starloom.plans.inputs import ORDER_FIELDS, read_orders
from starloom.plans.warehouse.batches import filter_after_batch
from starloom.plans.warehouse.model import MEASURES
from starloom.storage import Table, job_root

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_BITS = 14
# KLL sketch size that keeps the rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_PERCENTILES = (1, 25, 50, 75, 99)
# Amounts are scaled to integers because a double cannot represent four decimal places exactly.
_AMOUNT_SCALE_FACTOR = 10_000

_KEY_COLUMNS = ("customer_id", "product_id", "city")
# This many counters keep the count error below 0.1% of the rows. A threshold halfway between
# 0.5% and 1% therefore reports every key above 1% and none below 0.5%.
_MAX_TRACKED_KEYS = 8192
_HEAVY_HITTER_THRESHOLD = 0.0075


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bronze column's cardinality, to size dimensions and find candidate keys."""
    hash_columns = {f"{name}_code": _code(name) for name in ORDER_FIELDS}
    column_stats = [
        record(
            column_name=F.lit(name),
            filled=F.count(hash_column),
            distinct_estimate=F.hll_sketch_estimate(
                F.hll_sketch_agg(hash_column, _HLL_BITS)
            ),
        )
        for name, hash_column in zip(ORDER_FIELDS, hash_columns)
    ]
    hashed = with_columns_evaluated_once(read_orders(spark, data_dir), **hash_columns)
    return hashed.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the four measures per batch, to detect distribution drift."""
    scaled_columns = {f"{name}_units": _units(name) for name in MEASURES}
    aggregates = [
        F.kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE).alias(name)
        for name, column in zip(MEASURES, scaled_columns)
    ]
    unpivoted_measures = unpivot_cases(
        "column_name", {name: {"sketch": name} for name in MEASURES}
    )
    sketches = (
        with_columns_evaluated_once(read_orders(spark, data_dir), **scaled_columns)
        .groupBy("batch_id")
        .agg(*aggregates)
        .select("batch_id", unpivoted_measures)
        .withColumn("value_count", F.kll_sketch_get_n_bigint("sketch"))
        .where("value_count > 0")
    )
    ranks = F.lit([percentile / 100 for percentile in _PERCENTILES])
    quantiles = F.map_from_arrays(
        F.lit(list(_PERCENTILES)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return sketches.select(
        "*", F.explode(quantiles).alias("percent_point", "units")
    ).selectExpr(
        "batch_id",
        "column_name",
        "percent_point",
        "value_count",
        f"CAST(CAST(units AS decimal(18,0)) / {_AMOUNT_SCALE_FACTOR} AS {AMOUNT}) AS estimate",
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and cities in about 1% or more of order rows."""
    values = read_orders(spark, data_dir).unpivot(
        [], list(_KEY_COLUMNS), "column_name", "value"
    )
    # Upper bound on the number of keys that can reach the heavy-hitter threshold.
    max_candidates = int(1 / _HEAVY_HITTER_THRESHOLD) * 2
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(max_candidates), F.lit(_MAX_TRACKED_KEYS)
    )
    return (
        values.where("value IS NOT NULL")
        .groupBy("column_name")
        .agg(F.count("*").alias("filled"), top_k.alias("top"))
        .select(
            "column_name", "filled", F.inline("top").alias("key_value", "row_estimate")
        )
        .where(F.col("row_estimate") >= F.col("filled") * _HEAVY_HITTER_THRESHOLD)
        .select("column_name", "key_value", "filled", "row_estimate")
    )


class CustomerReach:
    """HyperLogLog sketches of distinct customers per batch and region, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "batch_id bigint, region string, row_count bigint, sketch binary"
        self.table = Table(spark, f"{root}/customer_reach", schema)

    def add(self, orders: DataFrame) -> None:
        """Upsert sketches by batch. Requires complete batches, but no rows from earlier ones."""
        sketch = F.hll_sketch_agg(_code("customer_id"), _HLL_BITS)
        summaries = (
            orders.where("customer_id IS NOT NULL")
            .groupBy("batch_id", "region")
            .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        )
        draft = self.table.draft(summaries, by="batch_id")
        new_batch_ids = [
            batch_id
            for batch_id in draft.parts()
            if not self.table.has_applied(batch_id)
        ]
        load_id = max(new_batch_ids, default=self.table.version.load_id)
        self.table.replace_parts(draft.parts(), draft, load_id=load_id)

    def read(self) -> DataFrame:
        """Return per-batch and cumulative customer estimates, one row per region and batch."""
        cumulative_sketch = F.hll_union_agg("sketch").over(
            Window.partitionBy("region").orderBy("batch_id")
        )
        return self.table.read().select(
            "batch_id",
            "region",
            "row_count",
            F.hll_sketch_estimate("sketch").alias("batch_customers"),
            F.hll_sketch_estimate(cumulative_sketch).alias("customers_so_far"),
        )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct customers by region, both per batch and cumulatively."""
    reach = CustomerReach(spark, job_root(spark, "customer-reach", root))
    reach.add(
        filter_after_batch(read_orders(spark, data_dir), reach.table.version.load_id)
    )
    return reach.read()


def _code(column: str) -> Column:
    """Hash a string column, preserving nulls. HLL sketches would ignore unhashed empty strings."""
    return F.expr(f"nvl2({column}, xxhash64({column}), NULL)")


def _units(column: str) -> Column:
    return (try_decimal_comma(column) * _AMOUNT_SCALE_FACTOR).cast("bigint")
