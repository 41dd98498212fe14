"""Functional dependency analysis used to choose the star schema's dimensions and natural keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import dependencies
from starloom.operators.reshape import unpivot_cases, union_all
from starloom.plans.inputs import read_bronze, read_orders
from starloom.plans.warehouse.model import DIMENSIONS
from starloom.plans.warehouse.silver import get_top_ranked_rows
from starloom.storage import stage

# Candidate keys not used in the star schema, each with the column that it fails to determine.
_CANDIDATE_DEPENDENCIES = {
    "customer_city": (("customer_id",), "city"),
    "city_state": (("city",), "state"),
    "city_state_postal": (("city", "state"), "postal_code"),
    "product_name": (("product_id",), "product_name"),
}


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, per batch, the candidate keys that map to multiple values of an attribute."""
    null_key = F.lit(None).cast("string")
    cases = {
        rule: dict(zip(["key_1", "key_2"], [*keys, null_key]), value=column)
        for rule, (keys, column) in _CANDIDATE_DEPENDENCIES.items()
    }
    unpivoted = get_top_ranked_rows(*read_bronze(spark, data_dir)).select(
        "batch_id", unpivot_cases("rule", cases)
    )
    keys = ["batch_id", "rule", "key_1", "key_2"]
    return dependencies.dependency_violations(unpivoted, keys, "value")


def natural_key_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per batch, whether each dimension's natural key determines its attributes."""
    columns = [name for dim in DIMENSIONS for name in (*dim.natural_key, *dim.agreed)]
    df = stage(
        get_top_ranked_rows(*read_bronze(spark, data_dir)).select("batch_id", *columns)
    )
    return union_all(
        dependencies.verify_natural_key(
            df, dimension.natural_key, dimension.agreed, ["batch_id"]
        )
        for dimension in DIMENSIONS
    )


def natural_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, per batch, the minimal functional dependencies among each dimension's columns."""
    orders = read_orders(spark, data_dir)
    determinants = union_all(
        dependencies.minimal_determinants(orders, dimension.columns, by=["batch_id"])
        for dimension in DIMENSIONS
    )
    return determinants.withColumn("determinant", F.array_join("determinant", ","))
