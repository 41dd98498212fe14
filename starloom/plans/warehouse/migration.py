"""Schema and key migrations for populated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from starloom.operators.constraints import (
    Constraints,
    audit,
    count_rule_violations,
    enforce,
    key_counts,
)
from starloom.operators.dimensions import batch_members
from starloom.operators.execution import with_columns_evaluated_once
from starloom.operators.numbering import assign_keys
from starloom.plans.inputs import read_orders, string_columns_ddl
from starloom.plans.warehouse.batches import batch_ids_of
from starloom.plans.warehouse.model import CITY
from starloom.storage import Table, job_root

_CITY_SCHEMA = f"batch_id bigint, city_key bigint, {string_columns_ddl(*CITY.columns)}"


def alter_column(
    table: Table,
    column_name: str,
    data_type: str,
    nullable: bool = True,
    unique: Sequence[str] = (),
    by: str | None = None,
) -> None:
    """Change a column's type or nullability, optionally validating a new unique key.

    Existing rows are validated first; any violation raises and leaves the table unchanged.
    For a partitioned table, pass the partition column as ``by``.
    """
    # Without this barrier, the optimizer would assume that a numeric cast never returns null.
    df = with_columns_evaluated_once(
        table.read(), _converted=F.col(column_name).try_cast(data_type)
    )
    converted = F.col("_converted")
    cast_failure = F.when(
        F.isnotnull(column_name) & F.isnull(converted),
        f"{column_name} is no {data_type}",
    )
    constraints = Constraints(
        required=() if nullable else (column_name,),
        unique=(tuple(unique),) if unique else (),
    )
    violations = audit(df.withColumn(column_name, converted), constraints)
    enforce(violations.union(count_rule_violations(df, cast_failure)), table.path)
    altered_field = StructField(column_name, DataType.fromDDL(data_type), nullable)
    fields = [
        altered_field if field.name == column_name else field for field in table.schema
    ]
    table.redefine(df, StructType(fields), by)


def old_city_tables(spark: SparkSession, root: str) -> Table:
    """Return the v1 city tables (one per partition): nullable postal code, no natural key."""
    return Table(spark, f"{root}/cities_v1", _CITY_SCHEMA)


def new_city_tables(spark: SparkSession, root: str) -> Table:
    """Return the v2 city tables: non-null postal code, unique on city and postal code."""
    schema = StructType.fromDDL(_CITY_SCHEMA)
    schema["postal_code"].nullable = False
    return Table(spark, f"{root}/cities_v2", schema)


def find_migration_blockers(cities: DataFrame) -> DataFrame:
    """Count null postal codes, duplicate natural keys and duplicate city names per table."""
    member_count = F.sum("row_count").alias("members")
    city_stats = (
        key_counts(cities, ["batch_id", *CITY.natural_key])
        .groupBy("batch_id", "city")
        .agg(
            member_count,
            F.expr("sum(if(postal_code IS NULL, row_count, 0)) AS null_postal_codes"),
            F.expr(
                "count_if(postal_code IS NOT NULL AND row_count > 1) AS key_clashes"
            ),
        )
    )
    table_stats = city_stats.groupBy("batch_id").agg(
        F.sum("members").alias("members"),
        F.sum("null_postal_codes").alias("null_postal_codes"),
        F.count_if(F.col("members") > 1).alias("city_clashes"),
        F.sum("key_clashes").alias("key_clashes"),
    )
    return table_stats.withColumn(
        "migrated", F.expr("null_postal_codes = 0 AND key_clashes = 0")
    )


def migrate_city_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy v1 tables that satisfy the new constraints to v2 unchanged, and return the report."""
    source = old_city_tables(spark, root)
    target = new_city_tables(spark, root)
    blockers = find_migration_blockers(source.read())
    report = Table(spark, f"{root}/city_migration", blockers.schema)
    report.replace(blockers)
    eligible_ids = batch_ids_of(report.read().where("migrated"))
    target.replace(target.draft(source.read_parts(eligible_ids), by="batch_id"))
    return report.read()


def city_key_migration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each batch's cities with the v1 schema, then migrate batches valid under the new key."""
    root = job_root(spark, "city-migration", root)
    cities = batch_members(
        read_orders(spark, data_dir).dropna(subset=["city", "country"]), CITY
    )
    keyed = assign_keys(cities, CITY.key, CITY.columns, ascending_in="batch_id")
    source = old_city_tables(spark, root)
    source.replace(source.draft(keyed.rows, by="batch_id"))
    return migrate_city_tables(spark, root)
