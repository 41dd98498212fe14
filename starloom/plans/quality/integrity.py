"""Validate the constraints of a stored star schema, since Parquet does not enforce them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import (
    Constraints,
    duplicate_keys,
    foreign_key_violations,
    null_violations,
    unique_key_rule_name,
)
from starloom.operators.reshape import union_all
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.facts import maintain_star
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.model import DATE_FIELDS, FACT_CONSTRAINTS
from starloom.storage import Table


def audit_star(gold: Gold) -> DataFrame:
    """Return ``(table_name, rule, violations)`` per star schema constraint, with 0 if it holds."""
    facts = gold.facts.read()
    members = gold.members()
    calendar = gold.calendar.read()
    tables = [(gold.dimensions[dim], dim.key, dim.constraints) for dim in members]
    tables.append((gold.facts, "sales_key", FACT_CONSTRAINTS))
    results = [
        _audit_table_constraints(
            table, replace(constraints, unique=((key,), *constraints.unique))
        )
        for table, key, constraints in tables
    ]

    foreign_keys = [(dim.key, df, dim.key) for dim, df in members.items()]
    foreign_keys += [(f"{role}_key", calendar, "date_key") for role in DATE_FIELDS]
    for column, parent, key in foreign_keys:
        orphans = foreign_key_violations(facts, parent, {column: key})
        results.append(_count_violations(orphans, gold.facts, f"unknown {column}"))
    return union_all(results)


def star_integrity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the star schema, then check its not-null, unique and foreign key constraints."""
    return audit_star(maintain_star(*read_bronze(spark, data_dir), root))


def _audit_table_constraints(table: Table, constraints: Constraints) -> DataFrame:
    df = table.read()
    null_counts = null_violations(df, constraints.required).select(
        F.lit(table.name).alias("table_name"),
        F.expr("concat('missing ', column_name) AS rule"),
        F.col("null_count").alias("violations"),
    )
    duplicate_counts = [
        _count_violations(duplicate_keys(df, key), table, unique_key_rule_name(key))
        for key in constraints.unique
    ]
    return union_all([null_counts, *duplicate_counts])


def _count_violations(violations: DataFrame, table: Table, rule: str) -> DataFrame:
    labels = F.lit(table.name).alias("table_name"), F.lit(rule).alias("rule")
    return violations.agg(*labels, F.count("*").alias("violations"))
