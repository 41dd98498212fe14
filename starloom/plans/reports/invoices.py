"""Reports that join invoice files to the customer registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import TOTAL, total
from starloom.plans.imports.invoices import read_invoices
from starloom.plans.inputs import read_table


def invoice_totals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice amounts and tax by year and the customer's region of residence.

    Invoices are pre-aggregated to one row per customer and year so that high-volume customers do
    not skew the join. Tax is rounded only once, after the final aggregation.
    """
    yearly_totals = (
        read_invoices(spark, data_dir)
        .groupBy("id_cliente", F.year("data_fattura").alias("invoice_year"))
        .agg(
            F.count("*").alias("invoices"),
            total("importo").alias("amount"),
            F.expr("sum(importo * CAST(iva AS decimal(14,0))) AS hundredfold_tax"),
        )
    )
    registry = read_table(spark, data_dir, "customer_registry")
    enriched = yearly_totals.join(
        registry, F.expr("id_cliente = numero_cliente"), "left"
    )
    return enriched.groupBy(
        F.isnotnull("numero_cliente").alias("known_customer"),
        F.col("regione_residenza").alias("regione"),
        "invoice_year",
    ).agg(
        F.sum("invoices").alias("invoice_count"),
        F.count("id_cliente").alias("customer_count"),
        total("amount").alias("amount"),
        F.expr(f"CAST(coalesce(sum(hundredfold_tax), 0) * 0.01 AS {TOTAL}) AS tax"),
    )
