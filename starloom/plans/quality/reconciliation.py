"""Reconciliation checks across back-office data sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import all_of, first_matching_label
from starloom.functions.numbers import TOTAL, total
from starloom.operators.reshape import union_all
from starloom.plans.imports.customer_csv import decode_customer_files
from starloom.plans.imports.customer_json import read_json_customers
from starloom.plans.imports.documents import CUSTOMERS, read_collection
from starloom.plans.imports.invoices import read_invoices
from starloom.plans.imports.workbooks import decode_invoice_lines
from starloom.plans.inputs import read_files, read_table


def invoice_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice line totals from the workbooks with invoice amounts from the CSV files.

    An invoice whose rows have conflicting amounts is reported as ``no_amount``.
    """
    line_totals = (
        decode_invoice_lines(read_files(spark, data_dir, "workbook_files"))
        .rows.groupBy("numero_fattura")
        .agg(
            F.count("*").alias("line_count"),
            total(F.col("importo").try_cast(TOTAL)).alias("detail_amount"),
        )
        .where("numero_fattura IS NOT NULL")
    )
    consistent_amount = F.when(F.min("importo") == F.max("importo"), F.min("importo"))
    invoices = (
        read_invoices(spark, data_dir)
        .groupBy("numero_fattura")
        .agg(
            F.count("*").alias("invoice_rows"),
            consistent_amount.alias("invoice_amount"),
        )
    )
    status = first_matching_label(
        {
            "no_invoice": F.isnull("invoice_rows"),
            "no_amount": F.isnull("invoice_amount"),
            "equal": F.col("detail_amount") == F.col("invoice_amount"),
            "different": F.lit(True),
        }
    )
    joined = line_totals.join(invoices, "numero_fattura", "left")
    return joined.withColumn("status", status).drop("invoice_rows")


def customer_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer presence and names across the CSV, JSON, registry and document sources."""
    documents = read_collection(spark, data_dir, CUSTOMERS)
    sources = {
        "csv_rows": decode_customer_files(
            read_files(spark, data_dir, "customer_files")
        ).rows,
        "json_rows": read_json_customers(spark, data_dir),
        "registry_rows": read_table(spark, data_dir, "customer_registry"),
        "document_rows": documents.withColumnRenamed("id_cliente", "numero_cliente"),
    }
    source_records = union_all(
        rows.select("numero_cliente", "nome", F.lit(source).alias("source"))
        for source, rows in sources.items()
    )
    source_counts = [
        F.count_if(F.col("source") == source).alias(source) for source in sources
    ]
    customers = (
        source_records.where("numero_cliente IS NOT NULL")
        .groupBy("numero_cliente")
        .agg(*source_counts, F.count_distinct("nome").alias("name_count"))
    )
    in_all_sources = all_of(F.col(source) > 0 for source in sources)
    return customers.withColumn(
        "consistent", in_all_sources & (F.col("name_count") == 1)
    )
