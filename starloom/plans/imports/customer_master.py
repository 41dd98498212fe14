"""Build one master record per customer from the database, CSV, JSON and document sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import try_iso_date
from starloom.operators.profiling import value_counts
from starloom.operators.reshape import union_all
from starloom.plans.imports.customer_csv import decode_customer_files
from starloom.plans.imports.customer_json import read_json_customers
from starloom.plans.imports.documents import CUSTOMERS, read_collection
from starloom.plans.inputs import read_files, read_table, string_columns_ddl
from starloom.storage import Table, job_root

_ATTRIBUTES = ("nome", "cognome", "data_nascita", "regione")
_SCHEMA = f"""
    numero_cliente bigint, nome string, cognome string, data_nascita date, regione string,
    {string_columns_ddl(*(f"{name}_source" for name in _ATTRIBUTES))}
"""


def merge_customers(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge ``sources``, given in priority order, into one record per customer.

    Each attribute takes the most frequent non-null value from the first source that has one, with
    ties going to the smallest value. Sources may omit attributes; birth dates must be date-typed.
    """
    candidates = union_all(
        df.withColumn("trust", F.lit(priority))
        for priority, df in enumerate(sources.values())
    )
    # Casting dates to ISO strings preserves their sort order.
    candidates = candidates.withColumn(
        "data_nascita", F.col("data_nascita").cast("string")
    )
    candidates = candidates.where("numero_cliente IS NOT NULL")
    counts = value_counts(candidates, _ATTRIBUTES, by=["numero_cliente", "trust"])
    sort_key = F.when(
        F.isnotnull("value"), F.struct("trust", -F.col("row_count"), "value")
    )
    best_values = counts.groupBy("numero_cliente").agg(
        *[
            F.min(F.when(F.col("column_name") == name, sort_key)).alias(name)
            for name in _ATTRIBUTES
        ]
    )
    source_names = F.lit(list(sources))
    merged = best_values.select(
        "numero_cliente",
        *[F.col(f"{name}.value").alias(name) for name in _ATTRIBUTES],
        *[
            F.get(source_names, f"{name}.trust").alias(f"{name}_source")
            for name in _ATTRIBUTES
        ],
    )
    return merged.withColumn("data_nascita", F.col("data_nascita").cast("date"))


def customer_master_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store one merged record per customer, recording the source of each attribute."""
    birth_date = try_iso_date("data_nascita").alias("data_nascita")
    common_cols = ["numero_cliente", "nome", "cognome", birth_date]
    registry = read_table(spark, data_dir, "customer_registry")
    document_schema = (
        f"id_cliente bigint, {string_columns_ddl('nome', 'cognome', 'regione')}"
    )
    documents = read_collection(spark, data_dir, CUSTOMERS, document_schema)
    sources = {
        "registry": registry.select(
            *common_cols, F.col("regione_residenza").alias("regione")
        ),
        "csv": decode_customer_files(
            read_files(spark, data_dir, "customer_files")
        ).rows,
        "json": read_json_customers(spark, data_dir).select(
            *common_cols, "residenza.regione"
        ),
        "documents": documents.withColumnRenamed("id_cliente", "numero_cliente"),
    }
    table = Table(spark, f"{job_root(spark, 'import', root)}/customer_master", _SCHEMA)
    table.replace(merge_customers(sources))
    return table.read()
