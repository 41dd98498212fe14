"""Readers for the corpus tables in a data directory, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.execution import repartition_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(doc_id, text, lang, source, n_chars)``, repartitioned across cores if small."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the ID and text columns to avoid name collisions in text operators."""
    df = docs.select(id_column, "text")
    # A redundant cast would leave an alias in the plan, which prevents shuffle reuse.
    if [data_type for _, data_type in df.dtypes] == ["bigint", "string"]:
        return df
    return df.select(F.col(id_column).cast("long"), F.col("text").cast("string"))


def held_out(n_folds: int, fold: int = 2) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
