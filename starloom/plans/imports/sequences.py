"""Import nucleotide sequences from FASTA files and their descriptions from GenBank files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import ratio
from starloom.operators.execution import prepare_skewed_join
from starloom.plans.inputs import read_files
from starloom.sources.sequences import read_fasta, read_genbank

# Maximum number of characters in a GenBank record preview.
_PREVIEW_LENGTH = 300


def fasta_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the FASTA files into records with their accession id and first sequence line."""
    return read_fasta(read_files(spark, data_dir, "fasta_files")).drop("title")


def fasta_full_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the FASTA records, concatenating wrapped lines into the full sequence."""
    records = read_fasta(read_files(spark, data_dir, "fasta_files"), full_sequence=True)
    return records.withColumn("sequence_length", F.length("sequenza").cast("bigint"))


def genbank_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the GenBank files into records with accession, description and a short preview."""
    records = read_genbank(read_files(spark, data_dir, "genbank_files"))
    return records.withColumn(
        "preview", F.substring("record", 1, _PREVIEW_LENGTH)
    ).drop("record")


def sequence_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each FASTA sequence with its length, GC content and latest GenBank description."""
    sequences = fasta_full_sequences(spark, data_dir).select(
        "file_id",
        "record_no",
        F.regexp_replace("accessid", r"\.\d++\z", "").alias("accession"),
        "sequence_length",
        ratio(_count_bases("GC"), _count_bases("ACGT")).alias("gc_share"),
    )
    annotations = (
        read_genbank(read_files(spark, data_dir, "genbank_files"))
        .groupBy("accession")
        .agg(
            F.count("*").alias("records"),
            F.max(F.struct("file_id", "record_no", "description")).alias("latest"),
        )
    )
    return sequences.join(
        prepare_skewed_join(annotations), "accession", "left"
    ).selectExpr(
        *sequences.columns,
        "coalesce(records, 0) AS genbank_records",
        "latest.description",
    )


def _count_bases(bases: str) -> Column:
    return F.octet_length(
        F.regexp_replace("sequenza", f"[^{bases}{bases.lower()}]++", "")
    )
