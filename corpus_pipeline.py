"""Pipeline that converts raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
See each stage's operator for edge-case handling; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.credentials import scan_secrets
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.language import fit_language_identifier
from starloom.llm.minhash import drop_near_duplicates
from starloom.llm.pieces import PieceTokenizer
from starloom.llm.tables import held_out, read_corpus_table, read_documents
from starloom.storage import Folder, job_root, staging_scope
from starloom.storage.parquet import write_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or in which no known language has a majority.

    The language identifier is trained on ``docs``. If no document has a ``lang`` label, every
    document containing a letter is kept.
    """
    return fit_language_identifier(docs.where(~held_out(4))).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, keep widely copied examples, and recompute ``n_chars``."""
    redacted = scan_secrets(docs, repository="source").redacted()
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and verify them by decoding."""
    return PieceTokenizer.load().tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secret_scan", redact_secrets),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each output as Parquet for the next stage.

    A stage's temporary data is deleted once its output is written. If ``root`` is set, outputs
    persist there and an interrupted run resumes after the last completed stage, so each corpus
    version needs its own root.
    """
    output_dir = Folder(spark, job_root(spark, "corpus", root))
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        marker = f"{name}.done"
        if not output_dir.has(marker):
            attempt_dir = output_dir.new_child(f"{name}-")
            with staging_scope():
                write_parquet(
                    stage_fn(spark, docs, sf_dir), f"{output_dir.path}/{attempt_dir}"
                )
            output_dir.create_text(marker, attempt_dir)
        docs = spark.read.parquet(f"{output_dir.path}/{output_dir.read_text(marker)}")
    return docs
