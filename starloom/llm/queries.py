"""Queries that run each corpus operator with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.credentials import BASE_DETECTORS, OPAQUE_DETECTOR, scan_secrets
from starloom.llm.decontamination import find_contamination
from starloom.llm.kneser_ney import fit_kneser_ney
from starloom.llm.language import fit_language_identifier
from starloom.llm.minhash import near_duplicate_groups
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.pieces import PieceTokenizer
from starloom.llm.quality import fit_quality_classifier
from starloom.llm.substrings import remove_repeated_passages
from starloom.llm.tables import held_out, read_corpus_table, read_documents
from starloom.llm.warc import read_warc, write_warc
from starloom.storage import job_root


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_duplicate_groups(read_documents(spark, data_dir), threshold=0.85)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best-matching item."""
    docs = read_documents(spark, data_dir)
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    top_matches = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("score"), "item_id")).alias("item_id"),
        F.max("score").alias("score"),
    )
    scored = (
        docs.select("doc_id")
        .join(top_matches, "doc_id", "left")
        .fillna(0, ["n_items", "score"])
    )
    return scored.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on three quarters of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    classifier = fit_quality_classifier(docs.where(~held_out(4)), labels)
    scored = docs.select(
        "doc_id", held_out(4).alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    identifier = fit_language_identifier(docs.where(~held_out(4)))
    predictions = docs.select("doc_id", identifier.identify().alias("found"))
    return predictions.select(
        "doc_id",
        held_out(4).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages as WARC, under ``root`` if given, and read the records back."""
    output_dir = job_root(spark, "warc", root)
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each with an id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    model = fit_kneser_ney(docs.where(~held_out(7)), order=3)
    return docs.select("doc_id", model.score().alias("found")).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "found.n_tokens",
        "found.n_known",
        F.lit(model.counts.n_tokens).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
        "found.perplexity",
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids and flag whether they decode to the original text."""
    return PieceTokenizer.load(model_path).tokenize(read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), window=50)
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials found in each document, with counts by kind and verdict."""
    scan = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), repository="source"
    )

    def count_findings(field: str, value: str) -> Column:
        matches = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != OPAQUE_DETECTOR.kind
    )
    return scan.per_document().select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in BASE_DETECTORS),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example")
        ),
    )
