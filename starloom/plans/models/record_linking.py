"""Link records with a missing or unparseable customer number to the customer registry.

Candidates are generated by *blocking keys*, combinations of fields that must match exactly. The
keys overlap, so a record with a wrong or missing field can still match on another key.
Candidates are scored on all fields, tolerating typos and swapped day and month.

Frequent keys are never dropped. Instead, each block is grouped by the remaining fields that can
affect the score, and up to two representatives are kept per group: enough to find the best match
and detect a tie. Comparisons per record therefore scale with the number of distinct spellings in
its blocks rather than the number of customers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import try_day_first, try_iso_date, try_month_first
from starloom.functions.numbers import ratio, try_int
from starloom.operators.execution import prepare_skewed_join
from starloom.operators.reshape import union_all
from starloom.plans.imports.customer_csv import HEADERS, customer_records
from starloom.plans.imports.customer_json import read_json_customers
from starloom.plans.inputs import read_files, read_table
from starloom.storage import stage

PERSON_FIELDS = ("nome", "cognome", "data_nascita", "regione")

_BLOCKING_KEYS = (
    ("given", "family"),
    ("given", "born"),
    ("family", "born"),
    ("given_sound", "family_sound", "born"),
    ("given_sound", "family", "region"),
)
# Score weights per field: (match reward, mismatch penalty).
_WEIGHTS = {
    "given": (0.25, 0.15),
    "family": (0.3, 0.25),
    "born": (0.35, 0.35),
    "region": (0.1, 0.1),
}
_NAME_SIMILARITY_THRESHOLD = 0.6
_LINK_SCORE_THRESHOLD = 0.55


def link_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Match on :data:`PERSON_FIELDS` and add ``numero_cliente``, ``score`` and ``status``.

    The status is ``linked``, ``ambiguous`` if customers tie for the best score, or ``unmatched``;
    only linked records get a customer number. Each distinct normalized person is scored once.
    """
    people = stage(records.withColumn("person", _normalize_person()))
    customers = stage(
        registry.select("numero_cliente", _normalize_person().alias("customer"))
    )
    # Group by birth date presence only; matching dates are covered by another blocking key.
    group_cols = [
        "customer.given",
        "customer.family",
        "customer.region",
        F.size("customer.born") > 0,
    ]
    representatives = (
        customers.select("*", _explode_blocking_keys("customer"))
        .groupBy("match_key", *group_cols)
        .agg(F.array(F.min("numero_cliente"), F.max("numero_cliente")).alias("ends"))
        .select(
            "match_key", F.explode(F.array_distinct("ends")).alias("numero_cliente")
        )
    )
    best_matches = (
        people.select("person")
        .distinct()
        .select("person", _explode_blocking_keys("person"))
        .join(representatives.join(customers, "numero_cliente"), "match_key")
        .withColumn("score", _score())
        .groupBy("person")
        .agg(
            F.max(F.struct("score", "numero_cliente")).alias("best"),
            F.min(F.struct(-F.col("score"), "numero_cliente")).alias("rival"),
        )
    )
    status = (
        F.when(
            F.isnull("best") | (F.col("best.score") < _LINK_SCORE_THRESHOLD),
            "unmatched",
        )
        .when(F.expr("best.numero_cliente != rival.numero_cliente"), "ambiguous")
        .otherwise("linked")
    )
    return people.join(prepare_skewed_join(best_matches), "person", "left").select(
        *records.columns,
        F.when(status == "linked", F.col("best.numero_cliente")).alias(
            "numero_cliente"
        ),
        "best.score",
        status.alias("status"),
    )


def read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV and JSON customer records, parsing the customer number as ``stated_number``."""
    files = read_files(spark, data_dir, "customer_files")
    sources = {
        "csv": customer_records(files, {**HEADERS, "cognome": "Cognome"}).withColumn(
            "stated_number", try_int("numero_cliente")
        ),
        "json": read_json_customers(spark, data_dir).selectExpr(
            "*", "residenza.regione", "numero_cliente AS stated_number"
        ),
    }
    return union_all(
        df.select(
            F.lit(source).alias("source"),
            "file_id",
            "record_no",
            *PERSON_FIELDS,
            "stated_number",
        )
        for source, df in sources.items()
    )


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "customer_registry")
    return registry.withColumnRenamed("regione_residenza", "regione")


def customer_record_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the CSV and JSON records that lack a valid customer number to registry customers."""
    records = read_customer_records(spark, data_dir)
    unlabelled = records.where("stated_number IS NULL").drop("stated_number")
    return link_records(unlabelled, read_registry(spark, data_dir))


def customer_link_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate record linkage per source, using known customer numbers as ground truth.

    ``precision`` is the fraction of links that match the stated customer number. ``recall`` is
    the fraction of registered customers' records that are linked correctly.
    """
    registry = read_registry(spark, data_dir)
    labelled = read_customer_records(spark, data_dir).where("stated_number IS NOT NULL")
    registered = registry.selectExpr(
        "numero_cliente AS stated_number", "true AS in_registry"
    )
    links = link_records(labelled, registry).join(registered, "stated_number", "left")
    counts = links.groupBy("source").agg(
        F.count("*").alias("records"),
        F.count("in_registry").alias("registered"),
        F.count("numero_cliente").alias("linked"),
        F.expr("count_if(numero_cliente = stated_number) AS correct"),
    )
    return counts.withColumns(
        {
            "precision": ratio("correct", "linked"),
            "recall": ratio("correct", "registered"),
        }
    )


def _normalize_person() -> Column:
    """Build a struct of the normalized names and region, and all valid parses of the birth date."""

    def normalize_text(text: Column) -> Column:
        return F.nullif(
            F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", ""), F.lit("")
        )

    first_given_name = F.regexp_substr("nome", F.lit(r"[^\s;,]++"))
    raw_date = F.trim("data_nascita")
    birth_dates = [
        try_iso_date(raw_date),
        try_day_first(raw_date),
        try_month_first(raw_date),
    ]
    return F.struct(
        normalize_text(first_given_name).alias("given"),
        normalize_text(F.col("cognome")).alias("family"),
        F.array_distinct(F.array_compact(F.array(*birth_dates))).alias("born"),
        normalize_text(F.col("regione")).alias("region"),
    )


def _explode_blocking_keys(struct_col: str) -> Column:
    """Explode into one hashed ``match_key`` per blocking key whose fields are all non-null."""
    fields = {
        name: F.col(f"{struct_col}.{name}") for name in ("given", "family", "region")
    }
    fields |= {f"{name}_sound": F.soundex(fields[name]) for name in ("given", "family")}

    def build_keys(birth_date: Column) -> Column:
        values = {**fields, "born": birth_date.cast("string")}
        key_strings = [
            F.concat(
                *[part for name in key for part in (F.lit(f"|{name}="), values[name])]
            )
            for key in _BLOCKING_KEYS
        ]
        return F.array_compact(F.array(*key_strings))

    birth_dates = F.array_append(f"{struct_col}.born", F.lit(None).cast("date"))
    key_strings = F.array_distinct(F.flatten(F.transform(birth_dates, build_keys)))
    return F.explode(F.transform(key_strings, lambda x: F.xxhash64(x))).alias(
        "match_key"
    )


def _score() -> Column:
    """Compute the weighted match score (at most 1). A field missing on either side adds 0."""

    def name_similarity(field: str) -> Column:
        left = f"person.{field}"
        right = f"customer.{field}"
        similarity = 1 - F.levenshtein(left, right) / F.greatest(
            F.length(left), F.length(right)
        )
        return F.when(similarity < _NAME_SIMILARITY_THRESHOLD, 0.0).otherwise(
            similarity
        )

    has_dates = F.expr("size(person.born) > 0 AND size(customer.born) > 0")
    scores = {
        "given": name_similarity("given"),
        "family": name_similarity("family"),
        "born": F.when(
            has_dates, F.arrays_overlap("person.born", "customer.born").cast("double")
        ),
        "region": F.expr("double(person.region = customer.region)"),
    }
    weighted_scores = [
        F.when(scores[field] == 0, -penalty).otherwise(
            F.zeroifnull(scores[field] * reward)
        )
        for field, (reward, penalty) in _WEIGHTS.items()
    ]
    return F.round(sum(weighted_scores), 4)
