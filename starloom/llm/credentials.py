"""Detect credentials in text and distinguish leaked secrets from widely copied examples.

Regex patterns find candidates, which are classified by ownership across the corpus. A value found
in many repositories with many owners is treated as a documentation example, while a value with a
single owner is probably a real secret, regardless of repository count. The scan outputs only hashes
of the values and uses only built-in Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column, record
from starloom.operators.execution import (
    prepare_skewed_join,
    with_columns_evaluated_once,
)
from starloom.storage import stage


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` is the secret, which must be ASCII and end the match."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    # Minimum ratio of uppercase, lowercase and digit runs to the value's length.
    min_alternation: float = 0.0


# Matches from these detectors are reported regardless of ownership.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", min_length=20),
    Detector("hex", r"[0-9a-f]{24,}", min_length=24),
)
# Matches any long random-looking token with a digit. This weak signal needs an ownership check.
OPAQUE_DETECTOR = Detector(
    "owned",
    r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}",
    min_length=20,
    min_alternation=0.35,
)
_DETECTORS = (*BASE_DETECTORS, OPAQUE_DETECTOR)
_PLACEHOLDER = r"(?i)example|change_?me|placeholder|dummy|your[_-]|x{6}|^(.)\1*+$"
_ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class SecretScan:
    """The result of :func:`scan_secrets`.

    ``findings`` has a row per span: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``value_start``
    and ``end`` (0-based code point offsets, end exclusive), ``end_byte`` (end in UTF-8 bytes),
    ``value_sha256``, ``n_repositories``, ``n_owners`` and a ``verdict``, which is one of

    - ``example``: widely copied;
    - ``placeholder``: matches a known placeholder pattern;
    - ``shared``: likely live and found under a few owners, e.g. after a fork;
    - ``live``: likely live and found under a single owner.
    """

    docs: DataFrame
    scanned: DataFrame
    findings: DataFrame

    def per_document(self) -> DataFrame:
        """Return each row's ``doc_id`` and its ``findings`` sorted by start, then by detector."""
        kinds = F.array(*(F.lit(detector.kind) for detector in _DETECTORS))
        rank = F.array_position(kinds, F.col("kind")).alias("detector")
        finding = F.struct(
            "start", rank, "end", "kind", "verdict", "n_repositories", "n_owners"
        )
        doc_findings = self.findings.groupBy(*_ROW_KEY).agg(
            F.sort_array(F.collect_list(finding)).alias("all")
        )
        scanned = self.scanned.alias("rows")
        doc_findings = doc_findings.alias("lists")
        join_cond = F.expr(
            "rows.doc_id <=> lists.doc_id AND rows.text_hash = lists.text_hash"
        )
        return scanned.join(doc_findings, join_cond, "left").select(
            "rows.doc_id", F.coalesce("all", F.array()).alias("findings")
        )

    def redacted(self, mask: str = "[REDACTED]") -> DataFrame:
        """Return the documents with each live or shared secret replaced by ``mask``."""
        spans = _get_non_secret_spans(
            self.findings.where(F.col("verdict").isin("live", "shared"))
        )

        def apply_mask(content: Column) -> Column:
            gaps = F.transform(
                "plans.gaps", lambda gap: F.substr(content, gap.start + 1, gap.size)
            )
            segments = F.array_append(gaps, F.substr(content, F.col("plans.tail") + 1))
            return F.array_join(segments.cast("array<string>"), mask)

        # Slice by byte offset, since character offsets require scanning from the start of the text.
        # Passing the bytes as a lambda argument encodes once per text instead of once per slice.
        text = F.col("docs.text")
        redacted_text = F.transform(F.array(F.encode(text, "UTF-8")), apply_mask)[0]
        new_text = F.when(F.isnull("plans.tail"), text).otherwise(redacted_text)
        join_cond = F.expr(
            "docs.doc_id <=> plans.doc_id AND xxhash64(docs.text) = plans.text_hash"
        )
        joined = self.docs.alias("docs").join(spans.alias("plans"), join_cond, "left")
        row = F.struct("docs.*").withField("text", new_text)
        return joined.select(row.alias("row")).select("row.*")


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName = "source",
    owner: ColumnOrName | None = None,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> SecretScan:
    """Detect credentials in ``(doc_id, text)`` and classify them by ownership.

    ``owner`` defaults to the part of ``repository`` before the first slash. A value is classified
    as an example if it meets both ``min_example_owners`` and ``min_example_repositories``.
    Each detector finds its leftmost non-overlapping matches, then drops those that fail its
    checks. An ``owned`` span is reported only if it is live or shared and no other span covers it.

    Null text is treated as empty. All unknown repositories count as one, as do all unknown owners,
    so missing provenance biases towards ``live``. Duplicate rows get identical findings and count
    once; a null or duplicate ``doc_id`` is scanned normally. Texts are never truncated, other
    columns are ignored, and empty input produces empty results.
    """
    repository = as_column(repository).cast("string")
    owner = F.substring_index(repository, "/", 1) if owner is None else as_column(owner)
    texts = docs.select(
        "doc_id", "text", repository.alias("repository"), owner.alias("owner")
    )
    matched = with_columns_evaluated_once(
        texts,
        **{
            d.kind: F.regexp_extract_all("text", F.lit(d.pattern), 0)
            for d in _DETECTORS
        },
    )
    matches = F.concat(*map(_describe_matches, _DETECTORS)).alias("matches")
    text_hash = F.xxhash64("text").alias("text_hash")
    scanned = stage(matched.select("doc_id", text_hash, "repository", "owner", matches))

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("is_placeholder"), "placeholder")
        .when(F.col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    is_confirmed = F.col("verdict").isin("live", "shared") & ~F.col("is_covered")
    findings = (
        _locate_candidates(scanned)
        .join(
            prepare_skewed_join(_count_repositories_and_owners(scanned)), "value_sha256"
        )
        .withColumn("verdict", verdict)
        .where((F.col("kind") != OPAQUE_DETECTOR.kind) | is_confirmed)
        .drop("is_placeholder", "is_covered")
    )
    return SecretScan(docs, scanned.select(*_ROW_KEY), findings)


def _describe_matches(detector: Detector) -> Column:
    """Build metadata for each match: its lengths, the preceding gap length and the value's hash."""

    def describe_match(match: Column, preceding_text: Column) -> Column:
        value = F.regexp_extract(match, detector.pattern, detector.group)
        n_runs = F.regexp_count(value, F.lit("[A-Z]+|[a-z]+|[0-9]+"))
        has_min_length = F.length(value) >= detector.min_length
        return record(
            kind=F.lit(detector.kind),
            gap=F.length(preceding_text),
            length=F.length(match),
            n_bytes=F.octet_length(preceding_text) + F.octet_length(match),
            value_length=F.length(value),
            value_sha256=F.sha2(value, 256),
            is_candidate=has_min_length
            & (n_runs >= detector.min_alternation * F.length(value)),
            is_placeholder=value.rlike(_PLACEHOLDER),
        )

    matches = F.col(detector.kind)
    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, describe_match)
    ).otherwise(F.array())


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Compute each candidate's offsets from the gap and match lengths."""
    deduped = (
        scanned.where(F.size("matches") > 0)
        .select(*_ROW_KEY, "matches")
        .dropDuplicates(_ROW_KEY)
    )
    matches = deduped.select(*_ROW_KEY, F.posexplode("matches")).select(
        *_ROW_KEY, "pos", "col.*"
    )
    # Both windows reuse one partitioning: a running sum per kind, then a running max across kinds.
    kind_window = Window.partitionBy(*_ROW_KEY, "kind").orderBy("pos")
    deltas = {"end": F.col("gap") + F.col("length"), "end_byte": F.col("n_bytes")}
    spans = (
        matches.withColumns(
            {name: F.sum(delta).over(kind_window) for name, delta in deltas.items()}
        )
        .where("is_candidate")
        .withColumn("start", F.col("end") - F.col("length"))
    )
    base_end = F.when(F.col("kind") != OPAQUE_DETECTOR.kind, F.col("end")).otherwise(0)
    max_base_end = F.max(base_end).over(Window.partitionBy(*_ROW_KEY).orderBy("start"))
    return spans.select(
        *_ROW_KEY,
        "kind",
        "start",
        (F.col("end") - F.col("value_length")).alias("value_start"),
        "end",
        "end_byte",
        "value_sha256",
        "is_placeholder",
        (max_base_end >= F.col("end")).alias("is_covered"),
    )


def _get_non_secret_spans(secrets: DataFrame) -> DataFrame:
    """Return, per text, the ``gaps`` before its secrets and the ``tail`` start offset, in bytes."""
    spans = secrets.withColumn("start_byte", F.expr("end_byte - (end - value_start)"))
    preceding = Window.partitionBy(*_ROW_KEY).orderBy("start_byte", "end_byte")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn(
        "covered", F.coalesce(F.max("end_byte").over(preceding), F.lit(0))
    )
    gap_size = F.col("start_byte") - F.col("covered")
    gap = F.when(gap_size >= 0, record(start="covered", size=gap_size))
    return spans.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end_byte").alias("tail")
    )


def _count_repositories_and_owners(scanned: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, with map-side aggregation at each step."""
    candidates = scanned.select("owner", "repository", F.inline("matches")).where(
        "is_candidate"
    )
    repositories = candidates.select("value_sha256", "owner", "repository").distinct()
    repository_counts = repositories.groupBy("value_sha256", "owner").count()
    return repository_counts.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
