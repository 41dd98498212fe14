"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from starloom.llm.credentials import scan_secrets
from starloom.llm.queries import secret_scan
from tests.helpers import assert_same_rows, physical_plan, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows

_SCHEMA = "doc_id long, text string, source string"
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": (_ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
_HIGH_ENTROPY_TOKEN = "zQ8mK2xP9wL4vN7rT1yB5"


def _compute_expected_row(doc_id, text) -> list:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in _PATTERNS]
    return [
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    ]


def test_base_spans_match_regex_reference(spark, data_root, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " = ",
        ":",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += ["ABCD1234", "0123456789ab", "abcde", _HIGH_ENTROPY_TOKEN]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token=token = abcdefg", "é secret:abcdef " * 5000]
    texts += [row["text"] for row in read_sample_rows(data_root, "documents")]
    rows = [(n, text, rng.choice(["a/x", "b/y", None])) for n, text in enumerate(texts)]
    rows += [(None, "token=abcdef", None)] * 2 + [(0, "x token=abcdef", "c")] * 2
    documents(spark, rows, _SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = secret_scan(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(result_df))
    base_span_rows = [
        [
            *row[:5],
            ",".join(
                span for span in row[5].split(",") if not span.startswith("owned")
            ),
        ]
        for row in collect_sorted_tuples(result_df)
    ]
    assert_same_rows(
        base_span_rows,
        [_compute_expected_row(doc_id, text) for doc_id, text, _ in rows],
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    sources_by_text = {
        "token=copied1": [f"owner{n}/repo" for n in range(5)] * 100,
        "token=private1": [f"solo/repo{n}" for n in range(20)],
        "token=forked1": ["a/repo", "b/repo"],
        "token=orphan1": [None, None],
        "token=CHANGE_ME": ["a/repo"],
    }
    rows = [
        (n, text, source)
        for n, (text, sources) in enumerate(sources_by_text.items())
        for source in sources
    ]
    findings_df = scan_secrets(documents(spark, rows, _SCHEMA)).findings
    assert collect_sorted_tuples(
        findings_df, "doc_id", "verdict", "n_repositories", "n_owners"
    ) == [
        (0, "example", 5, 5),
        (1, "live", 20, 1),
        (2, "shared", 2, 2),
        (3, "live", 1, 1),
        (4, "placeholder", 1, 1),
    ]


def test_flags_high_entropy_tokens_only_with_few_owners(spark):
    rows = [
        (0, f"use {_HIGH_ENTROPY_TOKEN}.", "a/x"),
        (1, f"token={_HIGH_ENTROPY_TOKEN}", "a/x"),
        (2, "AbstractSingletonFactory2", "a/x"),
    ]
    rows += [(3, _HIGH_ENTROPY_TOKEN[::-1], f"owner{n}") for n in range(5)]
    findings_df = scan_secrets(documents(spark, rows, _SCHEMA)).findings
    assert collect_sorted_tuples(findings_df, "doc_id", "kind", "start", "end") == [
        (0, "owned", 4, 25),
        (1, "assign", 0, 27),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f'😀 token = "x{"0f" * 12}y" and {"1e" * 12}': '😀 token = "#" and #',
        f"AKIA{'Z1' * 8} é": "# é",
        "password: changeme": "password: changeme",
        "": "",
        None: None,
    }
    ids = [0, 0, None, 1, 2]
    docs_df = documents(
        spark, [(n, text, None) for n, text in zip(ids, expected_by_text)] * 2, _SCHEMA
    )
    expected_df = documents(
        spark,
        [(n, text, None) for n, text in zip(ids, expected_by_text.values())] * 2,
        _SCHEMA,
    )
    redacted_df = scan_secrets(docs_df).redacted("#")
    assert redacted_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
        redacted_df
    ) == collect_sorted_tuples(expected_df)


def test_redacts_every_secret_in_long_text(spark):
    lines = [f"{'é 😀 some words ' * 4} password=k{n:07}q" for n in range(40_000)]
    docs_df = documents(spark, [(1, "\n".join(lines), "a/x")], _SCHEMA)
    ((text,),) = collect_sorted_tuples(scan_secrets(docs_df).redacted("#"), "text")
    assert text.split("\n") == [line.partition("=")[0] + "=#" for line in lines]


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    # The input is deliberately invalid UTF-8.
    raw_df = documents(
        spark, [b"\xff\xfe token=k3yk3yk3y \xc3\xa9"], "doc_id long, raw binary"
    )
    docs_df = raw_df.selectExpr("doc_id", "string(raw) AS text", "'a/x' AS source")
    assert collect_sorted_tuples(scan_secrets(docs_df).redacted("#"), "text") == [
        ("\ufffd\ufffd token=# é",)
    ]


def test_empty_input_returns_no_findings(spark):
    scan = scan_secrets(documents(spark, [], _SCHEMA))
    assert (
        scan.findings.count()
        == scan.per_document().count()
        == scan.redacted().count()
        == 0
    )
