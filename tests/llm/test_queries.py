import math
import zlib
from collections import Counter

import pytest

from starloom.llm import queries, statements
from tests.helpers import assert_same_rows, collect_dicts, run_sql
from tests.llm.corpus import read_sample_rows, words_of


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.minhash_dedup, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.warc_round_trip, statements.ARCHIVED_RECORDS_SQL),
        (queries.substring_dedup, statements.DEDUPLICATED_WORDS_SQL),
    ],
    ids=["near duplicates", "archive", "substrings"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        collect_dicts(query(spark, data_dir)), run_sql(sql, data_dir).to_pylist()
    )


def test_token_counts_and_base_scores_match_python_reference(spark, data_root):
    rows = read_sample_rows(data_root, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*words_of(row["text"], lower=True), None] for row in rows
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out[doc_id],
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
            ),
        }
        for doc_id, tokens in tokens_by_doc.items()
    ]
    actual_df = queries.lm_scores(spark, str(data_root / "sf0.001")).drop(
        "score", "perplexity"
    )
    assert_same_rows(collect_dicts(actual_df), expected)
