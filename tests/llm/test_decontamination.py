import random

import pyarrow as pa
import pytest

from starloom.llm.alignment import GAP, MATCH, MISMATCH, align
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.queries import decontamination
from starloom.storage import stage
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    read_sample_rows,
    words_of,
)

_ITEM_SCHEMA = "item_id long, text string"


def compute_best_alignment_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[column + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_batched_alignment_matches_smith_waterman_reference():
    rng = random.Random(1)
    items, passages = (
        [
            [rng.randrange(4) for _ in range(rng.randrange(length_limit))]
            for _ in range(300)
        ]
        for length_limit in (15, 40)
    )
    for item, passage, alignment in zip(
        items, passages, align(pa.array(items), pa.array(passages)).to_pylist()
    ):
        aligned_span = passage[alignment["start"] : alignment["end"]]
        assert (
            alignment["points"]
            == compute_best_alignment_score(item, passage)
            == compute_best_alignment_score(item, aligned_span)
        )


def test_edited_copy_scores_match_all_pairs_alignment(spark):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randrange(20, 50)) for _ in range(6)]
    texts = []
    for item in items:
        copies = [
            item,
            item[: len(item) * 2 // 3],
            item[:6],
            item[3:16],
            item[:9] + generate_words(rng, 5) + item[11:],
        ]
        copies += [
            replace_random_words(rng, item, len(item) * tenths // 10)
            for tenths in (1, 2, 3, 6)
        ]
        texts += [
            generate_words(rng, rng.randrange(150))
            + copy
            + generate_words(rng, rng.randrange(150))
            for copy in copies
        ]
    texts.append(items[0] + items[1] + generate_words(rng, 400) + items[0][:15])
    scores = [
        (
            doc_id,
            item_id,
            compute_best_alignment_score(item, text) / (MATCH * len(item)),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)),
        documents(spark, map(" ".join, items), _ITEM_SCHEMA),
    )
    expected = [row for row in scores if row[2] >= min(0.5, 13 / len(items[row[1]]))]
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "score") == expected
    assert min(score for _, _, score in expected) < 0.4


def test_detects_frequently_leaked_item_without_flagging_boilerplate(spark):
    rng = random.Random(3)
    boilerplate = "which of the following is true".split()
    item = boilerplate + generate_words(rng, 20)
    texts = [
        " ".join(generate_words(rng, 9) + (item if n % 3 == 0 else boilerplate))
        for n in range(300)
    ]
    matches_df = find_contamination(
        documents(spark, texts), documents(spark, [" ".join(item)], _ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(matches_df) == [
        (n, 0, 1.0, 9, 35) for n in range(0, 300, 3)
    ]


@pytest.mark.parametrize("holders", [range(0, 200, 3), [7]], ids=["a third", "one row"])
def test_detects_partial_copies_regardless_of_document_frequency(spark, holders):
    rng = random.Random(7)
    quoted_item = generate_words(rng, 59)
    reworded_item = generate_words(rng, 40)
    # Replace 11 of the 40 words, leaving 5 of the item's trigrams intact.
    edited_copy = [
        "other" if n % 3 == 2 and n < 33 else word
        for n, word in enumerate(reworded_item)
    ]
    texts = [
        generate_words(rng, 9)
        + (quoted_item[20:33] + edited_copy if n in holders else [])
        + generate_words(rng, 9)
        for n in range(200)
    ]
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = documents(
        spark, map(" ".join, [quoted_item, reworded_item]), _ITEM_SCHEMA
    )
    matches_per_doc = [
        (0, 13 / 59, 9, 22),
        (
            1,
            compute_best_alignment_score(reworded_item, edited_copy) / (MATCH * 40),
            22,
            62,
        ),
    ]
    expected = [(n, *match) for n in holders for match in matches_per_doc]
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark_df)) == expected
    clean_ids = [(n,) for n in range(200) if n not in holders]
    assert (
        collect_sorted_tuples(drop_contaminated(docs_df, benchmark_df), "doc_id")
        == clean_ids
    )


def test_long_item_does_not_widen_candidate_passages_for_short_item(spark, monkeypatch):
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr("starloom.llm.decontamination.stage", stage_spy)
    rng = random.Random(5)
    short_item = generate_words(rng, 20)
    long_item = generate_words(rng, 1000)
    texts = [
        generate_words(rng, 5000) + short_item + generate_words(rng, 5000),
        short_item
        + generate_words(rng, 500)
        + short_item
        + generate_words(rng, 500)
        + long_item,
    ]
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)),
        documents(spark, map(" ".join, [short_item, long_item]), _ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(matches_df) == [
        (0, 0, 1.0, 5000, 5020),
        (1, 0, 1.0, 0, 20),
        (1, 1, 1.0, 1040, 2040),
    ]
    (passages_df,) = (df for df in staged_dfs if "hits" in df.columns)
    ((n_words,),) = collect_sorted_tuples(
        passages_df.where("doc_id = 0").selectExpr("size(words)")
    )
    assert n_words <= 7 * len(short_item)


def test_aligns_full_benchmark_dump_in_bounded_passages(spark, monkeypatch):
    def align_with_length_check(items: pa.Array, passages: pa.Array) -> pa.Array:
        if passages.value_lengths().to_numpy().max() > 20 * 20:
            raise ValueError("a stretch is over twenty times as long as its item")
        return align(items, passages)

    monkeypatch.setattr("starloom.llm.decontamination.align", align_with_length_check)
    rng = random.Random(6)
    items = [generate_words(rng, 20) for _ in range(400)]
    for index, item in enumerate(items):
        item[:3] = items[index - 200][10:13]
    matches_df = find_contamination(
        documents(spark, [" ".join(map(" ".join, items))]),
        documents(spark, map(" ".join, items), _ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(matches_df) == [
        (0, n, 1.0, 20 * n, 20 * n + 20) for n in range(400)
    ]


def test_short_items_require_full_exact_match(spark):
    # The questions and documents are synthetic test data.
    items = [
        "Who painted the blue barn?",
        "the end",
        "谁把那座旧谷仓漆成了蓝色",
        "ใครทาสียุ้งฉาง",
        "?",
    ]
    texts = [
        "who painted the blue barn",
        "Quiz: WHO painted the blue barn? Again, who painted the blue barn?",
        "who painted the blue barnacle",
        "who painted the",
        "blue barn",
        "The End.",
        "the end of the road",
        "问题 2：请问谁把那座旧谷仓漆成了蓝色𠮷呢",
        "谁把那座旧谷仓漆成了红色",
        "ถามว่าใครทาสียุ้งฉางหลังนั้น",
        "?",
    ]
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = documents(spark, items, _ITEM_SCHEMA)
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark_df)) == [
        (0, 0, 1.0, 0, 5),
        (1, 0, 1.0, 1, 6),
        (5, 1, 1.0, 0, 2),
        (7, 2, 1.0, 2, 3),
        (9, 3, 1.0, 0, 1),
    ]


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    item = "où est la plume de ma chère tante Léa"
    long_text = (
        " ".join(generate_words(random.Random(4), 80_000))
        + " «OÙ est la plume, de ma CHÈRE tante Léa?»"
    )
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, long_text),
            (21, item),
            (21, item),
            (None, item),
        ],
    )
    benchmark_df = documents(
        spark,
        [(1, item), (1, item), (2, item), (3, None), (4, "x"), (None, item)],
        _ITEM_SCHEMA,
    )
    spans = {20: (80_000, 80_009), 21: (0, 9)}
    expected = [
        (doc_id, item_id, 1.0, *span)
        for doc_id, span in spans.items()
        for item_id in (1, 2)
    ]
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark_df)) == expected
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(docs_df.where("doc_id IS NULL OR doc_id < 20"))


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b c d e f g h"]), (["a b c d e f g h"], [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, texts, items):
    assert (
        find_contamination(
            documents(spark, texts), documents(spark, items, _ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    def normalize_text(text):
        return " ".join(
            filter(
                None, ("".join(filter(str.isalnum, w)) for w in words_of(text.lower()))
            )
        )

    items = [
        normalize_text(row["text"]) for row in read_sample_rows(data_root, "benchmark")
    ]
    texts = [
        (row["doc_id"], normalize_text(row["text"]))
        for row in read_sample_rows(data_root, "documents")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = decontamination(spark, str(data_root / "sf0.001"))
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == sorted(
        expected
    )
