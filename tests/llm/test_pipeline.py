import random
from pathlib import Path

import pytest

import corpus_pipeline
from starloom.llm.pieces import PieceTokenizer
from starloom.storage import stage
from starloom.storage.scratch import get_checkpoint_dir
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, generate_words

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, data_dir, texts: dict, items: list[str]):
    rows = [
        (doc_id, text, "en", "src", text and len(text))
        for doc_id, text in texts.items()
    ]
    documents(spark, rows + rows[:1], _SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_words = generate_words(rng, 300)
    benchmark_item = generate_words(rng, 30)
    texts = {
        0: " ".join(clean_words),
        1: "12 34",
        2: None,
        3: " ".join(replace_random_words(rng, clean_words, 3)),
        4: " ".join(
            generate_words(rng, 50) + replace_random_words(rng, benchmark_item, 3)
        ),
        # Fake credential for testing.
        5: "we set password = 'hunter2hunter' there",
        6: " ".join(generate_words(rng, 50_000)),
        None: "a text without an id",
    }
    docs_df = input_df = _write(spark, tmp_path, texts, [" ".join(benchmark_item)])
    expected_ids_by_stage = [
        {0, 3, 4, 5, 6, None},
        {0, 4, 5, 6, None},
        {0, 5, 6, None},
        {0, 5, 6, None},
    ]
    for (_, transform), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        } == expected_ids
    assert docs_df.where("n_chars != length(text)").isEmpty()

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded = collect_sorted_tuples(
        tokens_df.select("doc_id", PieceTokenizer.load().decode("token_ids"))
    )
    texts[5] = "we set password = '[REDACTED]' there"
    assert decoded == [(doc_id, texts[doc_id]) for doc_id in (None, 0, 5, 6)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    _write(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_resumes_failed_run_and_cleans_up_staging_data(
    spark, tmp_path, root, monkeypatch
):
    calls = []

    def run_first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        return stage(docs_df.where("doc_id > 1"))

    def run_second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        return stage(docs_df).where(
            f"assert_true({len(calls)} > doc_id, 'stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    _write(spark, tmp_path, {1: "one", 2: "two"}, [])
    staged_before = set(Path(get_checkpoint_dir(spark)).glob("stage-*"))
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), root)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path), root), "doc_id"
    ) == [(2,)]
    assert calls == ["first", "second", "second"]
    assert set(Path(get_checkpoint_dir(spark)).glob("stage-*")) == staged_before
