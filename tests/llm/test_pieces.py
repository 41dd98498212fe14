import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from starloom.llm.piece_model import PieceModel
from starloom.llm.pieces import PieceDecoder, PieceEncoder, PieceTokenizer
from starloom.llm.queries import sentencepiece_tokens
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows

# Protobuf fragments that each override one setting when appended to a serialized model.
_REMOVE_EXTRA_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"
_NO_DUMMY_PREFIX_SPEC = b"\x1a\x02\x18\x00"
_WORD_MODEL_SPEC = b"\x12\x02\x18\x03"


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _build_edge_case_texts(pieces) -> list[str]:
    rng = random.Random(1)
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    texts += [" " * n + "a" + " " * n + "b" + " " * n for n in range(40)]
    texts += [char * n for char in "-=.▁*e" for n in range(1, 40)]
    texts += ["".join(rng.choices(pieces, k=12)).replace("▁", " ") for _ in range(1500)]
    texts += ["".join(rng.choices("aeinrst  ", k=60)) for _ in range(500)]
    return texts + [
        "<s> </s> <unk> <0x41>",
        "if (x) {\r\n\treturn 1;\r\n}\r\n",
        "\U0010ffff\ufffd\x7f\x80",
    ]


def _build_small_unigram_model() -> bytes:
    """Build a serialized unigram model without byte fallback.

    Scores are multiples of 0.25, so their floating-point sums are exact.
    """
    rng = random.Random(2)
    pieces = {"".join(rng.choices("abc▁", k=rng.randrange(1, 6))) for _ in range(150)}
    entries = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("xy", -3, 1)]
    entries += [(piece, -rng.randrange(1, 40) / 4, 1) for piece in sorted(pieces)]
    fields = [
        bytes([10, len(piece.encode()), *piece.encode()])
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in entries
    ]
    return b"".join(bytes([10, len(field)]) + field for field in fields)


def _assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    model = PieceModel.parse(model_proto)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    ids = PieceEncoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert PieceDecoder(model).decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


@pytest.mark.parametrize(
    "setting", [b"", _REMOVE_EXTRA_WHITESPACE_SPEC, _NO_DUMMY_PREFIX_SPEC]
)
def test_bpe_ids_match_sentencepiece(content, setting):
    _assert_matches_sentencepiece(
        content + setting, _build_edge_case_texts(PieceModel.parse(content).pieces)
    )


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aabbcc  xyé", k=rng.randrange(50))) for _ in range(2000)
    ]
    _assert_matches_sentencepiece(_build_small_unigram_model(), texts)


def test_decoding_random_ids_matches_sentencepiece(content):
    rng = random.Random(4)
    id_sequences = [
        [rng.randrange(rng.choice([300, 32_000])) for _ in range(6)]
        for _ in range(2000)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=content).decode(
        id_sequences
    )
    assert (
        PieceDecoder(PieceModel.parse(content))
        .decode(pa.array(id_sequences))
        .to_pylist()
        == expected
    )


def test_rejects_unsupported_model_type(content):
    with pytest.raises(ValueError, match="not supported"):
        PieceModel.parse(content + _WORD_MODEL_SPEC)


def test_sample_tokenization_matches_sentencepiece_and_round_trips(
    spark, data_root, content
):
    reference = sentencepiece.SentencePieceProcessor(model_proto=content)
    token_ids_by_doc = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_sample_rows(data_root, "documents")
    }
    expected = sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in token_ids_by_doc.items()
    )
    assert (
        collect_sorted_tuples(sentencepiece_tokens(spark, str(data_root / "sf0.001")))
        == expected
    )


def test_encodes_and_decodes_edge_case_rows(spark):
    tokenizer = PieceTokenizer.load()
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "word " * 400_000), (3, "x")]
    )
    decoded_df = docs_df.select("doc_id", tokenizer.decode(tokenizer.encode()))
    assert collect_sorted_tuples(decoded_df) == collect_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    actual = collect_sorted_tuples(
        tokenizer.tokenize(documents(spark, [None, "", "▁"]))
    )
    assert actual == [(0, 0, None, True), (1, 0, [], True), (2, 1, [259], False)]
    invalid_ids_df = spark.createDataFrame(
        [([-1],), ([32_000],), ([None],)], "ids array<int>"
    )
    assert (
        collect_sorted_tuples(invalid_ids_df.select(tokenizer.decode("ids")))
        == [(" ⁇ ",)] * 3
    )
    assert tokenizer.tokenize(documents(spark, [])).collect() == []
