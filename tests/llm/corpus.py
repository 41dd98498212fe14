"""Small synthetic corpora and the edge cases that every operator must handle."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "Ärger É 😀 漢字",
    "12 34 !",
    "a" * 20_000,
]
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score hash count kept component root block place row words item found kind start end "
    "repository owner gaps tail text_hash statistics target shard payload variant position rank"
).split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return words


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame from tuples or plain texts and add the conflicting columns.

    Plain texts are assigned their index as an ID.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def read_sample_rows(data_root, table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(data_root / scale / f"{table_name}.parquet").to_pylist()
