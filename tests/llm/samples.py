"""Synthetic documents for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.sources.literal import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  they'll   'S don't\n\n\nend  ",
    "no break em\x1cfile\x85next\x00nul",
    "Ünïcödé İstanbul ΣΑΣ 日本語のテキスト 🙂🙂🙂 é ٣٤٥ ½",
    "a<|endoftext|> b <|endoftext|><|endoftext|><|endof",
    "a" * 1001 + " " * 700 + "=" * 300,
    "la la la la\nla la la la\n\n \n#1 <b> & $2 | 3% *\n \n",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "text_id",
    "count",
    "row",
    "key",
    "spans",
    "weight",
    "label",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, n_syllables: int = 3) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "tu",
        "ser",
        "van",
        "do",
        "ri",
        "pe",
        "sha",
        "gu",
    ]
    lengths = (rng.randint(1, n_syllables) for _ in range(n_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.randrange(50)}"][
            : rng.randint(0, 2)
        ]
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id, text``, plus conflicting columns."""
    df = literal_table(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df.repartition(3, "doc_id"), *extra_columns)


def collect_and_check_passthrough(result: DataFrame) -> list:
    """Collect a result, and assert that the caller's columns passed through unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows
