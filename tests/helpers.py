"""Python and NumPy reference implementations of the Spark logic, and assertion helpers."""

import csv
import re
import tracemalloc
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quillprint.sources.literal import literal_table
from quillprint.sources.tables import SCHEMAS


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two tables have the same rows in any order, within floating-point tolerance."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{x + 1.2345e-9:.6f}" if isinstance(x, float) else repr(x) for x in row
        ]

    def approx_if_float(x: object) -> object:
        return (
            pytest.approx(x, rel=1e-9, abs=1e-12, nan_ok=True)
            if isinstance(x, float)
            else x
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"{actual_row} is not {expected_row}"


def read_stored_rows(folder: str | Path, name: str | None = None) -> list[dict]:
    return pq.read_table(
        Path(folder, f"{name}.parquet") if name else folder
    ).to_pylist()


def reference_tokens(text: str | None, stop_words: Iterable[str] = ()) -> list[str]:
    tokens = [] if text is None else re.split("[ \t-\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return [token for token in tokens if token not in stop_words]


def reference_ngrams(tokens: list[str], n: int) -> list[str]:
    return [" ".join(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def ngram_counts(data_dir: str, n: int) -> dict[int, Counter]:
    """Count the n-grams of each stored passage."""
    stop_words = {row["word"] for row in read_stored_rows(data_dir, "stop_words")}
    return {
        row["passage_id"]: Counter(
            reference_ngrams(reference_tokens(row["text"], stop_words), n)
        )
        for row in read_stored_rows(data_dir, "passages")
    }


def dense_counts(counts: Iterable[Counter]) -> np.ndarray:
    counts = list(counts)
    term_indices = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    matrix = np.zeros((len(counts), len(term_indices)))
    for row, term_counts in zip(matrix, counts):
        row[[term_indices[term] for term in term_counts]] = list(term_counts.values())
    return matrix


def majority_class_share(authors: Iterable) -> float:
    class_counts = Counter(authors)
    return max(class_counts.values()) / class_counts.total()


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[str | None, int | None]]
) -> DataFrame:
    return literal_table(
        spark, [(i, *row) for i, row in enumerate(rows)], SCHEMAS["passages"]
    )


def make_vectors(
    spark: SparkSession, matrix: np.ndarray, authors: Iterable
) -> DataFrame:
    """Convert a dense matrix to a DataFrame of sparse vectors."""
    value_type = "int" if matrix.dtype.kind == "i" else "double"
    rows = [
        (
            i,
            author,
            {"indices": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()},
        )
        for i, (row, author) in enumerate(
            zip(matrix, np.asarray(list(authors)).tolist())
        )
    ]
    vector_field = f"vector struct<indices: array<int>, values: array<{value_type}>>"
    return literal_table(spark, rows, f"passage_id long, author int, {vector_field}")


def make_noisy_counts(
    n_rows: int, n_terms: int, authors: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Sample Poisson counts with per-author rates too similar to fully separate the authors."""
    rng = np.random.default_rng(7)
    rates = rng.gamma(2.0, 0.4, (len(authors), n_terms))
    classes = rng.integers(len(authors), size=n_rows)
    counts = rng.poisson(rates[classes])
    counts[0] = 0
    return counts, np.array(authors)[classes]


def make_synthetic_passages(n_rows: int) -> list[tuple[str, int]]:
    """Generate passages for three authors, each with two distinctive words."""
    rng = np.random.default_rng(3)
    author_words = {1: ["moor", "heath"], 2: ["fog", "café"], 40: ["ship,", '"storm']}
    common_words = ["the", "and", "wind", "river", "night", "road", "house"]
    authors = rng.choice(list(author_words), n_rows).tolist()
    return [
        (" ".join(rng.choice(common_words + 2 * author_words[a], 12)), a)
        for a in authors
    ]


def write_csv(path: Path, rows: Iterable[tuple], encoding: str = "latin1") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows([("text", "author"), *rows])


def list_data_files(folder: Path) -> list[Path]:
    return sorted(path for path in folder.iterdir() if path.name[0] not in "._")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func) -> int:
    """Return the peak bytes allocated by Python and NumPy in this process while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
