"""Small data directories of edge-case rows. All text, including malformed text, is synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillprint.sources.tables import SCHEMAS


def march_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 3, day, hour)


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


MODEL_TABLES = {
    "stop_words": [("the",), ("and",), ("on",), ("don't",), ("â",)],
    "linear_terms": [("the", 2), ("moor", 0), ("fog", 1), ("élan", 3), ("unused", 4)],
    "linear_classes": [
        (0, 5, 0.25, [-1.0, -1.5, 0.0, 0.5, 1.0]),
        (1, 1, 0.25, [2.0, -1.5, 0.25, 0.5, 1.0]),
        (2, 2, -0.5, [-1.0, 3.0, 0.0, 0.5, 1.0]),
        (3, 77, -9.0, [0.0, 0.0, 0.0, 0.0, 1.0]),
    ],
    "tree_terms": [
        ("moor", 7),
        ("", 0),
        ('"fog,', 5_000_000_000),
        ("the", 3),
        ("unused", 1),
    ],
    "tree_nodes": [
        (10, 30, 11, 7, 1.0, 1),
        (30, 12, 13, 0, 0.0, 2),
        (12, 16, 17, 5_000_000_000, 0.0001, 2),
        (16, 18, 19, 7, 0.5, 2),
        # A node with an incomplete split is treated as a leaf, so its children are unreachable.
        (11, 14, 15, 3, None, 1),
        (14, 20, 21, 3, 0.5, 5),
        *(
            (leaf, None, None, None, None, leaf % 3)
            for leaf in (13, 15, 17, 18, 19, 20, 21)
        ),
    ],
}

EMPTY_TABLES = {**{name: [] for name in SCHEMAS}, **MODEL_TABLES}

_BAD_RECORDS = b"text,author\nalone\na,1,c\nb,2,\nc,7.0\nd,\n,5\ne,99999999999\n"

EDGE_CASE_TABLES = {
    **MODEL_TABLES,
    "passages": [
        (9, "The moor wind and the moor", 1),
        (2, "Wind over moor â", 1),
        (3, 'Fog on the river "fog,', 2),
        (4, "River fog", 2),
        (5, "River fog", 5),
        (-6, "A ship, a storm", 5),
        (7, None, 0),
        (8, "", -1),
        (10, " \t\n", 99),
        (11, " Leading  and\u00a0trailing \r\n", 1),
        (12, "The AND don't Â", 2),
        (13, "ÉLAN x_y 42 e\u0301clair 𝔞𝔯 ｖｅｌ 𝔞 ½½ p\\q", None),
        (2**40, "moor " * 3000 + "fog", 1),
    ],
    "corpus_files": [
        (
            1,
            "a b.csv",
            march_datetime(2),
            b'text,author\ncaf\xe9 \xe2,1\n"a, ""b""",2\n"x\n\ny",3\n',
        ),
        (
            2,
            "crlf.csv",
            march_datetime(1),
            b'text,author\r\n moor , 7\r\n\r\n"fog\nbank","+2"\r\n"",007',
        ),
        (
            3,
            "bom.csv",
            march_datetime(3),
            "\ufefftext,author\n“moor” 🖋,1\nback\\,2\n".encode(),
        ),
        (4, "bad.csv", march_datetime(4), _BAD_RECORDS),
        (5, "bad.csv", march_datetime(5), _BAD_RECORDS),
        (6, "header.csv", march_datetime(6), b"text,author"),
        (7, "empty.csv", march_datetime(7), b""),
        (8, "null.csv", march_datetime(8), None),
    ],
    "passage_feed": [
        (1, 2, "fog fog", " 2", march_datetime(1, 23), march_datetime(2)),
        (2, 2, "moor", "1", march_datetime(1, 23), march_datetime(3)),
        (3, 2, "lost", "5", None, march_datetime(4)),
        (4, 3, None, "unknown", march_datetime(5, 0), march_datetime(5)),
        (1, 2, "fog fog", " 2", march_datetime(1, 23), march_datetime(2)),
        (5, 100, "New moor", "+1", None, march_datetime(6)),
        (6, 101, None, "001", march_datetime(1, 0), march_datetime(30)),
        (7, 4, "River fog", "2", march_datetime(7), march_datetime(7)),
        (8, 102, "", None, march_datetime(7), march_datetime(8)),
        (9, 103, "élan", "-2147483649", march_datetime(7), march_datetime(8)),
    ],
    "documents": [
        (1, "the moor", "en", "a", 8),
        (2, "der Nebel", "de", "a", 9),
        (3, None, "EN", None, None),
        (4, "la lande", None, "b", 8),
    ],
    "component_lines": [
        (i, 1, 2, line)
        for i, line in enumerate(
            [
                *(
                    "PC1,PC2,author",
                    None,
                    "",
                    " ",
                    "1,2",
                    "1,2,3,4",
                    "1.5, -2e-1 ,7",
                    ".5,1.,+07 ",
                ),
                *(
                    "NaN,1,2",
                    "1,inf,2",
                    "1e999,1,2",
                    "1d,2,3",
                    ",1,2",
                    "1,2,7.0",
                    "1,2,",
                    "3,4,5",
                ),
            ]
        )
    ],
    "component_rows": [
        (1, 1, 2, 0, -0.1, 0.25, 9.0),
        (2, 1, 2, 4, 1.0, 1.0),
        (3, 1, 2, 11, math.nan, 1.0),
        (4, 1, 2, 23, None, 1e16),
        (5, 2, 2, 11, 0.0, -math.inf),
        (6, 3, 2, None, 1.0, 2.0),
        (7, 4, 2, 1, 1.0, 2.0),
        (8, 1, 0, 1, 1.0),
        (9, 1, 21, 1, *map(float, range(20))),
        *((10 + i, 1, 20, i % 2, *(float(i * j) for j in range(20))) for i in range(6)),
    ],
}
