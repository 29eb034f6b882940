"""Working through a text column inside tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillprint.llm.support.arrays import runs

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


class TokenizedTexts(NamedTuple):
    """The words of some texts in reading order: whose each is, and its place in ``distinct``."""

    owners: np.ndarray
    ids: np.ndarray
    distinct: pa.StringArray
    n_texts: int


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Find the matches of ``WORD_PATTERN``."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(is_word).dictionary_encode()
    owners = pieces.value_parent_indices().filter(is_word).to_numpy()
    return TokenizedTexts(
        owners, encoded.indices.to_numpy(), encoded.dictionary, len(texts)
    )


def as_bytes(texts: pa.StringArray) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.StringArray) -> list[str]:
    """Return Python strings, with U+FFFD for any bytes that are not UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def flatten_bytes(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all bytes end to end, and the length of each piece."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return np.frombuffer(b"".join(pieces), np.uint8), lengths


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into about ``size`` of ``column``: bytes, list items or a sum."""
    for batch in batches:
        sizes = batch[column]
        if pa.types.is_list(sizes.type):
            sizes = sizes.value_lengths()
        elif not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        ends = np.cumsum(sizes.fill_null(0).to_numpy())
        for start, length in zip(*runs(ends // size), strict=True):
            yield batch.slice(start, length)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    added: str,
    sized_by: str,
) -> DataFrame:
    """Add the columns that ``added`` declares, computed from slices of the rows. No shuffle."""
    fields = StructType.fromDDL(added)
    kinds = to_arrow_schema(fields)
    rows = rows.drop(*fields.names)
    names = rows.columns

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(
            (batch.rename_columns(names) for batch in batches), sized_by
        ):
            new = pa.record_batch(list(compute(part)), schema=kinds)
            yield pa.record_batch(part.columns + new.columns, plain_names + kinds.names)

    # ``mapInArrow`` trips over names with dots, so it is shown plain ones.
    plain_names = [f"column_{i}" for i in range(len(names))]
    plain = rows.toDF(*plain_names)
    computed = plain.mapInArrow(task, StructType(plain.schema.fields + fields.fields))
    return computed.toDF(*names, *fields.names)


def map_texts(
    docs: DataFrame, compute: Callable[[pa.StringArray], Columns], added: str
) -> DataFrame:
    """Add columns that depend on ``text`` alone, in which null counts as empty."""
    return with_computed_columns(
        docs, lambda part: compute(part["text"].fill_null("")), added, "text"
    )
