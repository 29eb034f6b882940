"""Label encoding between authors and class indices."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from quillprint.operators.corpus import class_sizes
from quillprint.runtime.sizing import collect_bounded

MAX_CLASSES = 10_000


@dataclass(frozen=True)
class ClassIndex:
    """The observed authors in ascending order; an author's position is its class index.

    Raw author ids are not used as indices because every gap would create an empty class.
    """

    authors: tuple
    author_type: DataType

    def __len__(self) -> int:
        return len(self.authors)

    def index_of(self, author: Column) -> Column:
        return (F.array_position(self._literal(), author) - 1).cast("int")

    def author_at(self, index: Column) -> Column:
        return F.get(self._literal(), index.cast("int"))

    def _literal(self) -> Column:
        return F.lit(list(self.authors)).cast(ArrayType(self.author_type))


def fit_class_index(df: DataFrame) -> tuple[ClassIndex, np.ndarray]:
    """Return the class index of the authors in ``df`` and the row count for each class."""
    sizes = sorted(collect_bounded(class_sizes(df), MAX_CLASSES, "authors"))
    classes = ClassIndex(
        tuple(row.author for row in sizes), df.schema["author"].dataType
    )
    return classes, np.array([row.n_rows for row in sizes], np.int64)
