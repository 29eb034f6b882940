"""Array and vector expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark would otherwise re-evaluate the expression at each reference. If the result feeds a Python
    UDF, ``body`` must not reference ``value`` inside a nested lambda, as Spark cannot plan that.
    """
    return F.transform(F.array(value), body)[0]


def l2_norm(values: Column) -> Column:
    """Return the L2 (Euclidean) norm of an array."""
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def unit_length(vector: Column) -> Column:
    """L2-normalize a sparse ``struct<indices, values>``. Empty vectors stay empty."""

    def normalize(sparse: Column) -> Column:
        values = sparse["values"]
        norms = F.array_repeat(l2_norm(values), F.size(values))
        normalized = F.zip_with(values, norms, lambda x, norm: x / norm)
        return F.struct(sparse["indices"].alias("indices"), normalized.alias("values"))

    return let(vector, normalize)


def truncate_sparse_vector(vector: Column, n: int) -> Column:
    """Keep the entries of a sparse vector whose index is below ``n``."""
    n_entries = F.size(F.filter(vector["indices"], lambda index: index < n))
    return F.struct(
        *(
            F.slice(vector[field], 1, n_entries).alias(field)
            for field in ("indices", "values")
        )
    )
