"""Principal component transformations: feature arrays and scatter plot data.

A *points* DataFrame has ``ngram`` and ``k``, which identify a component set, ``author``, and the
columns ``pc1``, ``pc2`` and so on, which are null beyond ``k``.
"""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.functions.numbers import is_finite

ORDER_NAMES = {1: "Unigram", 2: "Bigram", 3: "Trigram"}

# Coordinates of larger magnitude cannot be mapped to a usable grid cell.
_MAX_COORDINATE = 1e15


def component_columns(df: DataFrame) -> list[str]:
    """Return the column names ``pc1``, ``pc2``, ... in numeric order, matched ignoring case."""
    names_by_lowercase = {name.lower(): name for name in df.columns}
    return list(takewhile(bool, (names_by_lowercase.get(f"pc{i}") for i in count(1))))


def assemble_features(points: DataFrame, k: Column | int) -> DataFrame:
    """Pack the first ``k`` components into ``features``; null unless all exist and are finite."""
    columns = component_columns(points)
    values = F.when(F.lit(k).between(1, len(columns)), F.slice(F.array(*columns), 1, k))
    return points.withColumn("features", F.when(F.forall(values, is_finite), values))


def unpack_features(k: int, prefix: str = "pc") -> list[Column]:
    """Return the first ``k`` elements of ``features`` as columns numbered from 1."""
    return [F.col("features")[i].alias(f"{prefix}{i + 1}") for i in range(k)]


def filter_valid_points(points: DataFrame, ngram: int, k: int) -> DataFrame:
    """Return the points of one component set that have a complete, finite ``features`` array."""
    selected = points.filter((F.col("ngram") == ngram) & (F.col("k") == k))
    assembled = assemble_features(selected, k).drop(*component_columns(points))
    return assembled.filter(F.col("features").isNotNull())


def assign_author_range_panels(
    points: DataFrame, ranges: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    """Keep authors strictly inside one of ``ranges``, and add its 1-based index as ``panel``.

    ``None`` means unbounded. The filter uses plain comparisons, so it is pushed down to the scan.
    """
    author = F.col("author")
    in_any_range, panels = F.lit(False), []
    for panel, (low, high) in enumerate(ranges, start=1):
        above_low = author.isNotNull() if low is None else author > low
        below_high = author.isNotNull() if high is None else author < high
        in_any_range |= above_low & below_high
        panels.append(F.when(above_low & below_high, panel))
    return points.filter(in_any_range).withColumn("panel", F.coalesce(*panels))


def assign_ngram_panels(points: DataFrame) -> DataFrame:
    """Keep unigram, bigram and trigram points, and add the order's name as ``panel``."""
    panels = [F.when(F.col("ngram") == n, name) for n, name in ORDER_NAMES.items()]
    return points.filter(F.col("ngram").isin(*ORDER_NAMES)).withColumn(
        "panel", F.coalesce(*panels)
    )


def grid_density(points: DataFrame, cells_per_unit: int = 4) -> DataFrame:
    """Count points per n-gram order, author and grid cell, to plot a corpus of any size."""
    x, y = F.col("pc1"), F.col("pc2")
    valid_points = points.filter(
        F.col("author").isNotNull()
        & x.between(-_MAX_COORDINATE, _MAX_COORDINATE)
        & y.between(-_MAX_COORDINATE, _MAX_COORDINATE)
    )
    return valid_points.groupBy(
        "ngram",
        "author",
        F.floor(x * cells_per_unit).alias("cell_x"),
        F.floor(y * cells_per_unit).alias("cell_y"),
    ).agg(F.count("*").alias("n_points"))


def explode_components(df: DataFrame, values: Column, *keep_cols: str) -> DataFrame:
    """Explode the array ``values`` into rows of ``component`` (1-based) and ``value``."""
    exploded = df.select(*keep_cols, F.posexplode(values).alias("component", "value"))
    return exploded.withColumn("component", F.col("component") + 1)


def compute_centroids(points: DataFrame) -> DataFrame:
    """Return the mean and population stddev of the finite values per author and component."""
    group_cols = ("ngram", "k", "author")
    labelled = points.filter(F.col("author").isNotNull())
    values = explode_components(
        labelled, F.array(*component_columns(points)), *group_cols
    )
    return (
        values.filter((F.col("component") <= F.col("k")) & is_finite(F.col("value")))
        .groupBy(*group_cols, "component")
        .agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std_dev"),
        )
    )
