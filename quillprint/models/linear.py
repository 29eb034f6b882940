"""Score passages with a linear model.

Models are stored as a *class table*, ``class_index, author, intercept, weights``, with one weight
per term index. A model small enough to broadcast scores without a shuffle. A larger one is either
partitioned into blocks that send each task the weights it needs, or joined to the passages on the
term index.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.functions.arrays import let
from quillprint.functions.sparse import SparseRows, dense_to_arrow
from quillprint.models.block_products import with_product
from quillprint.models.classes import MAX_CLASSES, ClassIndex
from quillprint.models.term_blocks import (
    BlockLayout,
    TermBlocks,
    interleave_blocks,
    can_broadcast,
)
from quillprint.operators.lookup import join_lookup
from quillprint.operators.ranking import top_k_per_group
from quillprint.operators.vocabulary import explode_vectors
from quillprint.runtime.parallel import Batches
from quillprint.runtime.sizing import (
    get_broadcast_threshold,
    collect_bounded,
    measure_table_size,
    broadcast_parameters,
)
from quillprint.runtime.workspace import materialize

_CONTRIBUTION_SCHEMA = (
    "prediction long, term_index long, value double, contribution double"
)
_WEIGHT_BLOCK_COLUMNS = ["block", "class_index", "weights"]
_WEIGHT_BLOCK_SCHEMA = "block long, class_index long, weights binary"


class LinearModel(ABC):
    """Scores each author as its intercept plus the dot product of its weights and the vector."""

    classes: ClassIndex

    @staticmethod
    def from_table(table: DataFrame) -> LinearModel:
        """Load a class table, choosing the implementation based on its size."""
        size_bytes = measure_table_size(table).bytes
        if size_bytes > get_broadcast_threshold(table.sparkSession):
            return JoinedLinearModel(table)
        if not can_broadcast(size_bytes):
            return BlockedLinearModel.load(table)
        rows = table.toArrow()
        order = pc.sort_indices(rows["author"]).to_numpy()
        # These are views of the collected rows, so the weights are copied only once.
        columns = [
            rows["weights"][int(i)].values.to_numpy(zero_copy_only=False) for i in order
        ]
        return BroadcastLinearModel(
            table.sparkSession,
            ClassIndex(
                tuple(rows["author"].take(order).to_pylist()),
                table.schema["author"].dataType,
            ),
            np.column_stack(columns) if columns else np.empty((0, 0)),
            rows["intercept"].to_numpy()[order],
        )

    @property
    @abstractmethod
    def table(self) -> DataFrame:
        """The model as a class table."""

    @abstractmethod
    def score(self, vectors: DataFrame) -> DataFrame:
        """Add a ``scores`` array with one score per author, in ascending author order."""

    @abstractmethod
    def contributions(self, vectors: DataFrame, k: int) -> DataFrame:
        """Return at least the top ``k`` term contributions to each prediction, including ties.

        The columns are ``passage_id, prediction, term_index, value, contribution``.
        """

    def release(self) -> None:
        """Destroy the scoring broadcasts. DataFrames returned earlier can no longer be computed."""

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``prediction``, ``score`` and ``probability``. Ties go to the lowest author."""

        def build_prediction(max_score: Column) -> Column:
            normalizer = F.aggregate(
                "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
            )
            return F.struct(
                self.classes.author_at(F.array_position("scores", max_score) - 1).alias(
                    "prediction"
                ),
                max_score.alias("score"),
                F.try_divide(F.lit(1.0), normalizer).alias("probability"),
            )

        predictions = self.score(vectors).withColumn(
            "verdict", let(F.array_max("scores"), build_prediction)
        )
        return predictions.select(*vectors.columns, "verdict.*")

    def shortlist(self, vectors: DataFrame, k: int = 3) -> DataFrame:
        """Rank each passage's top ``k`` ``candidate`` authors, with ``score`` and ``gap``."""
        entries = F.transform(
            "scores", lambda x, i: F.struct((-x).alias("cost"), i.alias("index"))
        )
        top_indices = F.posexplode(F.slice(F.sort_array(entries), 1, k)["index"])
        candidates = self.score(vectors).select(
            "passage_id", "scores", top_indices.alias("place", "index")
        )
        score = F.col("scores")[F.col("index")]
        return candidates.select(
            "passage_id",
            (F.col("place") + 1).alias("rank"),
            self.classes.author_at(F.col("index")).alias("candidate"),
            score.alias("score"),
            (F.array_max("scores") - score).alias("gap"),
        )

    def evidence(self, vectors: DataFrame, terms: DataFrame, k: int = 5) -> DataFrame:
        """Rank the ``k`` terms that contribute most to each passage's predicted author."""
        term_contributions = join_lookup(
            self.contributions(vectors, k), terms, ["term_index"]
        )
        ranked = top_k_per_group(
            term_contributions, k, ["passage_id"], [F.desc("contribution"), "term"]
        )
        return ranked.select(
            "passage_id", "rank", "prediction", "term", "value", "contribution"
        )

    def rank_authors(self, vectors: DataFrame) -> DataFrame:
        """Add ``prediction``, and the rank of the row's labelled ``author`` as ``author_rank``.

        The rank is 1-based and is null for an unknown author. Ties go to the lowest author.
        """
        best_index = F.array_position("scores", F.array_max("scores")) - 1
        rank = let(
            self.classes.index_of(F.col("author")),
            lambda i: F.when(i >= 0, _score_rank(i)),
        )
        columns = {
            "prediction": self.classes.author_at(best_index),
            "author_rank": rank,
        }
        return self.score(vectors).withColumns(columns).drop("scores")

    def disputes(self, vectors: DataFrame) -> DataFrame:
        """Return the misclassified passages whose ``author`` is one of the model's classes.

        ``author_rank`` is that author's rank among the candidates, and ``log_odds`` is the log
        odds of the ``prediction`` relative to that author.
        """
        index = self.classes.index_of(F.col("author"))
        scored = self.score(
            vectors.withColumn("index", index).filter(F.col("index") >= 0)
        )
        author_score = F.col("scores")[F.col("index")]
        max_score = F.array_max("scores")
        result = F.struct(
            self.classes.author_at(F.array_position("scores", max_score) - 1).alias(
                "prediction"
            ),
            _score_rank(F.col("index")).alias("author_rank"),
            (max_score - author_score).alias("log_odds"),
        )
        # Filter inside an array: a row filter on the scores would make Spark compute them twice.
        misclassified = F.filter(F.array(result), lambda x: x["author_rank"] > 1)
        return scored.select("passage_id", "author", F.inline(misclassified))


class BroadcastLinearModel(LinearModel):
    """A model that broadcasts its weight matrix: one row per term and one column per author."""

    def __init__(
        self,
        spark: SparkSession,
        classes: ClassIndex,
        weights: np.ndarray,
        intercepts: np.ndarray,
    ):
        self.spark = spark
        self.classes = classes
        self.weights = weights
        self.intercepts = intercepts

    @cached_property
    def table(self) -> DataFrame:
        broadcast_params = self._shared

        @F.arrow_udf("array<double>")
        def get_class_weights(class_indices: pa.Array) -> pa.Array:
            return dense_to_arrow(broadcast_params.value[0].T[class_indices.to_numpy()])

        index = F.col("id")
        intercepts = F.lit(self.intercepts.tolist()).cast("array<double>")
        return self.spark.range(len(self.classes)).select(
            index.alias("class_index"),
            self.classes.author_at(index).alias("author"),
            intercepts[index].alias("intercept"),
            get_class_weights(index).alias("weights"),
        )

    def score(self, vectors: DataFrame) -> DataFrame:
        broadcast_params = self._shared

        @F.arrow_udf("array<double>")
        def class_scores(batch: pa.Array) -> pa.Array:
            weights, intercepts = broadcast_params.value
            return dense_to_arrow(
                SparseRows.from_arrow(batch).dot(weights) + intercepts
            )

        return vectors.withColumn("scores", class_scores("vector"))

    def contributions(self, vectors: DataFrame, k: int) -> DataFrame:
        broadcast_params = self._shared

        @F.arrow_udf(f"array<struct<{_CONTRIBUTION_SCHEMA}>>")
        def get_top_contributions(batch: pa.Array) -> pa.Array:
            return _top_contributions(
                SparseRows.from_arrow(batch), *broadcast_params.value, k
            )

        entries = vectors.select(
            "passage_id", F.inline(get_top_contributions("vector"))
        )
        return entries.withColumn(
            "prediction", self.classes.author_at(F.col("prediction"))
        )

    def release(self) -> None:
        vars(self).pop("table", None)
        if broadcast_params := vars(self).pop("_shared", None):
            broadcast_params.destroy()

    @cached_property
    def _shared(self) -> Broadcast:
        return broadcast_parameters(self.spark, self.weights, self.intercepts)


class JoinedLinearModel(LinearModel):
    """A model kept as a DataFrame and joined to the passages on ``term_index``."""

    def __init__(self, table: DataFrame):
        self.classes, self._intercepts = _collect_classes_and_intercepts(table)
        self._table = table

    @property
    def table(self) -> DataFrame:
        return self._table

    def score(self, vectors: DataFrame) -> DataFrame:
        entries = join_lookup(
            explode_vectors(vectors, "passage_id"), self._by_term, ["term_index"]
        )
        sums = [
            F.sum(F.col("value") * F.col("weights")[i])
            for i in range(len(self.classes))
        ]
        dot_products = entries.groupBy("passage_id").agg(F.array(*sums).alias("scores"))
        scores = F.transform(
            F.lit(self._intercepts),
            lambda intercept, i: intercept + F.coalesce(F.col("scores")[i], F.lit(0.0)),
        )
        return vectors.join(dot_products, "passage_id", "left").withColumn(
            "scores", scores
        )

    def contributions(self, vectors: DataFrame, k: int) -> DataFrame:
        predictions = self.predict(vectors).select("passage_id", "prediction", "vector")
        entries = explode_vectors(materialize(predictions), "passage_id", "prediction")
        weight = F.col("weights")[self.classes.index_of(F.col("prediction"))]
        joined = join_lookup(entries, self._by_term, ["term_index"])
        return joined.withColumn("contribution", F.col("value") * weight).drop(
            "weights"
        )

    @cached_property
    def _by_term(self) -> DataFrame:
        entries = self._table.select(
            "author", F.posexplode("weights").alias("term_index", "x")
        )
        by_author = F.sort_array(F.collect_list(F.struct("author", "x")))
        return materialize(
            entries.groupBy("term_index").agg(by_author["x"].alias("weights"))
        )


class BlockedLinearModel(LinearModel):
    """A model whose weights are partitioned into blocks on the executors.

    The weights are collected only for scoring, and only if they are small enough to broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        classes: ClassIndex,
        weights: TermBlocks,
        intercepts: np.ndarray,
    ):
        self.spark = spark
        self.classes = classes
        self.weights = weights
        self.intercepts = intercepts

    @classmethod
    def load(cls, table: DataFrame) -> BlockedLinearModel:
        """Load a class table, partitioning its weights into term blocks."""
        classes, intercepts = _collect_classes_and_intercepts(table)
        [(n_terms,)] = table.agg(F.max(F.size("weights"))).collect()
        layout = BlockLayout(table.sparkSession, n_terms, len(classes))
        n_blocks = layout.n_blocks

        def split_into_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for index, weights in zip(batch["index"].to_pylist(), batch["weights"]):
                    column = weights.values.to_numpy(zero_copy_only=False).astype(
                        np.float64
                    )
                    chunks = [
                        column[block::n_blocks].tobytes() for block in range(n_blocks)
                    ]
                    yield pa.record_batch(
                        [range(n_blocks), [index] * n_blocks, chunks],
                        _WEIGHT_BLOCK_COLUMNS,
                    )

        index = classes.index_of(F.col("author")).alias("index")
        chunks_rdd = (
            table.select(index, "weights")
            .mapInArrow(split_into_blocks, _WEIGHT_BLOCK_SCHEMA)
            .rdd
        )
        weights = layout.gather(
            chunks_rdd.map(lambda row: (row.block, (row.class_index, row.weights))),
            lambda _, columns: np.column_stack(
                [np.frombuffer(column) for column in columns]
            ),
        )
        return cls(table.sparkSession, classes, weights, np.array(intercepts))

    @cached_property
    def table(self) -> DataFrame:
        def split_by_class(entry: tuple[int, np.ndarray]) -> Iterator[tuple]:
            block, weights = entry
            return (
                (block, index, column.tobytes())
                for index, column in enumerate(weights.T)
            )

        def merge_blocks(chunks: pa.Table) -> pa.Table:
            columns = [
                np.frombuffer(x.as_py()) for x in chunks.sort_by("block")["weights"]
            ]
            weights = dense_to_arrow(interleave_blocks(columns)[None, :])
            return pa.table(
                {"class_index": chunks["class_index"][:1], "weights": weights}
            )

        chunks_df = self.spark.createDataFrame(
            self.weights.rdd().flatMap(split_by_class), _WEIGHT_BLOCK_SCHEMA
        )
        index = F.col("class_index")
        by_class = chunks_df.repartition(self.weights.layout.n_blocks, index).groupBy(
            index
        )
        rows = by_class.applyInArrow(
            merge_blocks, "class_index long, weights array<double>"
        )
        intercept = (
            F.lit(self.intercepts.tolist())
            .cast("array<double>")[index]
            .alias("intercept")
        )
        author = self.classes.author_at(index).alias("author")
        return materialize(rows.select(index, author, intercept, "weights"))

    def score(self, vectors: DataFrame) -> DataFrame:
        if self._whole:
            return self._whole.score(vectors)
        return with_product(vectors, self.weights, self.intercepts, "scores")

    def contributions(self, vectors: DataFrame, k: int) -> DataFrame:
        return (self._whole or JoinedLinearModel(self.table)).contributions(vectors, k)

    def release(self) -> None:
        if broadcast_model := vars(self).pop("_whole", None):
            broadcast_model.release()

    @cached_property
    def _whole(self) -> BroadcastLinearModel | None:
        if not can_broadcast(self.weights.layout.n_terms * len(self.classes) * 8):
            return None
        weights = self.weights.to_numpy()
        return BroadcastLinearModel(self.spark, self.classes, weights, self.intercepts)


def _collect_classes_and_intercepts(table: DataFrame) -> tuple[ClassIndex, list[float]]:
    """Collect the authors and intercepts of a class table, sorted by author."""
    rows = sorted(
        collect_bounded(table.select("author", "intercept"), MAX_CLASSES, "authors")
    )
    classes = ClassIndex(
        tuple(row.author for row in rows), table.schema["author"].dataType
    )
    return classes, [row.intercept for row in rows]


def _score_rank(index: Column) -> Column:
    score = F.get("scores", index)
    return (
        F.size(
            F.filter("scores", lambda x, i: (x > score) | ((x == score) & (i < index)))
        )
        + 1
    )


def _top_contributions(
    rows: SparseRows, weights: np.ndarray, intercepts: np.ndarray, k: int
) -> pa.ListArray:
    row_indices = rows.row_of_cell()
    predicted_class = (rows.dot(weights) + intercepts).argmax(axis=1)[row_indices]
    contribution = rows.values * weights[rows.indices, predicted_class]
    sorted_desc = contribution[np.lexsort((-contribution, row_indices))]
    kth_positions = np.minimum(rows.offsets[:-1] + k, rows.offsets[1:]) - 1
    top_indices = np.flatnonzero(
        contribution >= sorted_desc[kth_positions[row_indices]]
    )
    entries = pa.StructArray.from_arrays(
        [
            column[top_indices]
            for column in (predicted_class, rows.indices, rows.values, contribution)
        ],
        ["prediction", "term_index", "value", "contribution"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(top_indices, rows.offsets).astype(np.int32), entries
    )
