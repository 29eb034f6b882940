"""Classification metrics for DataFrames with ``author`` and ``prediction`` columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillprint.operators.sampling import TEST, TRAIN


class Score(NamedTuple):
    """Counts of total and correct predictions."""

    n_rows: int = 0
    n_correct: int = 0

    @property
    def accuracy(self) -> float | None:
        return self.n_correct / self.n_rows if self.n_rows else None


class SplitScores(NamedTuple):
    """A model's scores on the training and test splits."""

    train: Score
    test: Score

    @property
    def n_total(self) -> int:
        return self.train.n_rows + self.test.n_rows

    def rows(self, *prefix: object) -> list[tuple]:
        """Return both scores as rows of ``SPLIT_SCORE_SCHEMA``, each with ``prefix`` prepended."""
        return [
            (*prefix, split, self.n_total, *score, score.accuracy)
            for split, score in ((TRAIN, self.train), (TEST, self.test))
        ]


SPLIT_SCORE_SCHEMA = (
    "split string, n_total long, n_rows long, n_correct long, accuracy double"
)


def accuracy_by(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_rows``, ``n_correct`` and ``accuracy`` per group."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_correct("prediction")).alias("n_correct"),
    )
    return with_accuracy(counts)


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` as ``n_correct / n_rows``, or null where ``n_rows`` is zero."""
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_rows"))


def score_splits(predictions: DataFrame) -> SplitScores:
    """Score the training and test splits separately, in one pass."""
    scores = {
        row.split: Score(row.n_rows, row.n_correct)
        for row in accuracy_by(predictions, "split").collect()
    }
    return SplitScores(scores.get(TRAIN, Score()), scores.get(TEST, Score()))


def compare_predictions(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Score several models in one pass. Each name in ``models`` is a prediction column.

    ``n_only`` counts the rows that only that model predicts correctly.
    """
    flags_df = predictions.select(
        *(_is_correct(model).alias(model) for model in models)
    )
    correct_flags = [F.col(model) for model in models]
    only_one_correct = sum(is_correct.cast("int") for is_correct in correct_flags) == 1
    metrics = [
        F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("n_rows"),
            F.count_if(is_correct).alias("n_correct"),
            F.count_if(is_correct & only_one_correct).alias("n_only"),
        )
        for model, is_correct in zip(models, correct_flags)
    ]
    return with_accuracy(
        flags_df.agg(F.array(*metrics).alias("models")).select(F.inline("models"))
    )


def confusion(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix in long format, with ``share`` normalized per true author."""
    author_total = F.sum("n_rows").over(Window.partitionBy("author"))
    return _count_label_prediction_pairs(predictions).withColumn(
        "share", F.col("n_rows") / author_total
    )


def precision_recall_f1(predictions: DataFrame, model_authors: DataFrame) -> DataFrame:
    """Return precision, recall and F1 for every author in ``predictions`` or ``model_authors``."""
    n, zero = F.col("n_rows"), F.lit(0).cast("long")
    count_cols = ("n_true", "n_predicted", "n_correct")

    def build_counts(author_col: str, *values: Column) -> Column:
        fields = (value.alias(name) for value, name in zip(values, count_cols))
        return F.struct(F.col(author_col).alias("author"), *fields)

    n_correct = F.when(_is_correct("prediction"), n).otherwise(zero)
    count_structs = F.array(
        build_counts("author", n, zero, n_correct),
        build_counts("prediction", zero, n, zero),
    )
    counts = _count_label_prediction_pairs(predictions).select(F.inline(count_structs))
    zero_counts = model_authors.select(
        F.inline(F.array(build_counts("author", zero, zero, zero)))
    )
    totals = (
        counts.unionByName(zero_counts)
        .dropna(subset="author")
        .groupBy("author")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.withColumns(
        {
            "precision": F.try_divide("n_correct", "n_predicted"),
            "recall": F.try_divide("n_correct", "n_true"),
            "f1": F.try_divide(
                2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted")
            ),
        }
    )


def _count_label_prediction_pairs(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("author", "prediction").agg(F.count("*").alias("n_rows"))


def _is_correct(prediction_col: str) -> Column:
    return F.coalesce(F.col(prediction_col) == F.col("author"), F.lit(False))
