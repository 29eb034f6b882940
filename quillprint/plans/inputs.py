"""Loaders for the corpus, stop words and stored models in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.models.attributor import Attributor
from quillprint.models.features import TextFeatures, Vectorizer
from quillprint.models.tree import TreeModel
from quillprint.operators.coefficients import name_weights
from quillprint.operators.vocabulary import Vocabulary
from quillprint.runtime.parallel import repartition_if_skewed
from quillprint.sources.tables import read_stop_words, read_table, table_path


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored corpus, repartitioning if needed so text processing uses every core."""
    return repartition_if_skewed(read_table(spark, data_dir, "passages"), "passage_id")


def load_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def build_token_features(spark: SparkSession, data_dir: str, **options) -> TextFeatures:
    """Return the training jobs' feature config: whitespace tokens with stop words removed."""
    return TextFeatures(load_stop_words(spark, data_dir), **options)


def load_linear_model(spark: SparkSession, data_dir: str) -> Attributor:
    """Load the stored linear model, which scores raw word counts."""
    terms = read_table(spark, data_dir, "linear_terms")
    return Attributor.on_word_counts(
        terms, read_table(spark, data_dir, "linear_classes")
    )


def load_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored linear model's coefficients in long format."""
    classes = read_table(spark, data_dir, "linear_classes")
    return name_weights(classes, read_table(spark, data_dir, "linear_terms"))


def load_tree_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored decision tree's node and term tables."""
    return read_table(spark, data_dir, "tree_nodes"), read_table(
        spark, data_dir, "tree_terms"
    )


def load_tree_model(spark: SparkSession, data_dir: str) -> Attributor:
    """Load the stored decision tree, which splits on raw token counts."""
    nodes, terms = load_tree_tables(spark, data_dir)
    vectorizer = Vectorizer(build_token_features(spark, data_dir), Vocabulary(terms))
    return Attributor(vectorizer, TreeModel(nodes))
