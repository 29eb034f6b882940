from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from quillprint.models import tree
from quillprint.operators import tree_rules
from quillprint.sources.literal import literal_table
from quillprint.sources.tables import SCHEMAS
from tests.helpers import make_noisy_counts

COUNTS, LABELS = make_noisy_counts(160, 7, [-1, 2, 9, 50])


def compute_weighted_purity(labels) -> Fraction:
    """Return row count * (1 - Gini impurity) as an exact fraction."""
    return Fraction(sum(n * n for n in Counter(labels).values()), max(len(labels), 1))


def compute_best_split_purity(
    features: np.ndarray, labels: np.ndarray, thresholds: list[np.ndarray]
) -> Fraction:
    split_masks = {
        tuple(column > threshold)
        for column, column_thresholds in zip(features.T, thresholds)
        for threshold in column_thresholds
    }
    return max(
        compute_weighted_purity(labels[np.array(mask)])
        + compute_weighted_purity(labels[~np.array(mask)])
        for mask in split_masks
    )


def assert_node_stats_match(node, author: int, labels) -> None:
    class_counts = Counter(labels)
    assert node.n_rows == len(labels) > 0
    assert class_counts[author] == max(class_counts.values())
    assert node.impurity == pytest.approx(
        1 - compute_weighted_purity(labels) / len(labels)
    )


def test_tree_without_splits_produces_single_rule(spark):
    nodes_df = literal_table(
        spark, [(4, None, None, None, None, 12)], SCHEMAS["tree_nodes"]
    )
    terms_df = literal_table(spark, [("moor", 0)], SCHEMAS["tree_terms"])
    assert tree_rules.format_tree_rules(nodes_df, terms_df).collect() == [
        (1, 4, 0, "  Predict: 12.0")
    ]
    assert tree_rules.format_leaf_rules(nodes_df, terms_df).collect() == [
        (4, 12, 0, "")
    ]
    assert tree_rules.feature_usage(nodes_df, terms_df).collect() == []
