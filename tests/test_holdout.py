"""Fitted models must generalize to held-out rows, with no test data leaking into training."""

import re
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillprint.models.features import TextFeatures
from quillprint.models.holdout import holdout, split_labelled
from tests import folders
from tests.helpers import make_corpus, make_synthetic_passages

PASSAGES = [
    *make_synthetic_passages(240),
    (None, 2),
    ("", -1),
    ("MOOR heath moor", None),
]
N_LABELLED = 242


@pytest.fixture(scope="module")
def three_authors_dir(spark, tmp_path_factory) -> str:
    tables = {
        **folders.MODEL_TABLES,
        "passages": [(i, *row) for i, row in enumerate(PASSAGES)],
    }
    return folders.write(tmp_path_factory.mktemp("three-authors"), tables)


def accuracy(rows: list, split: str) -> float:
    return fmean(row[1] == row.prediction for row in rows if row.split == split)


def test_vocabulary_is_fitted_on_training_rows_only(spark):
    corpus = split_labelled(
        make_corpus(spark, [(f"shared own{i}", i % 2) for i in range(50)])
    )
    train_rows = corpus.filter(F.col("split") == "train").collect()
    with holdout(corpus, TextFeatures()) as experiment:
        terms = {row.term for row in experiment.vocabulary.table.collect()}
    assert len(train_rows) < 50
    assert terms == {"shared", *(f"own{row.passage_id}" for row in train_rows)}
