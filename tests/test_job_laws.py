"""Acceptance tests for the built-in model jobs on a corpus of realistic size."""

import math
import random
import re

import pytest
from quillprint.plans import jobs
from quillprint.sources.tables import read_table


def assert_train_fraction(n_train: int, n_total: int) -> None:
    assert abs(n_train / n_total - 0.8) <= 0.01 + 2 / math.sqrt(n_total)


def test_more_components_improve_accuracy(spark, medium_dir):
    rows = (
        jobs.component_sweep_job(spark, medium_dir).filter("split = 'test'").collect()
    )
    for row in rows:
        assert_train_fraction(row.n_total - row.n_rows, row.n_total)
    accuracy = {row[:2]: row.accuracy for row in rows}
    assert len(accuracy) == 7 and accuracy[1, 20] > accuracy[1, 2]
