import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quillprint.llm.isolation_forest import IsolationForest
from quillprint.llm.quality import DEFAULT_THRESHOLD, fit_quality_model
from quillprint.llm.rule_statistics import measure, with_statistics
from quillprint.sources.literal import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def counted_by_brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.text("ab \n") | st.text("a#é \r\n\x0b\x1c\xa0\x00🙂|") | st.text(),
        max_size=8,
    )
)
def test_text_statistics_match_brute_force(texts):
    columns = measure(pa.array(texts, pa.string()))
    assert list(zip(*columns[:5], strict=True)) == [*map(counted_by_brute_force, texts)]


def test_outlier_has_highest_anomaly_score():
    points = np.random.default_rng(0).normal(size=(1_000, 3))
    points[0] = 8
    scores = IsolationForest(points, n_trees=100, tree_rows=256, seed=0).score(points)
    assert scores.argmax() == 0 and scores[0] > 0.7 and np.median(scores) < 0.5


def test_rejects_corrupted_and_keeps_clean_unlabeled_texts(spark):
    # Every tenth text is deliberately corrupted, in one of three ways.
    rng = random.Random(14)
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", "### "),
        lambda t: t.replace(" ", " | "),
    ]
    texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(900)]
    rows = [
        (i, text if i % 10 else corruptions[i % 3](text))
        for i, text in enumerate(texts)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1_000), (None, texts[1]), rows[601]]
    rows += [(901, generate_text(rng, 99_000, 4))]
    label_rows = [(i, int(i % 10 > 0)) for i in range(600)] + [
        (None, 0),
        (700, None),
        (1, 1),
    ]
    docs_df = documents(spark, rows, "kept", "n_words")
    model = fit_quality_model(
        with_statistics(docs_df), literal_table(spark, label_rows, LABELS_SCHEMA)
    )

    actual = collect_and_check_passthrough(model.apply(docs_df))
    assert len(actual) == len(rows)
    for row in actual:
        n_words, *_, n_repeated = counted_by_brute_force(row.text)
        assert row.base_failed == (n_words < 50 or 2 * n_repeated > n_words)
        assert not (row.base_failed and row.kept)
    unlabeled_rows = [row for row in actual if 600 <= (row.doc_id or 0) < 900]
    assert (
        np.mean([row.kept == (row.doc_id % 10 > 0) for row in unlabeled_rows]) >= 0.99
    )


def test_falls_back_to_base_rules_without_labels(spark):
    docs_df = documents(
        spark, [(1, generate_text(random.Random(15), 80)), (2, "short")]
    )
    model = fit_quality_model(
        with_statistics(docs_df), literal_table(spark, [], LABELS_SCHEMA)
    )
    assert model.threshold == DEFAULT_THRESHOLD
    assert dict(model.apply(docs_df).select("doc_id", "kept").collect()) == {
        1: True,
        2: False,
    }
    assert model.apply(documents(spark, [])).collect() == []
