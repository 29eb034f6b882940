"""Toxicity model tests. Made-up nonsense words stand in for toxic terms."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quillprint.llm.block_max import VECTORS_PER_BLOCK, BlockMaxIndex
from quillprint.llm.tfidf import POOLED_WEIGHT, STEM_LENGTHS
from quillprint.llm.toxicity import fit_toxicity_model
from quillprint.sources.literal import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Blorf", "snarg!", "zibble,", "QUUXFACE", "wug", "frobnitz"]


def count_terms(text: str | None, vocabulary: list[str]) -> Counter:
    counts = Counter()
    for word, count in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
        candidate_terms = {
            word,
            *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n),
        }
        counts[
            next((term for term in vocabulary if term in candidate_terms), None)
        ] += count
    return counts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(16)

    def make_text(is_toxic: bool) -> str:
        insults = rng.choices(INSULTS, k=rng.randint(1, 4) * is_toxic)
        return " ".join(
            [generate_text(rng, rng.randint(5, 150)), *insults, generate_text(rng, 20)]
        )

    base_rows = [(i, make_text(i % 8 == 0)) for i in range(1_200)]
    long_row = (1_200, f"{generate_text(rng, 200_000)} blorf")
    return [
        *base_rows,
        long_row,
        base_rows[0],
        base_rows[1_001],
        *enumerate(EDGE_CASE_TEXTS, 2_000),
        (None, "plain"),
    ]


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(i, int(i % 8 == 0)) for i in range(800)] + [
        (None, 1),
        (801, None),
        (0, 1),
    ]
    return literal_table(spark, [*label_rows, (2_000, 0), (9_999, 1)], LABELS_SCHEMA)


def test_scores_held_out_texts_by_exact_nearest_neighbors(spark, rows, labels):
    docs_df = documents(spark, rows, "score")
    model = fit_toxicity_model(docs_df, labels)
    actual = collect_and_check_passthrough(model.score(docs_df))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.predicted == (row.score >= 0.7) == (row.doc_id in range(0, 1_201, 8))
        assert 0 < row.score < 1

    vocabulary = model.space.terms.to_pylist()
    term_counts = [count_terms(text, vocabulary) for _, text in rows]
    idf = [
        1 + math.log((1 + len(rows)) / (1 + sum(t in c for c in term_counts)))
        for t in vocabulary
    ]
    vectors = (
        np.array(
            [[c[t] and 1 + math.log(c[t]) for t in vocabulary] for c in term_counts]
        )
        * idf
    )
    pooled_weights = POOLED_WEIGHT * np.sqrt(
        [len(split_words(text)) for _, text in rows]
    )
    vectors = np.column_stack([vectors, pooled_weights * vectors.any(axis=1)])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    for row in (row for row in actual if row.predicted):
        cosines = vectors[:800] @ vectors[row.doc_id]
        assert row.evidence[0].cosine == pytest.approx(cosines.max())
        assert all(
            e.cosine == pytest.approx(cosines[e.example_id]) for e in row.evidence
        )


def test_learns_stem_only_when_seen_in_multiple_documents(spark):
    rng = random.Random(18)
    suffixes = iter(a + b for a in "bcdfg" for b in "aeiou")

    def make_text(stem: str, n_forms: int) -> str:
        return " ".join(
            [generate_text(rng, 60), *(stem + next(suffixes) for _ in range(n_forms))]
        )

    toxic_texts = [make_text("zorbl", 3) for _ in range(4)] + [make_text("quenk", 6)]
    clean_texts = [f"{generate_text(rng, 60)} zorbl" for _ in range(100)]
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    labels_df = literal_table(
        spark, [(i, int(i < len(toxic_texts))) for i, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)

    held_out_rows = [
        (0, make_text("zorbl", 3)),
        (1, make_text("quenk", 3)),
        (2, "zorbl zorbl"),
    ]
    actual = model.score(documents(spark, held_out_rows)).orderBy("doc_id").collect()
    assert [(r.predicted, r.matched_terms) for r in actual] == [
        (1, ["zorbl*"]),
        (0, []),
        (0, []),
    ]


def test_index_respects_max_postings(spark, rows, labels):
    model = fit_toxicity_model(documents(spark, rows), labels, max_postings=60)
    assert 40 < len(model.examples.index.weights) <= 60


def test_predicts_non_toxic_without_training_examples(spark):
    model = fit_toxicity_model(
        documents(spark, []), literal_table(spark, [], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "blorf")])).first().predicted == 0


def test_block_max_search_is_exact_and_skips_blocks():
    rng = np.random.default_rng(17)
    vectors = rng.integers(1, 4, (20_000, 40)) * (rng.random((20_000, 40)) < 0.08)
    vectors = vectors[np.lexsort(vectors.T > 0)]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(
        vectors.nonzero()[1], vectors[vectors > 0], (vectors > 0).sum(axis=1), 40
    )

    queries = vectors[::200]
    for query in queries:
        neighbor_ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k=5
        )
        exact_scores = (vectors @ query).round(9)
        expected = [
            i
            for i in np.argsort(-exact_scores, kind="stable")[:5]
            if exact_scores[i] > 0
        ]
        assert neighbor_ids.tolist() == expected and scores == pytest.approx(
            exact_scores[expected]
        )
    assert index.n_blocks_read < 0.9 * len(queries) * len(vectors) / VECTORS_PER_BLOCK
