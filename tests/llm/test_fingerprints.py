import random

import pytest
from pyspark.sql import functions as F

from quillprint.llm.fingerprints import ScaledSketch, fingerprint, from_fingerprint
from quillprint.sources.literal import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_jaccard_join import reference_shingles


def compare_fingerprints(spark, pairs: list[tuple], sketcher: ScaledSketch) -> list:
    texts_df = literal_table(spark, pairs, "a string, b string")
    a, b = F.col("a"), F.col("b")
    sketches_df = texts_df.select(sketcher.of(a).alias("a"), sketcher.of(b).alias("b"))
    metrics = {
        "resemblance": sketcher.resemblance(a, b),
        "containment": sketcher.containment(a, b),
        "merged": sketcher.merge(a, b),
        "n_shingles": sketcher.n_shingles(b),
    }
    return sketches_df.withColumns(metrics).collect()


def test_full_sketch_gives_exact_metrics(spark):
    rng = random.Random(10)
    pairs = [
        (text, apply_random_edits(rng, text, 4))
        for text in (generate_text(rng, n) for n in (8, 30, 400))
    ]
    for (a, b), row in zip(
        pairs, compare_fingerprints(spark, pairs, ScaledSketch(fraction=1)), strict=True
    ):
        a = reference_shingles(a, 5)
        b = reference_shingles(b, 5)
        assert (row.resemblance, row.containment) == (
            len(a & b) / len(a | b),
            len(a & b) / len(a),
        )
        assert (len(row.merged), row.n_shingles) == (len(a | b), len(b))


def test_containment_detects_excerpt_in_long_document(spark):
    rng = random.Random(11)
    excerpt = generate_text(rng, 1_000)
    unrelated = generate_text(rng, 1_000)
    long_text = f"{generate_text(rng, 50_000)} {excerpt} {generate_text(rng, 50_000)}"
    pairs = [
        (excerpt, long_text),
        (f"{excerpt} {unrelated}", long_text),
        (unrelated, long_text),
    ]
    contained, partial, disjoint = compare_fingerprints(spark, pairs, ScaledSketch())
    assert (contained.containment, disjoint.containment) == (
        1,
        pytest.approx(0, abs=0.02),
    )
    assert (
        partial.containment == pytest.approx(0.5, abs=0.1)
        and contained.resemblance < 0.02
    )
    assert partial.merged == sorted({*partial.a, *partial.b})
    assert contained.n_shingles == pytest.approx(101_000, rel=0.05)


def test_distinguishes_short_texts_with_no_hash_below_threshold(spark):
    pairs = [("a b", "A  b"), ("a b", "a c"), (None, " "), ("", "a")]
    actual = compare_fingerprints(spark, pairs, ScaledSketch(fraction=1e-9))
    assert [(r.resemblance, r.containment) for r in actual] == [
        (1, 1),
        (0, None),
        (1, 1),
        (0, None),
    ]


def test_sketch_contains_all_hashes_below_threshold(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(12), 500)]),
        (None, "one"),
        (3, "one"),
    ]
    sketcher = ScaledSketch(fraction=0.25)
    docs_df = fingerprint(documents(spark, rows, "sketch"), sketcher)
    docs_df = fingerprint(docs_df, ScaledSketch(fraction=1), prefix="full_")
    actual = collect_and_check_passthrough(
        docs_df.withColumn("read", from_fingerprint(F.col("fingerprint")))
    )
    assert len(actual) == len(rows)
    for row in actual:
        below_threshold = [value for value in row.full_sketch if value < 1 << 61]
        assert row.sketch == row.read == (below_threshold or row.full_sketch[:1])
    merged = {row.hash for row in sketcher.merge_groups(docs_df, "key").collect()}
    assert merged == {
        value for row in actual for value in row.sketch if value < 1 << 61
    }


def test_handles_empty_input(spark):
    assert fingerprint(documents(spark, [])).select("fingerprint").collect() == []
