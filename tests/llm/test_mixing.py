import random
from collections import Counter

import pytest

from quillprint.llm.mixing import assign_cyclic_weights, explode_mix_plan, plan_mix
from quillprint.sources.literal import literal_table
from tests.llm.samples import collect_and_check_passthrough, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 2 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_mix_meets_targets_interleaves_by_weight_and_is_deterministic(spark, configure):
    rng = random.Random(9)
    sources = rng.choices(
        ["B", "a", "hot", "é", "", None], [1, 8, 20, 2, 6, 6], k=1_500
    )
    rows = [(i, source, rng.randint(1, 40)) for i, source in enumerate(sources)]
    rows += [
        *rows[:20],
        (None, "a", 5),
        (None, "a", 5),
        (-1, "a", 0),
        (-2, "void", None),
    ]
    docs_df = with_conflicting_columns(literal_table(spark, rows, DOCS_SCHEMA), "taken")
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    weight_by_source = dict(weights_df.collect())
    assert weight_by_source == {
        "": 5,
        "B": 2,
        "a": 1,
        "hot": 5,
        "void": 2,
        "é": 1,
        None: 5,
    }

    plan_df = plan_mix(docs_df, weights_df, budget_ratio=1.5)
    plan_rows = collect_and_check_passthrough(plan_df)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
    budget = 1.5 * source_sizes.total()
    targets = reference_targets(source_sizes, weight_by_source, budget)
    assert len(plan_rows) == len(rows) and budget - 40 < sampled_sizes.total() <= budget
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 60 and row.taken <= 2 * (
            row.size or 0
        )

    mix_rows = explode_mix_plan(plan_df).orderBy("position").collect()
    cumulative_sizes = Counter()
    virtual_finish_times = []
    for row in mix_rows:
        cumulative_sizes[row.source] += row.size
        virtual_finish_times.append(
            cumulative_sizes[row.source] / weight_by_source[row.source]
        )
    assert [row.position for row in mix_rows] == list(range(len(mix_rows)))
    assert virtual_finish_times == sorted(virtual_finish_times)

    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rerun_df = explode_mix_plan(
        plan_mix(docs_df.repartition(4), weights_df, budget_ratio=1.5)
    )
    assert [row.doc_id for row in rerun_df.orderBy("position").collect()] == [
        r.doc_id for r in mix_rows
    ]


def test_excludes_unweighted_sources_and_caps_at_max_epochs(spark):
    docs_df = literal_table(
        spark, [(1, "a", 10**12), (2, "b", 5), (3, "c", 5), (4, "d", 7)], DOCS_SCHEMA
    )
    weights_df = literal_table(
        spark, [("a", 1.0), ("b", 0.0), ("d", 3.0), ("z", 9.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(docs_df, weights_df, budget_ratio=9, max_epochs=3).orderBy(
        "doc_id"
    )
    actual = plan_df.select("target", "taken").collect()
    assert actual == [(3e12, 3 * 10**12), (0, 0), (0, 0), (21, 21)]


def test_handles_empty_input(spark):
    docs_df = literal_table(spark, [], DOCS_SCHEMA)
    assert (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
        .select("taken")
        .collect()
        == []
    )
