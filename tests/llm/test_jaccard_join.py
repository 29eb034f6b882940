import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from quillprint.llm import jaccard_join as module
from quillprint.llm.jaccard_join import drop_near_duplicates, jaccard_join
from quillprint.llm.set_relations import (
    BlockIndex,
    OverlapCounter,
    TokenSets,
    find_similar_pairs,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def reference_shingles(text: str | None, n: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def brute_force_join(rows: list[tuple], n: int, threshold_percent: int) -> Counter:
    shingle_sets = [reference_shingles(text, n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            n_links.update((i, j))
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({rows[j][0] for j in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (*row, len(shingle_sets[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    )


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two words",
        "two\nWORDS",
        "É",
        "é",
    ]
    for cluster_size in (2, 3, 10, 90):
        base_text = generate_text(rng, 120)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(5))
            for _ in range(cluster_size)
        ]
    chain_start = generate_text(rng, 99)
    texts += itertools.accumulate(
        range(15), lambda text, _: apply_random_edits(rng, text, 1), initial=chain_start
    )
    template = generate_text(rng, 40)
    texts += [f"{template} serial{i}" for i in range(20)] + [template] * 150
    texts += [f"{template} a{i} b{i} c{i} d{i}" for i in range(5)]
    other_template = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    texts += [f"{other_template} a{i} b{i} c{i} d{i}" for i in range(5)]
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:5],
        (None, template),
        (None, "all by itself"),
        (rows[0][0], "an id twice"),
    ]


@pytest.mark.parametrize(("n", "percent", "share"), [(3, 90, 12), (5, 80, 1_500)])
def test_links_and_components_match_brute_force(spark, monkeypatch, n, percent, share):
    monkeypatch.setattr(module, "SHARE_CLASSES", share)
    rows = make_near_duplicate_rows(seed=n)
    result_rows = collect_and_check_passthrough(
        jaccard_join(documents(spark, rows, "n_links"), n, percent / 100)
    )
    actual = Counter(
        (r.doc_id, r.text, r.n_shingles, r.component_id, r.n_links) for r in result_rows
    )
    assert actual == brute_force_join(rows, n, percent)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    a, b, c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (5, a),
        (5, a),
        (2, f"{a} z"),
        (2, f"{a} z"),
        (9, a),
        (7, b),
        (None, b),
        (8, c),
    ]
    rows += [
        (1, None),
        (3, ""),
        (3, ""),
        (None, "no id"),
        (None, "no id"),
        (4, "X y"),
        (4, "x Y"),
    ]
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows))
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [2, 7, 8, 1, 3, 3, None, 4]
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).select("component_id").collect() == []


def make_sets(token_lists: list[list[int]]) -> TokenSets:
    sizes = np.array([*map(len, token_lists)])
    return TokenSets(sizes, np.concatenate(token_lists), sizes)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("two_sided", [False, True])
def test_finds_each_similar_pair_exactly_once(threshold, two_sided):
    rng = random.Random(5)
    token_lists = [
        sorted(rng.sample(range(14), rng.randint(1, 13))) for _ in range(300)
    ]
    token_lists.sort(key=len)
    sides = np.array([rng.random() < 0.5 for _ in token_lists]) if two_sided else None
    links = find_similar_pairs(
        make_sets(token_lists),
        sides,
        [[*range(len(t))] for t in token_lists],
        threshold,
    )
    assert sorted((j, i) for i, neighbors in links for j in neighbors) == [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(
            enumerate(map(set, token_lists)), 2
        )
        if len(a & b) >= threshold * len(a | b)
        and (sides is None or sides[i] != sides[j])
    ]


def test_probe_prunes_candidates_by_token_position():
    late_match = [0, 1, *range(2, 20)]
    early_match = [2, *range(30, 49)]
    token_sets = make_sets([late_match, early_match, [2, *range(50, 72)]])
    candidates, _ = BlockIndex(token_sets, np.ones(3, bool), Fraction(4, 5)).probe(
        2, depth=1
    )
    assert candidates.tolist() == [1]


def test_overlap_counts_are_reused_across_similar_sets():
    token_lists = [[token for token in range(100) if token != i] for i in range(50)]
    overlap_counter = OverlapCounter(make_sets(token_lists))
    for set_id in range(20, 50):
        assert (
            overlap_counter.between(set_id, np.arange(set_id)).tolist() == [98] * set_id
        )
    assert overlap_counter.n_derived == 29
