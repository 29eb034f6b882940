import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quillprint.llm import prefix_doubling, suffix_dedup
from quillprint.llm.suffix_dedup import remove_repeated_substrings
from quillprint.llm.support import sieve
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_text,
)


def compute_brute_force_removal_masks(
    rows: list[tuple], min_length: int
) -> dict[tuple, list[bool]]:
    ranked_docs = [
        (math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_substring = {}
    for rank, data in sorted(ranked_docs):
        for offset in range(len(data) - min_length + 1):
            min_rank_by_substring.setdefault(data[offset : offset + min_length], rank)
    removal_masks = {}
    for row, (rank, data) in zip(rows, ranked_docs, strict=True):
        mask = removal_masks[row] = [False] * len(data)
        for offset in range(len(data) - min_length + 1):
            if min_rank_by_substring[data[offset : offset + min_length]] < rank:
                mask[offset : offset + min_length] = [True] * min_length
    return removal_masks


def assert_matches_brute_force(spark, rows: list[tuple], min_length: int) -> list:
    expected = compute_brute_force_removal_masks(rows, min_length)
    actual = collect_and_check_passthrough(
        remove_repeated_substrings(documents(spark, rows, "removed"), min_length)
    )
    assert len(actual) == len(rows)
    for row in actual:
        mask = expected[row.doc_id, row.text]
        boundaries = [
            i
            for i, (a, b) in enumerate(itertools.pairwise([False, *mask, False]))
            if a != b
        ]
        assert [boundary for span in row.removed for boundary in span] == boundaries
        data = (row.text or "").encode()
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(data) if not mask[i]
        )
    return actual


def test_duplicates_and_edge_cases_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "CHUNK_PAIRS", 1)
    monkeypatch.setattr(prefix_doubling, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(suffix_dedup, "CHUNK", 1_000)
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    duplicate_text = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        *[passage] * 200,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"<{'0123456789' * 5}"[:n] + suffix
        for n in (49, 50, 51)
        for suffix in ("", "!", "?")
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    rows += [
        (None, passage),
        (None, duplicate_text[::-1]),
        (None, duplicate_text[::-1]),
        *rows[:3],
    ]
    rows += [
        (10_001, duplicate_text),
        (10_001, duplicate_text),
        (10_001, f"{duplicate_text} and more"),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("length", [3, 15])
def test_short_min_lengths_match_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("abé", k=rng.randrange(300)))) for i in range(60)]
    assert_matches_brute_force(spark, rows, length)


def test_splitting_multibyte_character_leaves_valid_utf8_text(spark):
    rows = [
        (1, "abcdefghé one"),
        (2, "abcdefghè two"),
        (3, "own own own own own own own own"),
    ]
    rows_by_id = {row.doc_id: row for row in assert_matches_brute_force(spark, rows, 9)}
    assert (rows_by_id[2].kept_bytes, rows_by_id[2].kept_text) == (b"\xa8 two", " two")
    assert rows_by_id[3].kept_text == rows[2][1]


def test_handles_empty_input(spark):
    assert (
        remove_repeated_substrings(documents(spark, [])).select("kept_text").collect()
        == []
    )


def test_shuffles_far_fewer_rows_than_pairs(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_sort = dataframe_cls.sortWithinPartitions

    def sort_spy(df, *sort_cols):
        row_counts.append(df.count())
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
    passage = generate_text(random.Random(5), 5_000)
    assert_matches_brute_force(spark, [(i, f"{i} {passage}") for i in range(3)], 50)
    assert len(row_counts) > 3 and max(row_counts) < len(passage) / 100


def test_sort_pairs_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        prefix_doubling, "extend_hash", lambda left, right: (left + right) << 62
    )
    left, right = np.random.default_rng(1).integers(6, size=(2, 500))
    order, group_starts, _, hashes = prefix_doubling._sort_pairs(left, right)

    expected = [
        np.flatnonzero((left == a) & (right == b)) for a, b in set(zip(left, right))
    ]
    assert sorted(map(list, np.split(order, group_starts[1:]))) == sorted(
        map(list, expected)
    )
    assert list(hashes) == sorted(hashes)


def test_rebatching_keeps_each_bucket_in_one_chunk(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "CHUNK_PAIRS", 2)
    buckets = [[0, 1, 1], [1], [1, 2, 2], [3]]
    batches = (pa.record_batch({"bucket": x, "count": [1] * len(x)}) for x in buckets)
    chunks = [
        chunk["bucket"].to_pylist()
        for chunk in prefix_doubling._rebatch_by_bucket(batches)
    ]
    assert chunks == [[0, 1, 1, 1, 1], [2, 2], [3]]


@pytest.mark.parametrize("shift", [0, 55])
def test_shared_key_mask_handles_any_key_width(shift):
    rng = np.random.default_rng(2)
    keys = rng.integers(200, size=300) << shift
    text_ids = rng.integers(3, size=300)
    expected = [len(set(text_ids[keys == key])) > 1 for key in keys]
    assert sieve._shared_key_mask(keys, text_ids).tolist() == expected
