import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from quillprint.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.samples import split_words
from tests.llm.test_suffix_dedup import compute_brute_force_removal_masks


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name], strict=True))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_dir).collect(), expected
    )


def test_repeated_passages_match_brute_force(spark, medium_dir):
    texts = column(medium_dir, "documents", "text")
    removal_masks = compute_brute_force_removal_masks(list(texts.items()), 50)
    actual = queries.repeated_passages(spark, medium_dir).collect()
    assert len(actual) == len(texts)
    for doc_id, *metrics in actual:
        data = np.frombuffer(texts[doc_id].encode(), np.uint8)
        mask = np.array(removal_masks[doc_id, texts[doc_id]], bool)
        n_spans = (np.diff(mask, prepend=False) & mask).sum()
        assert metrics == [
            len(data),
            mask.sum(),
            n_spans,
            sha256(data[~mask].tobytes()),
        ]


def test_token_digests(spark, small_dir, codec):
    texts = column(small_dir, "documents", "text")
    sequences = codec.encode(list(texts.values())).to_pylist()
    assert sorted(queries.token_digests(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), ids in zip(texts.items(), sequences, strict=True)
    )


def test_source_mix_fills_budget(spark, small_dir):
    sizes = {
        i: len(split_words(text))
        for i, text in column(small_dir, "documents", "text").items()
    }
    actual = queries.source_mix(spark, small_dir).collect()
    budget = 1.5 * sum(sizes.values())
    assert {row.doc_id: row.size for row in actual} == sizes
    assert sum({row.source: row.target for row in actual}.values()) == pytest.approx(
        budget
    )
    assert 0 <= budget - sum(row.taken for row in actual) < max(sizes.values())


def test_quality_predictions_match_labels(spark, medium_dir):
    labels = column(medium_dir, "labels", "quality")
    actual = (
        queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed").collect()
    )
    for label in (0, 1):
        assert (
            np.mean([r.kept == label for r in actual if labels.get(r.doc_id) == label])
            > 0.95
        )


def test_toxicity_recall_on_held_out_labels(spark, medium_dir):
    labels = column(medium_dir, "labels", "toxic")
    actual = queries.toxicity_scores(spark, medium_dir).filter("held_out").collect()
    for label, min_recall in ((0, 0.98), (1, 0.7)):
        is_correct = [
            row.predicted == label for row in actual if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall
