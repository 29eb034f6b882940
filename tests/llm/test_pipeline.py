"""Corpus pipeline tests. The corpus is synthetic, with a nonsense word as its only toxic term."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from quillprint.llm.tables import SCHEMAS
from quillprint.sources.literal import literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
RNG = random.Random(18)
CLEAN_TEXTS = {i: generate_text(RNG, 150) for i in range(100)}
PASSAGE = generate_text(RNG, 60)
TEXTS = {
    **CLEAN_TEXTS,
    **{
        i: f"{generate_text(RNG, 80)} blorf {generate_text(RNG, 20)}"
        for i in range(100, 130)
    },
    **{
        200: CLEAN_TEXTS[0],
        201: apply_random_edits(RNG, CLEAN_TEXTS[1], 2),
        202: CLEAN_TEXTS[2][100:300],
    },
    **{
        300: f"{generate_text(RNG, 90)} ({PASSAGE})",
        301: f"Quoted: [{PASSAGE}] and that is all.",
    },
}


def create_documents_df(spark, rows):
    full_rows = [
        (i, text, None, "only", text and len(text) or None) for i, text in rows
    ]
    return literal_table(spark, full_rows, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [*TEXTS.items(), (5, CLEAN_TEXTS[5]), (400, None), (401, "")]
    create_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    label_rows = [(i, 1, int(i >= 100)) for i in range(30, 120)]
    literal_table(spark, label_rows, SCHEMAS["labels"]).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder, codec):
    actual = corpus_pipeline.run(spark, folder).collect()
    decoded = codec.decode(pa.array([row.token_ids for row in actual])).to_pylist()
    texts = {
        row.doc_id: data.decode() for row, data in zip(actual, decoded, strict=True)
    }
    assert texts == CLEAN_TEXTS | {300: TEXTS[300], 301: "Quoted: [] and that is all."}
    assert set(Counter(row.doc_id for row in actual).values()) == {1, 2}
    assert len(actual) == pytest.approx(1.5 * len(texts), abs=3)
    assert all(row.is_lossless for row in actual)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=len)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, rows):
    base_df = create_documents_df(spark, rows)
    docs_df = with_conflicting_columns(base_df, "score", "size", "removed", "token_ids")
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == base_df.dtypes
        texts = {row.text for row in result_df.collect()}
        assert {text for _, text in rows if text and text.strip()} <= texts
    assert final_stage(spark, docs_df, folder).filter("is_lossless").count() == len(
        rows
    )
