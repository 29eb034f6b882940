"""Pipeline from raw documents to token sequences: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory.
All but the last return the columns of ``documents`` and drop any others. Every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.llm.bpe import BytePairCodec, encode_and_decode
from quillprint.llm.jaccard_join import drop_near_duplicates
from quillprint.llm.mixing import (
    assign_cyclic_weights,
    explode_mix_plan,
    plan_mix,
    word_count,
)
from quillprint.llm.queries import BUDGET_RATIO, ENCODING_VOCABULARY, WEIGHT_CYCLE
from quillprint.llm.suffix_dedup import remove_repeated_substrings
from quillprint.llm.support.pretokens import resolve_tokenizer_path
from quillprint.llm.support.scratch import ScratchSpace, keep
from quillprint.llm.tables import read_table
from quillprint.llm.toxicity import fit_toxicity_model

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on ``sf_dir`` flags as toxic. Null scores as empty."""
    model = fit_toxicity_model(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return (
        model.score(docs.select(*COLUMNS))
        .filter(F.col("predicted") == 0)
        .select(*COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of exact or near duplicates. Blank texts are retained."""
    return drop_near_duplicates(docs.select(*COLUMNS), n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document, and drop documents left blank as a result.

    Documents with nothing removed, including null and empty ones, pass through unchanged.
    """
    deduped_df = remove_repeated_substrings(docs.select(*COLUMNS), min_bytes=50)
    is_unchanged = F.size("removed") == 0
    kept_text = F.col("kept_text")
    updates = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(kept_text),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(kept_text)
        ),
    }
    return (
        deduped_df.filter(is_unchanged | kept_text.rlike(r"\S"))
        .withColumns(updates)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard source mix, dropping those without words."""
    sized_df = docs.select(*COLUMNS, word_count("text").alias("size"))
    plan = plan_mix(
        sized_df, assign_cyclic_weights(docs, WEIGHT_CYCLE), BUDGET_RATIO, max_epochs=2
    )
    return explode_mix_plan(plan).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag lossless round trips. Null text has no tokens."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(ENCODING_VOCABULARY))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encode_and_decode(docs.select(*COLUMNS), codec).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        previous_outputs: list[DataFrame] = []
        for _, stage in STAGES[:-1]:
            docs = scratch.write(stage(spark, docs, sf_dir))
            scratch.drop(*previous_outputs)
            previous_outputs = [docs]
        _, final_stage = STAGES[-1]
        return keep(final_stage(spark, docs, sf_dir))
