"""Predefined queries over a training data directory, each a function of ``(spark, data_dir)``.

Each query applies one operator to all documents and returns one row per document, with digests in
place of large outputs. A ``*_SQL`` constant is the equivalent DuckDB query; tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.llm.bpe import BytePairCodec, encode_and_decode
from quillprint.llm.jaccard_join import jaccard_join
from quillprint.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from quillprint.llm.quality import fit_quality_model
from quillprint.llm.rule_statistics import with_statistics
from quillprint.llm.suffix_dedup import remove_repeated_substrings
from quillprint.llm.support.pretokens import resolve_tokenizer_path
from quillprint.llm.support.scratch import keep
from quillprint.llm.tables import read_table
from quillprint.llm.token_counts import TokenCounter, count_tokens
from quillprint.llm.toxicity import fit_toxicity_model
from quillprint.runtime.parallel import repartition_if_few_splits

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Default mix: weights are assigned to sources round-robin, and the budget is 1.5x the corpus size.
WEIGHT_CYCLE = (5, 2, 1)
BUDGET_RATIO = 1.5


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed a 512-token context window."""
    counter = TokenCounter(resolve_tokenizer_path(COUNTING_VOCABULARY))
    counts_df = count_tokens(
        _read_repartitioned_texts(spark, data_dir), counter, limit=512
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix samples from each document, in at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(
        doc_sizes, assign_cyclic_weights(docs, WEIGHT_CYCLE), BUDGET_RATIO, max_epochs=2
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    stats_df = keep(
        with_statistics(_read_repartitioned_texts(spark, data_dir)).drop("text")
    )
    scored = fit_quality_model(stats_df, read_table(spark, data_dir, "labels")).judge(
        stats_df
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(ENCODING_VOCABULARY))
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(_read_repartitioned_texts(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    joined = jaccard_join(_read_texts(spark, data_dir), n=3, threshold=0.9)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 2, 1) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.size + b.size - n)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the removal of 50-byte substrings that occur in earlier documents."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_substrings(
        _read_texts(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = fit_toxicity_model(_read_texts(spark, data_dir), train_labels)
    nearest = F.get("evidence", 0)
    return model.score(
        _read_repartitioned_texts(spark, data_dir), threshold=0.7
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        nearest["example_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _read_texts(spark, data_dir)
    return repartition_if_few_splits(texts, texts, "doc_id")
