"""End-to-end batch jobs, run on the input data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.jobs.audit import run_label_audit
from quillprint.jobs.classification import (
    run_classifiers,
    run_ngram_regressions,
    run_tree_trial,
)
from quillprint.jobs.comparison import run_model_comparison
from quillprint.jobs.components import run_component_export, run_component_sweep
from quillprint.jobs.ingest import run_corpus_ingest
from quillprint.jobs.maintenance import CorpusStore, WordCountStore
from quillprint.jobs.options import JobOptions
from quillprint.jobs.refresh import run_model_refresh
from quillprint.jobs.study import run_corpus_study
from quillprint.jobs.works import run_work_holdout
from quillprint.plans import inputs
from quillprint.plans.corpus import ENCODING_PROBE_SQL
from quillprint.plans.sql_parts import AUTHOR_EXPR, WORDS_EXPR, csv_records_cte
from quillprint.runtime.workspace import new_scratch_path
from quillprint.sources.component_csv import standard_sets
from quillprint.sources.tables import read_table, table_path


def normalized_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train a regression on L2-normalized term counts and log its accuracy."""
    options = _job_options(spark, data_dir)
    run = run_classifiers(
        spark, *_job_paths(spark, data_dir), options, unit_length=True
    )
    return run.accuracy().drop("model")


def count_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression on raw term counts and log its accuracy."""
    run = run_classifiers(
        spark, *_job_paths(spark, data_dir), _job_options(spark, data_dir)
    )
    return run.accuracy().drop("model")


def tree_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a depth-30 decision tree, log it with term names, and save its feature usage counts."""
    options = _job_options(spark, data_dir)
    run = run_classifiers(
        spark, *_job_paths(spark, data_dir), options, regression=False, tree=True
    )
    return run.tree_summary()


def tree_test_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the tree job: show its rules, accuracy and most used terms without writing output."""
    return run_tree_trial(
        spark, table_path(data_dir, "corpus_files"), _job_options(spark, data_dir)
    )


def work_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out entire source files from training and evaluate the classifier per file."""
    return run_work_holdout(
        spark, *_job_paths(spark, data_dir), _job_options(spark, data_dir)
    )


def label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine passages that are likely mislabelled and keep the rest for training."""
    return run_label_audit(
        inputs.passages(spark, data_dir), new_scratch_path(spark, "job")
    )


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, retrain, and publish the new model if it outperforms the stored one."""
    corpus = inputs.passages(spark, data_dir)
    feed = read_table(spark, data_dir, "passage_feed")
    current_model = inputs.load_linear_model(spark, data_dir)
    return run_model_refresh(
        corpus, feed, current_model, new_scratch_path(spark, "job")
    )


def regression_and_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a regression and a deep tree on the same train/test split, with one ordered log."""
    options = _job_options(spark, data_dir)
    return run_classifiers(
        spark, *_job_paths(spark, data_dir), options, tree=True
    ).accuracy()


def ngram_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate regressions on bigram counts and on trigram counts."""
    return run_ngram_regressions(
        spark, *_job_paths(spark, data_dir), _job_options(spark, data_dir)
    )


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy and elapsed time of five model configurations."""
    return run_model_comparison(
        spark, *_job_paths(spark, data_dir), _job_options(spark, data_dir)
    )


def corpus_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus, fit a ridge model on all of it, and write model explanation tables."""
    return run_corpus_study(spark, *_job_paths(spark, data_dir))


def component_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven component tables from the corpus and write them as CSV."""
    return run_component_export(
        spark, *_job_paths(spark, data_dir), _job_options(spark, data_dir)
    )


def component_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score a regression on each of the seven precomputed component tables."""
    component_sets = standard_sets(table_path(data_dir, "component_lines"))
    return run_component_sweep(spark, component_sets, new_scratch_path(spark, "job"))


def corpus_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files into a typed table and quarantine invalid records."""
    return run_corpus_ingest(spark, *_job_paths(spark, data_dir))


CORPUS_INGEST_JOB_SQL = f"""
WITH {csv_records_cte(prefer_utf8=True)},
judged AS (SELECT *, n_fields = 2 AND author IS NOT NULL AS loaded FROM records)
SELECT file_id, encoding, count(loaded) AS n_records, count(*) FILTER (loaded) AS n_loaded,
       count(*) FILTER (NOT loaded) AS n_quarantined,
       coalesce(sum(length(text)) FILTER (loaded), 0)::BIGINT AS n_chars
FROM ({ENCODING_PROBE_SQL}) LEFT JOIN judged USING (file_id) GROUP BY file_id, encoding"""


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected passages into a persisted copy of the corpus."""
    store = CorpusStore(
        new_scratch_path(spark, "corpus"), read_table(spark, data_dir, "passages")
    )
    return store.upsert(read_table(spark, data_dir, "passage_feed"))


CORPUS_UPSERT_SQL = f"""
SELECT passage_id, text, {AUTHOR_EXPR} AS author,
       if(passage_id IN (SELECT passage_id FROM passages), 'updated', 'inserted') AS origin
FROM passage_feed
QUALIFY row_number() OVER (
    PARTITION BY passage_id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) = 1
UNION ALL
SELECT passage_id, text, author, 'kept' FROM passages ANTI JOIN passage_feed USING (passage_id)"""


def term_frequency_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus's word counts and update them from the feed."""
    store = WordCountStore(
        new_scratch_path(spark, "word-counts"), inputs.passages(spark, data_dir)
    )
    counts = store.refresh(read_table(spark, data_dir, "passage_feed"))
    return counts.withColumnRenamed("term", "word")


TERM_FREQUENCY_REFRESH_SQL = f"""
SELECT word, count(*) FILTER (NOT merged) AS frequency_before,
       count(*) FILTER (merged) AS frequency_after
FROM (SELECT unnest({WORDS_EXPR}) AS word, false AS merged FROM passages
      UNION ALL
      SELECT unnest({WORDS_EXPR}), true FROM ({CORPUS_UPSERT_SQL}))
GROUP BY word"""


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "corpus_files"), new_scratch_path(spark, "job")


def _job_options(spark: SparkSession, data_dir: str) -> JobOptions:
    return JobOptions(stop_words=inputs.load_stop_words(spark, data_dir))
