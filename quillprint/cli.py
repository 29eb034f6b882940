"""The command line: ``python -m quillprint <command> ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quillprint.jobs.attribution import run_attribution, run_batch_prediction
from quillprint.jobs.audit import run_label_audit
from quillprint.jobs.classification import run_classifiers, run_ngram_regressions
from quillprint.jobs.comparison import run_model_comparison
from quillprint.jobs.components import run_component_export, run_component_sweep
from quillprint.jobs.ingest import run_corpus_ingest
from quillprint.jobs.maintenance import CorpusStore, WordCountStore
from quillprint.jobs.options import JobOptions
from quillprint.jobs.refresh import run_model_refresh
from quillprint.jobs.study import run_corpus_study
from quillprint.jobs.works import run_work_holdout
from quillprint.models.attributor import Attributor
from quillprint.operators.sampling import SEED, TRIAL_FRACTION
from quillprint.operators.tree_rules import MAX_DEPTH
from quillprint.operators.vocabulary import MAX_TERMS
from quillprint.plans import named_queries
from quillprint.runtime.parallel import repartition_if_skewed
from quillprint.runtime.session import create_session
from quillprint.sources.component_csv import ComponentSet, standard_sets
from quillprint.sources.tables import read_path, read_stop_words
from quillprint.streaming import feed
from quillprint.streaming.batches import Inbox
from quillprint.streaming.files import ingest_files

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_MAX_DISPLAY_ROWS = 20
_STREAM_NAMES = ("files", "classes", "words", "accuracy", "attribution")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    args.command(create_session(), args).show(_MAX_DISPLAY_ROWS, truncate=60)


def _classify(spark: SparkSession, args: Arguments) -> DataFrame:
    """train a regression or a tree on a CSV corpus, and log test and train accuracy"""
    run = run_classifiers(
        spark,
        args.input,
        args.output,
        _build_job_options(spark, args),
        regression=args.regression,
        tree=args.tree,
        unit_length=args.unit_length,
        max_depth=args.max_depth,
        test_mode=args.test,
    )
    if args.test and args.tree:
        run.show_tree()
    return run.accuracy()


def _hold_out_works(spark: SparkSession, args: Arguments) -> DataFrame:
    """test the main classifier on whole CSV files that it has not seen"""
    return run_work_holdout(
        spark, args.input, args.output, _build_job_options(spark, args)
    )


def _ngrams(spark: SparkSession, args: Arguments) -> DataFrame:
    """train one regression per n-gram order on a CSV corpus"""
    options = _build_job_options(spark, args)
    return run_ngram_regressions(
        spark, args.input, args.output, options, orders=args.orders, test_mode=args.test
    )


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """set five model configurations side by side on a CSV corpus"""
    return run_model_comparison(
        spark, args.input, args.output, _build_job_options(spark, args)
    )


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """profile a CSV corpus, and find the words that mark each author"""
    return run_corpus_study(
        spark, args.input, args.output, _build_job_options(spark, args)
    )


def _export_components(spark: SparkSession, args: Arguments) -> DataFrame:
    """write the seven component tables of a CSV corpus"""
    return run_component_export(
        spark, args.input, args.output, _build_job_options(spark, args)
    )


def _sweep_components(spark: SparkSession, args: Arguments) -> DataFrame:
    """score a regression on each component table"""
    named = [
        ComponentSet(int(n), int(k), f"{args.input}/{name}") for n, k, name in args.set
    ]
    return run_component_sweep(spark, named or standard_sets(args.input), args.output)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """load CSV files into a typed table, and set bad records aside"""
    return run_corpus_ingest(spark, args.input, args.output)


def _attribute(spark: SparkSession, args: Arguments) -> DataFrame:
    """name an author for each row of a passage table, with a new or a saved model"""
    corpus = _read_passages(spark, args)
    if args.model:
        return run_batch_prediction(
            corpus, Attributor.load(spark, args.model), args.output
        )
    options = _build_job_options(spark, args)
    return run_attribution(
        options.sampled(corpus), options.features(unit_length=True), args.output
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """set the rows of a passage table aside whose filed author is unlikely"""
    return run_label_audit(_read_passages(spark, args), args.output)


def _refresh_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """retrain on a passage table and its feed, and publish the better of two models"""
    terms = read_path(spark, args.terms, "linear_terms")
    stored = Attributor.on_word_counts(
        terms, read_path(spark, args.classes, "linear_classes")
    )
    corrections = read_path(spark, args.feed, "passage_feed")
    return run_model_refresh(
        _read_passages(spark, args), corrections, stored, args.output
    )


def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """merge a feed into a stored copy of a passage table"""
    store = CorpusStore(args.output, _read_passages(spark, args))
    return store.upsert(read_path(spark, args.feed, "passage_feed"))


def _refresh_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """bring the stored word counts of a passage table up to date with a feed"""
    store = WordCountStore(args.output, _read_passages(spark, args))
    return store.refresh(read_path(spark, args.feed, "passage_feed"))


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """process the files that have arrived in a folder since the last run"""
    inbox = Inbox(args.input, args.files_per_batch, args.poll_seconds)
    if args.job == "files":
        return ingest_files(spark, inbox, args.output)
    if args.job == "classes":
        return feed.count_daily_classes(spark, inbox, args.output)
    if not args.model:
        raise SystemExit(f"The stream {args.job} needs --model.")

    model = Attributor.load(spark, args.model)
    if args.job == "words":
        return feed.count_words(spark, inbox, args.output, model.terms)
    if args.job == "accuracy":
        return feed.track_daily_accuracy(spark, inbox, args.output, model)
    return feed.attribute_deliveries(spark, inbox, args.output, model)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a ready-made query on a data folder"""
    result = named_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_job_options(spark: SparkSession, args: Arguments) -> JobOptions:
    stop_words = read_stop_words(spark, args.stop_words) if args.stop_words else None
    return JobOptions(stop_words, args.max_terms, args.seed, args.sample)


def _read_passages(spark: SparkSession, args: Arguments) -> DataFrame:
    return repartition_if_skewed(read_path(spark, args.input, "passages"), "passage_id")


def _build_parser() -> argparse.ArgumentParser:
    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument("input", help="file, folder or Parquet table to read")
    folders.add_argument("output", help="folder for the results")

    text = argparse.ArgumentParser(add_help=False, parents=[folders])
    text.add_argument(
        "--stop-words", metavar="PATH", help="instead of the English stop list"
    )
    text.add_argument(
        "--max-terms", type=int, default=MAX_TERMS, help="cap on the vocabulary"
    )
    text.add_argument("--seed", type=int, default=SEED)
    text.add_argument(
        "--sample",
        type=float,
        nargs="?",
        const=TRIAL_FRACTION,
        metavar="SHARE",
        help="trial run",
    )

    parser = argparse.ArgumentParser(
        prog="quillprint", description="Authorship attribution."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, parents=list(parents), help=command.__doc__)
        added.set_defaults(command=command)
        return added

    classify = add(_classify, text)
    ngrams = add(_ngrams, text)
    classify.add_argument(
        "--regression", action=argparse.BooleanOptionalAction, default=True
    )
    classify.add_argument("--tree", action="store_true", help="grow a decision tree")
    classify.add_argument("--max-depth", type=int, default=MAX_DEPTH)
    classify.add_argument(
        "--unit-length", action="store_true", help="scale counts to length 1"
    )
    ngrams.add_argument("--orders", type=int, nargs="+", default=[2, 3])
    for job in (classify, ngrams):
        job.add_argument("--test", action="store_true", help="write nothing")

    for command in (_hold_out_works, _compare, _study, _export_components):
        add(command, text)
    add(_sweep_components, folders).add_argument(
        "--set", nargs=3, action="append", default=[], metavar=("NGRAM", "K", "FILE")
    )
    add(_ingest, folders)
    add(_audit, folders)
    add(_attribute, text).add_argument("--model", metavar="PATH", help="a saved model")
    for command in (_upsert, _refresh_counts):
        add(command, folders).add_argument("--feed", metavar="PATH", required=True)
    refresh = add(_refresh_model, folders)
    for table in ("--feed", "--terms", "--classes"):
        refresh.add_argument(table, metavar="PATH", required=True)

    stream = add(_stream, folders)
    stream.add_argument("--job", choices=_STREAM_NAMES, required=True)
    stream.add_argument("--model", metavar="PATH", help="a saved model")
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    stream.add_argument(
        "--poll-seconds", type=int, help="keep running, and look this often"
    )

    query = add(_query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument(
        "--output", metavar="PATH", help="new folder for the whole result"
    )
    return parser
