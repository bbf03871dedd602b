"""Command-line interface. Run with ``python -m starsift <command>`` or through spark-submit."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.check import check_export
from starsift.jobs.clean import profile_and_clean
from starsift.jobs.featurize import featurize
from starsift.jobs.predict import score_with_saved_model
from starsift.jobs.stages import STAGES, run_stages
from starsift.jobs.store import write_cleaned_reviews, write_sorted_by_date
from starsift.jobs.train import tune_and_test
from starsift.operators.sampling import SAMPLE_FRACTION
from starsift.operators.terms import N_SLOTS, english_stop_words
from starsift.session import build_session
from starsift.sources.tables import read_parquet, write_table
from starsift.streaming.catalog import STREAMING_JOBS, Setup

QUERY_MODULES = (
    "files",
    "preparation",
    "steps",
    "profiles",
    "text",
    "features",
    "classifiers",
    "metrics",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``starsift.queries``, keyed by name."""
    modules = [
        importlib.import_module(f"starsift.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_stop_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_parquet(spark, args.stop_words)
        if args.stop_words
        else english_stop_words(spark)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, featurize and train in one go, resuming where an earlier run stopped."""
    paths = (args.manifest, args.base, args.output)
    return run_stages(
        spark, *paths, _load_stop_words(spark, args), args.fraction, args.stop_after
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit, validate and infer the types of a folder of review files in one go."""
    return check_export(spark, args.manifest, args.base, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare a folder of review files with its manifest."""
    return check_export(spark, args.manifest, args.base, args.output, checks=[])


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Divide the lines of review files into typed reviews and a quarantine."""
    return check_export(
        spark, args.manifest, args.base, args.output, checks=["validate"]
    )


def _infer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the type of each column in a folder of review files."""
    return check_export(spark, args.manifest, args.base, args.output, checks=["infer"])


def _sort(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a table of reviews in date order."""
    return write_sorted_by_date(read_parquet(spark, args.reviews), args.output)


def _clean_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a table of reviews and store it."""
    return write_cleaned_reviews(
        read_parquet(spark, args.reviews), args.output, args.by_year
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, profile and clean the review files that a manifest lists."""
    return profile_and_clean(spark, args.manifest, args.base, args.output)


def _featurize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a cleaned table into a feature table."""
    stop_words = _load_stop_words(spark, args)
    return featurize(
        spark, args.cleaned, args.output, stop_words, args.fraction, args.slots
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, train and test the classifier on a feature table."""
    return tune_and_test(spark, args.features, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of reviews with saved encodings and a saved model."""
    reviews = read_parquet(spark, args.reviews)
    stop_words = _load_stop_words(spark, args)
    return score_with_saved_model(
        reviews, stop_words, args.encodings, args.model, args.output
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    result = get_named_queries()[args.name](spark, args.tables)
    return write_table(result, args.output) if args.output else result


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from the files that land in a folder."""
    job = STREAMING_JOBS[args.job]
    config = Setup(
        spark,
        args.landing,
        args.table,
        args.interval,
        _load_stop_words(spark, args),
        reviews=read_parquet(spark, args.reviews) if args.reviews else None,
        weights=read_parquet(spark, args.weights) if args.weights else None,
    )
    job.start(config).awaitTermination()
    return job.read(spark, args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument("--log-level", default="WARN", help="how much Spark logs")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option, help_text in path_options.items():
            sub.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return sub

    export_options = {
        "manifest": "CSV file with a FileName column",
        "base": "folder of the review files",
    }
    output_help = "folder for the results; must not exist"
    run = add_command(
        "run",
        _run,
        **export_options,
        output="folder for all stages; reuse it to resume",
    )
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    add_command("check", _check, **export_options, output=output_help)
    add_command("audit", _audit, **export_options, output=output_help)
    add_command("validate", _validate, **export_options, output=output_help)
    add_command("infer", _infer, **export_options, output=output_help)
    add_command("clean", _clean, **export_options, output=output_help)
    table_options = {"reviews": "Parquet table of reviews", "output": output_help}
    add_command("sort", _sort, **table_options)
    clean_table = add_command("clean-table", _clean_table, **table_options)
    clean_table.add_argument(
        "--by-year", action="store_true", help="make a subfolder per year"
    )
    features = add_command(
        "featurize", _featurize, cleaned="cleaned table", output=output_help
    )
    features.add_argument(
        "--slots", type=int, default=N_SLOTS, help="width of the text vector"
    )
    add_command("train", _train, features="feature table", output=output_help)
    score = add_command(
        "score",
        _score,
        reviews="Parquet table of reviews",
        encodings="encodings that featurize saved",
        model="model that train saved",
        output=output_help,
    )
    query = add_command(
        "query", _query, tables="folder with one <name>.parquet per table"
    )
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--output", metavar="PATH", help="store the whole result here")
    stream = add_command(
        "stream",
        _stream,
        landing="folder that files land in",
        table="reuse it to resume",
    )
    stream.add_argument(
        "job", choices=STREAMING_JOBS, metavar="JOB", help="%(choices)s"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every so often: "5 minutes"'
    )
    stream.add_argument(
        "--reviews", metavar="PATH", help="archive that upsert or idf starts from"
    )
    stream.add_argument(
        "--weights", metavar="PATH", help="table of weights that score applies"
    )

    for sub in (run, features):
        sub.add_argument(
            "--fraction", type=float, default=SAMPLE_FRACTION, help="share to sample"
        )
    for sub in (run, features, score, stream):
        sub.add_argument(
            "--stop-words", metavar="PATH", help="Parquet table with a word column"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, {"spark.log.level": args.log_level}
    )
    args.handler(spark, args).show(truncate=80)
