"""Clinical risk models on Spark: ingest, profile, train, score and monitor."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import RiskloomError, SettingsError
from riskloom.models.package import SERVED_VERSION, ModelPackage
from riskloom.operators.validation import Rule, collect_catalog_rules
from riskloom.plans.index import discover_queries
from riskloom.plans.ingestion.job import run_ingestion
from riskloom.plans.monitoring.job import run_metrics_snapshot
from riskloom.plans.profiling.job import run_csv_profile, run_profile
from riskloom.plans.scoring.chain import run_pipeline
from riskloom.plans.scoring.job import run_batch_scoring, run_single_scoring
from riskloom.plans.training import jobs
from riskloom.plans.training.retraining import run_retraining
from riskloom.settings import DEFAULT_SETTINGS, SMALL_GRIDS, TrainingSettings
from riskloom.sources.formats import publish_parquet
from riskloom.sources.landing import read_landed_files
from riskloom.sources.tables import read_table_at

Arguments = argparse.Namespace
# cleanCheckpoints lets Spark delete intermediate checkpoints once they are no longer referenced.
SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def _read_input_lines(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.lines:
        return read_table_at(spark, arguments.lines, "landed_lines")
    return read_landed_files(spark, arguments.files, arguments.source)


def _read_requests(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_table_at(spark, arguments.requests, "score_requests")


def _load_rules(spark: SparkSession, arguments: Arguments) -> list[Rule]:
    return collect_catalog_rules(
        read_table_at(spark, arguments.catalog, "feature_catalog")
    )


def _load_model_package(spark: SparkSession, arguments: Arguments) -> ModelPackage:
    if arguments.model:
        return ModelPackage.load(spark, arguments.model)
    return ModelPackage.from_terms(
        read_table_at(spark, arguments.terms, "model_terms"), arguments.version
    )


def _load_training_settings(arguments: Arguments) -> TrainingSettings:
    return (
        _parse_setting(arguments.defaults, arguments.settings)
        if arguments.settings
        else arguments.defaults
    )


def _handle_ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return run_ingestion(_read_input_lines(spark, arguments), arguments.output)


def _handle_profile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    descriptions = {
        rule.feature: rule.description for rule in _load_rules(spark, arguments)
    }
    return run_profile(spark, arguments.processed, descriptions, arguments.output)


def _handle_profile_csv(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return run_csv_profile(spark, arguments.csv, arguments.label, arguments.output)


def _handle_retrain(spark: SparkSession, arguments: Arguments) -> DataFrame:
    exams = read_table_at(spark, arguments.exams, "exams")
    cohort = read_table_at(spark, arguments.cohort, "cohort")
    return run_retraining(
        exams, cohort, _load_model_package(spark, arguments), arguments.output
    )


def _handle_train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return arguments.job(
        spark, arguments.processed, arguments.output, _load_training_settings(arguments)
    )


def _handle_score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    package = _load_model_package(spark, arguments)
    return arguments.job(
        _read_requests(spark, arguments),
        _load_rules(spark, arguments),
        package,
        arguments.output,
    )


def _handle_metrics(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return run_metrics_snapshot(
        read_table_at(spark, arguments.access_log, "access_log"), arguments.output
    )


def _handle_chain(spark: SparkSession, arguments: Arguments) -> DataFrame:
    inputs = (
        _read_input_lines(spark, arguments),
        _read_requests(spark, arguments),
        _load_rules(spark, arguments),
    )
    return run_pipeline(
        *inputs,
        arguments.output,
        _load_training_settings(arguments),
        resume=not arguments.restart,
    )


def _handle_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    query = discover_queries()[arguments.name]
    defaults = _get_query_defaults(query)
    overrides = {"output_dir": arguments.output} if "output_dir" in defaults else {}
    for name, _, raw_value in (setting.partition("=") for setting in arguments.set):
        if name not in defaults:
            raise SettingsError(f"{arguments.name} has no setting {name}.")
        overrides[name] = _parse_setting(defaults[name], raw_value)
    return publish_parquet(
        query(spark, arguments.data, **overrides), f"{arguments.output}/result"
    )


def _get_query_defaults(query: Callable) -> dict[str, Any]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_setting(default: Any, raw_value: str) -> Any:
    """Parse a setting as the type of ``default``. Tuples are comma-separated; training settings take a TOML path."""
    try:
        if isinstance(default, TrainingSettings):
            return default.updated_from_toml(
                Path(raw_value).read_text(encoding="utf-8")
            )
        if isinstance(default, tuple):
            return tuple(filter(None, raw_value.split(",")))
        return raw_value if default is None else type(default)(raw_value)
    except (OSError, ValueError) as error:
        raise SettingsError(str(error)) from error


def _add_input_file_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--files", help="headerless comma-separated files, in one folder per clinic"
    )
    group.add_argument("--lines", help="a landed_lines table")
    parser.add_argument(
        "--source", help="the clinic of all --files, instead of their folder's name"
    )


def _add_processed_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--processed", required=True, help="a processed table as CSV with a header"
    )


def _add_catalog_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--catalog", required=True, help="a feature_catalog table")


def _add_request_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--requests", required=True, help="a score_requests table")


def _add_model_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--model",
        help="a package that a training job published, such as OUTPUT/best_model",
    )
    group.add_argument("--terms", help="a model_terms table")
    parser.add_argument(
        "--version", default=SERVED_VERSION, help="the version to take from --terms"
    )


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--settings", help="a TOML file with features, grids, folds, test share or seed"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, with one subcommand per job plus ``query`` and ``list``."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        summary: str,
        handler: Callable,
        arg_builders: Sequence[Callable] = (),
        **parser_defaults,
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for add_args in arg_builders:
            add_args(subparser)
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder in which the outputs are published",
        )
        subparser.set_defaults(run=handler, **parser_defaults)
        return subparser

    add_command(
        "ingest", "parse and clean landed files", _handle_ingest, [_add_input_file_args]
    )
    add_command(
        "profile",
        "analyse a processed table",
        _handle_profile,
        [_add_processed_args, _add_catalog_args],
    )
    for name, summary, job, defaults in [
        (
            "train",
            "tune both models and publish the better one",
            jobs.run_model_selection,
            DEFAULT_SETTINGS,
        ),
        (
            "train-untuned",
            "compare both models at their defaults",
            jobs.run_untuned_models,
            DEFAULT_SETTINGS,
        ),
        (
            "train-quick",
            "train one fixed forest",
            jobs.run_quick_forest,
            jobs.QUICK_SETTINGS,
        ),
    ]:
        add_command(
            name,
            summary,
            _handle_train,
            [_add_processed_args, _add_settings_args],
            job=job,
            defaults=defaults,
        )
    for mode, job in [("single", run_single_scoring), ("batch", run_batch_scoring)]:
        arg_builders = [_add_request_args, _add_catalog_args, _add_model_args]
        add_command(
            f"score-{mode}",
            f"answer the {mode} requests",
            _handle_score,
            arg_builders,
            job=job,
        )

    profile_csv = add_command(
        "profile-csv",
        "describe and correlate the numeric columns of any CSV",
        _handle_profile_csv,
    )
    profile_csv.add_argument(
        "--csv", required=True, help="a CSV file or folder with a header"
    )
    profile_csv.add_argument(
        "--label", required=True, help="the column with which all others are correlated"
    )
    retrain = add_command(
        "retrain",
        "train on new exams and replace the served model if beaten",
        _handle_retrain,
        [_add_model_args],
    )
    retrain.add_argument("--exams", required=True, help="an exams table to train on")
    retrain.add_argument("--cohort", required=True, help="a cohort table to test on")
    metrics = add_command(
        "metrics", "publish request counters and latency histograms", _handle_metrics
    )
    metrics.add_argument("--access-log", required=True, help="an access_log table")
    arg_builders = [
        _add_input_file_args,
        _add_request_args,
        _add_catalog_args,
        _add_settings_args,
    ]
    chain = add_command(
        "chain",
        "ingest, train and score; resumes after a stop",
        _handle_chain,
        arg_builders,
        defaults=SMALL_GRIDS,
    )
    chain.add_argument(
        "--restart",
        action="store_true",
        help="begin anew even if the last run is unfinished",
    )
    query = add_command(
        "query", "run any query and publish its rows as OUTPUT/result", _handle_query
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the query's settings",
    )
    subparsers.add_parser("list", help="show every query with its purpose and settings")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            settings = ", ".join(
                setting
                for setting in _get_query_defaults(query)
                if setting != "output_dir"
            )
            print(
                f"{name}: {inspect.getdoc(query).splitlines()[0]}"
                + (f" [{settings}]" if settings else "")
            )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    session_builder = SparkSession.builder.appName(
        f"riskloom {arguments.command}"
    ).config(map=SESSION_SETTINGS)
    try:
        arguments.run(session_builder.getOrCreate(), arguments).show(truncate=40)
    except (RiskloomError, AnalysisException) as error:
        print(f"riskloom {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0
