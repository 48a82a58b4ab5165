"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries.

Subcommand options and defaults are derived from each job's signature, so they always stay in
sync. A parameter ``<name>_path`` becomes ``--<name>``, and a config dataclass such as ``Pace``
expands to one option per field.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast import __version__, console, plans
from holdfast.jobs import end_to_end, exchange, monitoring, reports, scoring, training
from holdfast.models.trees import IMPURITIES
from holdfast.operators.metrics import METRICS
from holdfast.session import get_or_create_session
from holdfast.sources.tables import overwrite_table
from holdfast.streaming import dashboards
from holdfast.streaming import scoring as stream_scoring
from holdfast.streaming.runner import StopCondition

Job = Callable[..., DataFrame | None]


def run_query(
    spark: SparkSession, name: str, warehouse_path: str, output_path: str | None = None
) -> None:
    """Run a predefined query on a warehouse, preview the result and optionally save it."""
    result = plans.get_queries_by_name()[name](spark, warehouse_path)
    console.show(name, overwrite_table(result, output_path) if output_path else result)


JOBS: dict[str, Job] = {
    "explore": reports.explore_extract,
    "train": training.train_and_compare,
    "train-forest": training.train_forest,
    "train-bayes": training.train_naive_bayes,
    "promote": training.promote_if_better,
    "deploy": training.copy_model,
    "export-model": training.export_model,
    "evaluate": monitoring.report_model_quality,
    "check-feed": monitoring.check_feed,
    "score": scoring.score_table,
    "explain": scoring.explain_table,
    "calibrate": scoring.calibrate_and_score,
    "stream": stream_scoring.score_stream,
    "stream-clean": stream_scoring.clean_stream,
    "stream-archive": stream_scoring.score_to_archive_and_table,
    "stream-alerts": stream_scoring.raise_alerts,
    "stream-hourly": dashboards.keep_hourly_tiers,
    "stream-board": dashboards.keep_risk_board,
    "report": reports.report_high_risk,
    "compact": scoring.compact_scored,
    "merge-risk": scoring.load_current_risk,
    "audit-landing": exchange.audit_landing_folder,
    "load-landing": exchange.load_landing_folder,
    "export-extract": exchange.export_extract,
    "export-deliveries": exchange.export_deliveries,
    "run-all": end_to_end.train_score_report,
    "query": run_query,
}

_HELP = {
    "input_path": "the file or folder to read",
    "output_path": "the folder to write",
    "model_path": "the folder of the deployed model",
    "extract_path": "the labelled extract, as Parquet or CSV with header",
    "checkpoint_path": "the folder in which the stream keeps its progress and state",
    "event_path": "a folder for the monitor's events, as JSON files",
    "finished_path": "a folder outside the input to which scored files are moved",
    "map_path": "the folder for the map from probabilities to observed churn rates",
    "archive_path": "the folder of the CSV archive",
    "table_path": "the folder of the Parquet table",
    "warehouse_path": "the folder with one <table>.parquet per table",
    "name": "the query: %(choices)s",
    "num_trees": "trees in the forest",
    "max_depth": "the most splits from a root to a leaf",
    "impurity": "the measure by which splits are chosen",
    "folds": "folds of the cross-validation",
    "folds_at_once": "folds that are fitted side by side",
    "metric": "the metric that picks the best setting",
    "random_split": "split by row at random instead of by customer",
    "high": "the lowest probability that is high risk",
    "medium": "the lowest probability that is medium risk",
    "fill_with_medians": "fill missing total charges as in training instead of with 0",
    "extra_columns": "input columns, or model_name, to add after the scored ones",
    "console": "show the first rows of each micro-batch",
    "input_format": "the format of the arriving files",
    "output_format": "the format of the written files",
    "trigger_interval": "the time from one micro-batch to the next",
    "files_per_trigger": "the most files in a micro-batch",
    "until": "when the stream ends",
    "top_rows": "the length of the list",
    "top_reasons": "the most reasons to give for a record",
    "rows_per_delivery": "records per file",
}

_FILE_FORMATS = ("csv", "parquet")
_CHOICES = {
    "name": tuple(plans.get_queries_by_name()),
    "impurity": IMPURITIES,
    "metric": METRICS,
    "input_format": _FILE_FORMATS,
    "output_format": _FILE_FORMATS,
    "until": tuple(StopCondition),
}

_REQUIRED = inspect.Parameter.empty


def _get_job_defaults(job: Job) -> dict[str, Any]:
    """Map each job parameter after the SparkSession to its default value or ``_REQUIRED``."""
    _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    kwargs = {"dest": name, "help": _HELP[name], "choices": _CHOICES.get(name)}
    if default is _REQUIRED or default is None:
        kwargs |= {
            "required": default is _REQUIRED,
            "metavar": name.split("_")[-1].upper(),
        }
    else:
        kwargs |= {"default": default, "help": f"{_HELP[name]} (default: %(default)s)"}
        if isinstance(default, bool):
            kwargs["action"] = argparse.BooleanOptionalAction
            del kwargs["choices"]
        elif isinstance(default, tuple):
            kwargs |= {"nargs": "+", "type": type(default[0]) if default else str}
        else:
            kwargs["type"] = type(default)
    parser.add_argument(f"--{name.removesuffix('_path').replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Churn-risk jobs on Apache Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = commands.add_parser(
            command, help=doc.split("\n")[0], description=doc
        )
        for name, default in _get_job_defaults(job).items():
            for option in (
                vars(default) if is_dataclass(default) else {name: default}
            ).items():
                _add_option(subparser, *option)
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed CLI arguments."""

    def get_arg(name: str) -> Any:
        value = getattr(args, name)
        return tuple(value) if isinstance(value, list) else value

    kwargs = {}
    for name, default in _get_job_defaults(JOBS[args.command]).items():
        if is_dataclass(default):
            kwargs[name] = replace(
                default, **{field: get_arg(field) for field in vars(default)}
            )
        else:
            kwargs[name] = get_arg(name)
    return kwargs


def _validate_output_path(args: argparse.Namespace) -> None:
    """Reject an output path if overwriting it would delete the input, model or checkpoint."""
    paths = {
        name: value for name, value in vars(args).items() if name.endswith("_path")
    }
    if output_path := paths.pop("output_path", None):
        for path in filter(None, paths.values()):
            if PurePosixPath(path).is_relative_to(output_path):
                raise ValueError(f"the output path must not contain {path}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        _validate_output_path(args)
        kwargs = get_job_kwargs(args)
        JOBS[args.command](get_or_create_session(f"holdfast {args.command}"), **kwargs)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"holdfast {args.command}: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0
