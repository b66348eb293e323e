"""Command-line interface. Each subcommand is generated from a job function's signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens import commands
from postlens.ml.export import export_model
from postlens.plans import corpora, extraction, inspection, shrinking, training

COMMANDS: tuple[Callable, ...] = (
    extraction.extract_flagged_posts,
    extraction.extract_verified_posts,
    extraction.archive_to_verified_posts,
    commands.backfill_flagged_posts,
    shrinking.shrink_archive,
    shrinking.refresh_shrunk_archive,
    corpora.flagged_text_corpus,
    corpora.consolidate_corpus,
    corpora.dumps_to_corpus,
    corpora.archive_text_records,
    corpora.resume_text_records,
    corpora.verified_text_corpus,
    corpora.archive_to_verified_corpus,
    inspection.account_creation_report,
    inspection.examine_dataset,
    inspection.describe_archive_slice,
    commands.validate_dumps,
    commands.validate_archive,
    commands.infer_archive_schema,
    training.train_detector,
    commands.raw_to_detector,
    training.line_corpora_to_detector,
    commands.import_model,
    export_model,
    commands.score_posts,
    commands.score_archive,
    commands.follow_archive,
    commands.follow_dumps,
    commands.follow_verified_posts,
    commands.follow_scores,
    commands.follow_hourly_counts,
    commands.follow_account_counts,
    commands.read_hourly_counts,
    commands.read_account_counts,
)
_MAX_DISPLAY_ROWS = 1000
_TABULAR_RESULT_TYPES = (DataFrame, inspection.CreationReport, inspection.DatasetReport)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postlens")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("`", "")
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if signature.return_annotation in _TABULAR_RESULT_TYPES:
            hint = f"instead of printing up to {_MAX_DISPLAY_ROWS} rows"
            subparser.add_argument(
                "--output", help=f"a new Parquet folder for all rows, {hint}"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Configure the master, memory and other settings via ``spark-submit``."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"postlens {job.__name__}")
    _handle_result(
        job(builder.config("spark.ui.enabled", "false").getOrCreate(), **arguments),
        output,
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        default_text = " ".join(default)
        parser.add_argument(
            option, nargs="+", default=default, help=f"default: {default_text}"
        )
    else:
        is_int = int in (parameter.annotation, *typing.get_args(parameter.annotation))
        arg_type = int if is_int else str
        parser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )


def _handle_result(result: object, output: str | None, name: str = "result") -> None:
    """Await a streaming query, write a DataFrame to ``output``, or print a DataFrame or report."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, training.Training):
        _handle_result(result.report, output)
    elif dataclasses.is_dataclass(result):
        for field in dataclasses.fields(result):
            _handle_result(getattr(result, field.name), output, field.name)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(f"{name}: {result}")
