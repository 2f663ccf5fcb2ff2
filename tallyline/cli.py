"""Command-line interface. Each file job is a subcommand whose arguments mirror the parameters of its entry point."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyline import catalog
from tallyline.session import build_session
from tallyline.sources.writers import write_table
from tallyline.workspace import log_metrics


def run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> dict:
    """Run a ready-made query on the tables of a data folder and write its result as Parquet."""
    queries = catalog.queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return log_metrics(
        name, rows=write_table(queries[name](spark, data_dir), output_path).count()
    )


def word_and_count(text: str) -> tuple[str, int]:
    """Parse an argument of the form WORD=COUNT."""
    word, _, count = text.rpartition("=")
    return word, int(count)


# Maps type annotations to argparse options. Any other type is parsed as a single string.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    list[str]: {"nargs": "+"},
    list[tuple[str, int]]
    | None: {"nargs": "*", "type": word_and_count, "metavar": "WORD=COUNT"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected `job` and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Run a job and print its figures as JSON."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in {**catalog.file_jobs(), "query": run_query}.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., dict]
) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its metrics as JSON."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    job = arguments.pop("job")
    print(json.dumps(job(build_session(), **arguments), ensure_ascii=False))
