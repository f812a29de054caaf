"""Command-line interface: ``docfolio JOB --parameter value ...``, with one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterable, Sequence
from typing import Any, get_args

from docfolio.jobs import Job, all_jobs
from docfolio.session import session_builder
from docfolio.sources.database import Database
from docfolio.warehouse.loaded import Loaded
from docfolio.warehouse.store import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, optionally publish its result, and show the first rows."""
    jobs = all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    publish_to = options.pop("publish_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docfolio").setLevel(logging.INFO)
    spark = session_builder(f"docfolio {job_name}").getOrCreate()
    if "source" in options:
        path = options["source"]
        fmt = options.pop("source_format")
        options["source"] = (
            Loaded(Warehouse(spark, path))
            if fmt == "warehouse"
            else Database(spark, path, fmt)
        )
    result = jobs[job_name](spark, **options)
    if publish_to:
        result = Warehouse(spark, publish_to).publish(job_name, result)
    result.show(num_rows, truncate=120)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docfolio", description="Load document collections and analyse them."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--publish-to", help="a warehouse in which to publish the result as CSV"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    accepted_types = (parameter.annotation, *get_args(parameter.annotation))
    if bool in accepted_types:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif Sequence[str] in accepted_types or Iterable[str] in accepted_types:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": str if str in accepted_types else _parse_json_or_text}
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=is_required,
        default=argparse.SUPPRESS,
        help=(
            None
            if is_required or parameter.default is None
            else f"default: {parameter.default}"
        ),
        **kwargs,
    )
    if parameter.name == "source":
        parser.add_argument(
            "--source-format",
            default="parquet",
            help="a Spark file format, or warehouse",
        )


def _parse_json_or_text(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        return text
