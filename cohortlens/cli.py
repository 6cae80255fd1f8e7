"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortlens import plans, streaming
from cohortlens.session import build_session
from cohortlens.sources.storage import Workspace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``plans`` and ``streaming`` functions taking ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_exported = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_exported and leading_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="cohortlens")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="the folder for the job's outputs and its table 'result'"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="an option of the job; the value is JSON or plain text",
    )
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    job, options = jobs[args.job], dict(args.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} has no option {unknown_options}; it takes {valid_options}"
        )
    if args.output and "output_dir" in valid_options:
        options["output_dir"] = args.output
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df = Workspace(spark, args.output).save("result", result_df)
    result_df.show(truncate=40)


def _option(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
