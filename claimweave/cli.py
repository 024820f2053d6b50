"""Run any job from the command line: ``python -m claimweave JOB --data FOLDER [name=value ...]``."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from claimweave import Dataset, Warehouse, build_session, plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return batch and streaming jobs by name: public functions that take (spark, source) and return a DataFrame."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                takes_source = list(signature.parameters)[:2] == ["spark", "source"]
                if (
                    takes_source
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = jobs()
    parser = _build_parser(available_jobs)
    args = parser.parse_intermixed_args(argv)
    job = available_jobs[args.job]
    parameters = inspect.signature(job).parameters
    options = {}
    for option in args.options:
        name, _, value = option.partition("=")
        if name not in list(parameters)[2:]:
            parser.error(
                f"{args.job} has no option {name}; it takes: {', '.join(list(parameters)[2:])}"
            )
        options[name] = (
            value
            if parameters[name].annotation.startswith("str")
            else _parse_literal(value)
        )

    spark = build_session(args.master)
    source = args.data or Dataset.from_catalog(spark, args.schema, args.catalog)
    output = Warehouse(spark, args.output, args.catalog) if args.output else None
    if "output" in parameters:
        options["output"] = output
    result_df = job(spark, source, **options)
    if output:
        result_df = output.replace(f"{args.job}_result", result_df)
    result_df.show(args.rows, truncate=80)


def _build_parser(available_jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in available_jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="claimweave",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="JOB")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="options of the job, such as max_depth=2",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder that holds the input as <table>.parquet"
    )
    source_group.add_argument(
        "--schema", help="catalog schema that holds the input tables"
    )
    parser.add_argument(
        "--catalog", help="catalog of --schema and --output; the current one by default"
    )
    parser.add_argument(
        "--output",
        help="catalog schema for the job's tables and for table <JOB>_result",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    return parser


def _parse_literal(value: str) -> object:
    try:
        return ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return value
