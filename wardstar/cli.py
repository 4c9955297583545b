"""Command-line interface with one subcommand per job and arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardstar import audits, models, plans, reports, streaming
from wardstar.session import build_session
from wardstar.sources.store import Store
from wardstar.sources.tables import Tables, open_tables


def describe_store(store: Store) -> str:
    """List a store's published table paths and unused directories."""
    lines = [f"release {store.release_number}"]
    lines += [
        f"{name}\t{path}" for name in store.table_names for path in store.paths(name)
    ]
    return "\n".join(
        lines + [f"(unused)\t{folder}" for folder in store.unused_folders()]
    )


def compact_store(store: Store, *, max_paths: int = 100) -> str:
    """Compact tables fragmented across many paths by frequent appends and merges."""
    fragmented_tables = [
        name for name in store.table_names if len(store.paths(name)) > max_paths
    ]
    for name in fragmented_tables:
        store.compact(name)
    store.publish()
    return f"compacted: {', '.join(fragmented_tables) or 'nothing'}"


def list_commands() -> list[Callable]:
    packages = (plans, reports, audits, streaming, models)
    jobs = [getattr(package, name) for package in packages for name in package.__all__]
    return [*jobs, describe_store, compact_store]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardstar", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in list_commands():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--master", help="for example local[8]; not needed with spark-submit"
        )
        if get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardstar").setLevel(logging.INFO)

    result = _run_job(options.job, build_session(options.master), vars(options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(result or "done")
    elif options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    converters = {int: int, float: float, date: _day, datetime: datetime.fromisoformat}
    for name, parameter in inspect.signature(job).parameters.items():
        hint = hints[name]
        if hint is SparkSession:
            continue
        is_list = get_origin(hint) is Sequence
        arg_type = (
            get_args(hint)[0] if is_list or get_origin(hint) is UnionType else hint
        )
        converter = converters.get(arg_type, str)
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            subparser.add_argument(name, type=converter)
        elif arg_type is bool:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=converter,
                nargs="*" if is_list else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def _run_job(job: Callable, spark: SparkSession, options: dict[str, Any]) -> Any:
    hints = get_type_hints(job)

    def resolve_argument(name: str) -> Any:
        if hints[name] is SparkSession:
            return spark
        factory = {Store: Store, Tables: open_tables}.get(hints[name])
        return factory(spark, options[name]) if factory else options[name]

    return job(
        **{name: resolve_argument(name) for name in inspect.signature(job).parameters}
    )


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
