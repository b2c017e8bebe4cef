"""Run one of the ready-made jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rowlog.plans import (
    batch_logs,
    changelogs,
    formats,
    monitoring,
    sizing,
    stream_changelogs,
    stream_logs,
)
from rowlog.session import local_session

_MODULES = (
    batch_logs,
    formats,
    stream_logs,
    changelogs,
    stream_changelogs,
    monitoring,
    sizing,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` (default: :mod:`rowlog.plans`), keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    arguments = vars(_build_parser(modules).parse_args(argv))
    job, cores, result_dir = (
        arguments.pop(name) for name in ("job", "local", "result_dir")
    )
    if cores:
        spark = local_session(cores)
    else:
        spark = SparkSession.builder.appName(f"rowlog {job.__name__}").getOrCreate()
    result = job(spark, **arguments)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=100)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("data_dir", help="the folder that holds <table>.parquet")
    shared.add_argument(
        "--result-dir", help="write the result here instead of showing its start"
    )
    shared.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    parser = argparse.ArgumentParser(prog="rowlog", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[shared],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                job_parser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=str if parameter.default is None else type(parameter.default),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser
