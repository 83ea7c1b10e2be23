"""Run a job from the command line: `python -m foldsmith <job> <data_dir> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from foldsmith import plans
from foldsmith.session import build_session


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `plans` modules, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in get_module_jobs(import_module(info.name)).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(prog="foldsmith")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--result", help="a new folder for the result, instead of a preview"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            if default is False:
                command.add_argument(flag, action="store_true")
            else:
                arg_type = str if default is None else type(default)
                command.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the requested job, then write its result to Parquet or show a preview."""
    jobs = jobs or find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldsmith").setLevel(logging.INFO)
    result = job(build_session(options.pop("master")), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
