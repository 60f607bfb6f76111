"""Run a job from the command line: ``python -m sluicebox retail.product_rules DATA --output OUT``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from sluicebox import plans
from sluicebox.session import build_session
from sluicebox.sources.outputs import OutputFolder


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Map ``module.name`` to each public function that takes ``(spark, data_dir)``. Searches ``plans`` by default."""
    jobs = {}
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for module in modules or [
        importlib.import_module(module_info.name) for module_info in plan_modules
    ]:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[f"{module.__name__.rpartition('.')[2]}.{name}"] = function
    return jobs


def parse_settings(job: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into job keyword arguments. Values of non-string parameters are parsed as JSON."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"unknown setting {name!r}; this job takes: {', '.join(parameters) or 'none'}"
            )
        job_kwargs[name] = (
            raw_value
            if parameters[name].annotation in (str, str | None)
            else json.loads(raw_value)
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """List the available jobs, or run one and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="sluicebox", description="Run a job. Without one, list them all."
    )
    parser.add_argument("job", nargs="?", help="a job's name, as module.function")
    parser.add_argument("data_dir", nargs="?", help="the folder with the input tables")
    parser.add_argument(
        "--output", help="the folder to publish to; without it the first rows are shown"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    args = parser.parse_args(argv)
    jobs = find_jobs(modules)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:46} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs or args.data_dir is None:
        parser.error("name one of the listed jobs and a data folder")
    job = jobs[args.job]
    try:
        job_kwargs = parse_settings(job, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs.setdefault("output_dir", args.output)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"sluicebox {args.job}")
    result = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        OutputFolder(spark, args.output).write_parquet("result", result)
    else:
        result.show()
