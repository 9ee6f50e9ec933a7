"""Run a job from the command line, or list the jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pluvion import plans
from pluvion.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions exported by the ``pluvion.plans`` modules, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exposing its keyword-only parameters as CLI options."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(options.pop("log_level"))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    result_df = job(
        build_session(options.pop("master")), options.pop("data_dir"), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pluvion", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("--master", help="Spark master, such as local[8]")
        subparser.add_argument(
            "--result-dir",
            help="new folder for the returned rows; without it a few are shown",
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                is_string = parameter.annotation.startswith("str")
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=str if is_string else json.loads,
                    default=argparse.SUPPRESS,
                    help=f"{'text' if is_string else 'JSON'}, by default {json.dumps(parameter.default)}",
                )
    return parser
