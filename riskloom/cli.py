"""Command-line interface. Each job is a subcommand whose keyword arguments become options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import plans, streaming
from riskloom.runtime import prepare_output_folder, store


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs listed in each module's ``JOBS`` and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module_jobs = getattr(importlib.import_module(module.name), "JOBS", ())
            jobs |= {job.__name__: job for job in module_jobs}
    return dict(sorted(jobs.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument(
            "--out-dir", help=f"folder for the job's tables and results/{name}"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for arg in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if arg.default is None else type(arg.default)
            if arg.name != "out_dir" and arg_type in (int, float, str):
                flag = f"--{arg.name.replace('_', '-')}"
                command.add_argument(
                    flag, type=arg_type, default=arg.default, help="[%(default)s]"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, save its result if an output directory is given, and show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    out_dir = options["out_dir"]
    job_params = inspect.signature(job).parameters
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskloom {job.__name__}").getOrCreate()
    result = job(
        spark, **{name: value for name, value in options.items() if name in job_params}
    )
    if out_dir:
        result = store(
            result, f"{prepare_output_folder(spark, out_dir)}/results/{job.__name__}"
        )
    result.show(n_rows, truncate=40)
