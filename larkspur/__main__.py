"""Run a job from the command line: `python -m larkspur JOB DATA_DIR --output FOLDER`."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

import larkspur
from larkspur.session import build_session
from larkspur.sources.tables import write_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Import the modules whose names end in `jobs` and return their jobs by name."""
    files = sorted(Path(larkspur.__file__).parent.glob("*/*jobs.py"))
    return collect_jobs(
        import_module(f"larkspur.{file.parent.name}.{file.stem}") for file in files
    )


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in `modules` with the signature (spark, data_dir, ...)."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="larkspur", description="Run a job; without arguments, list the jobs."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output",
        help="where the job's tables and its `result` go; without it, rows are shown",
    )
    parser.add_argument(
        "--path",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a further file the job takes",
    )
    parser.add_argument(
        "--master",
        help="a Spark master, unless spark-submit or the Spark configuration names one",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    job_kwargs = dict(entry.split("=", 1) for entry in args.path)
    if args.output and "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = args.output
    try:
        inspect.signature(job).bind(None, *filter(None, [args.data_dir]), **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.output:
        write_table(result, f"{args.output}/result")
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
