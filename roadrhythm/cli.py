"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, time
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from roadrhythm.plans.area import jobs as area
from roadrhythm.plans.ingest import jobs as ingest
from roadrhythm.plans.intersection import jobs as intersection
from roadrhythm.plans.models import jobs as models
from roadrhythm.plans.quality import jobs as quality
from roadrhythm.plans.travel import jobs as travel
from roadrhythm.session import build_session
from roadrhythm.sinks.store import Store
from roadrhythm.sources.tables import Input, Paths
from roadrhythm.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _pair_parser(separator: str) -> Callable[[str], tuple[str, str]]:
    def pair(text: str) -> tuple[str, str]:
        left, right = text.split(separator, 1)
        return left, right

    return pair


# argparse settings for each job parameter.
OPTIONS = {
    "input_dir": {"help": "folder of input tables"},
    "input": {
        "type": _pair_parser("="),
        "nargs": "+",
        "metavar": "TABLE=PATH",
        "help": "where a table is, if not in the input folder under its own name",
    },
    "output_dir": {"help": "folder to write to; without it the job is a trial run"},
    "files_dir": {
        "help": "folder of delivered files, instead of the input folder's table of them"
    },
    "profile_dir": {
        "help": "stored typical days to plan from, instead of the readings"
    },
    "intersection_ids": {"type": int, "nargs": "+", "help": "only these intersections"},
    "k": {"type": int, "help": "number of periods"},
    "k_stop": {"type": int, "help": "exclusive bound on the numbers of periods tried"},
    "legacy_total": {
        "action": "store_true",
        "help": "total without the last camera's left turns",
    },
    "day_types": {"type": int, "nargs": "+", "help": "0 weekday, 1 Saturday, 2 Sunday"},
    "classic_headers": {
        "action": "store_true",
        "help": "headers such as DAY,HOUR,MINUTE,TOD",
    },
    "spots": {"nargs": "+", "help": "readers of the study"},
    "sections": {
        "type": _pair_parser(":"),
        "nargs": "+",
        "metavar": "FROM:TO",
        "help": "what to report",
    },
    "change_date": {
        "type": date.fromisoformat,
        "help": "first date after the retiming",
    },
    "dates": {"type": date.fromisoformat, "nargs": "+", "help": "only these dates"},
    "start": {"type": time.fromisoformat, "help": "first clock time of the study"},
    "end": {"type": time.fromisoformat, "help": "last clock time of the study"},
    "status_codes": {"type": int, "nargs": "+", "help": "processing codes to keep"},
    "dates_per_commit": {
        "type": int,
        "help": "dates to finish between two saves of progress",
    },
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "poll_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
    "table": {"required": True, "help": "name of the table"},
}


def stored_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Show or export one table, such as a quarantine, from the output folder of another job."""
    store = Store(spark, input_dir)
    return store.read(store.require(table))


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all traffic jobs, keyed by name."""
    return discover_jobs(intersection, area, travel, ingest, quality, models, streaming)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text from ``jobs`` (default: the traffic jobs)."""
    parser = argparse.ArgumentParser(
        prog="roadrhythm", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or {**get_all_jobs(), "stored_table": stored_table}).items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        _, input_param, *job_params = inspect.signature(job).parameters.values()
        accepts_paths = input_param.annotation == Input
        subparser.add_argument(
            "--input-dir", required=not accepts_paths, **OPTIONS["input_dir"]
        )
        defaults = {"input": ()} if accepts_paths else {}
        defaults |= {"output_dir": None} | {p.name: p.default for p in job_params}
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, default=default, **OPTIONS[option])
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job. If it has no sink of its own, ``--output-dir`` writes a new Parquet directory."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadrhythm").setLevel(logging.INFO)
    job = options.pop("job")
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    result_dir = None if job_writes_output else options.pop("output_dir")
    try:
        if "input" in options:
            options["input_dir"] = Paths(
                dict(options.pop("input")), options["input_dir"]
            )
        result_df = job(build_session(f"roadrhythm {job.__name__}"), **options)
    except (ValueError, FileNotFoundError) as error:
        print(f"roadrhythm: {error}", file=sys.stderr)
        return 2
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
    return 0
