"""CLI: ``lootsmith JOB SOURCE [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from lootsmith.config import load_profiles
from lootsmith.errors import InvalidInput, PublishConflictError
from lootsmith.functions.periods import get_current_period
from lootsmith.jobs import discover_jobs
from lootsmith.profiles import LOOT
from lootsmith.session import build_session
from lootsmith.streaming.runner import StreamConfig

_PROFILE_ARGUMENTS = ("profile", "rotation")


def _make_list_parser(parse_item: Callable[[str], object]) -> Callable[[str], list]:
    return lambda text: [parse_item(part) for part in text.split(",") if part]


# Maps each job parameter to its CLI type converter and help text.
_OPTIONS = {
    "store": (
        str,
        "folder of published tables (default: a new one in spark.checkpoint.dir)",
    ),
    "database": (str, "database of Spark's catalog that holds the job's named tables"),
    "rotation_days": (
        _make_list_parser(int),
        "rotation days to refresh in turn, as 0,1",
    ),
    "rebuilds": (
        _make_list_parser(datetime.fromisoformat),
        "times of rebuilds, separated by commas",
    ),
    "purged_at": (datetime.fromisoformat, "time of the purge, for the lineage history"),
    "seed": (int, "seed of all random draws"),
    "file": (str, "catalogue file to load"),
    "folder": (str, "new folder to export to"),
    "size": (int, "rows per group"),
    "levels": (int, "deepest nesting of loot lists that counts"),
    "target": (float, "wanted mean chance of an effect"),
    "days": (int, "length of the window in rotation days"),
    "share": (float, "least share of all loot rows"),
    "archetypes": (int, "number of groups"),
    "gap": (
        lambda text: timedelta(minutes=float(text)),
        "longest break in a session, in minutes",
    ),
    "pacing": (
        lambda text: StreamConfig(every=text),
        "keep running, a batch every, say, '1 minute'",
    ),
    "options": (
        lambda path: json.loads(Path(path).read_text()),
        "JSON file of JDBC options",
    ),
    "connections": (int, "most connections to the database at a time"),
    "headroom": (int, "keys to leave free for new items"),
}
_FLAGS = {
    "rebuild": "replace all variants",
    "migrate": "move held items to the new keys",
}


def _add_time_arguments(parser: argparse.ArgumentParser, accepts_day: bool) -> None:
    """Require a time or day, since a default would make every scheduled run publish the same loot."""
    time_group = parser.add_mutually_exclusive_group(required=True)
    time_group.add_argument(
        "--now", type=datetime.fromisoformat, help="the time, as 2024-01-31T04:00"
    )
    if accepts_day:
        time_group.add_argument(
            "--day", type=int, help="rotation day, counted from the first rotation"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lootsmith", description="Item variants and loot rotation"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.partition("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, config=None)
        subparser.add_argument(
            "source", help="folder of Parquet tables, catalog:SCHEMA or JDBC URL"
        )
        for option, (converter, help_text) in _OPTIONS.items():
            if option in parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", type=converter, help=help_text
                )
        for flag, help_text in _FLAGS.items():
            if flag in parameters:
                subparser.add_argument(f"--{flag}", action="store_true", help=help_text)
        if parameters.keys() & {"day", "now"}:
            _add_time_arguments(subparser, "day" in parameters)
        if parameters.keys() & _PROFILE_ARGUMENTS:
            subparser.add_argument(
                "--config", help="TOML file with changes to the default profiles"
            )
        subparser.add_argument(
            "--result", help="new folder for the result (default: show its start)"
        )
    return parser


def _run_job(args: dict[str, object]) -> None:
    job = args["job"]
    if args["config"]:
        args |= dict(zip(_PROFILE_ARGUMENTS, load_profiles(args["config"])))
    parameters = inspect.signature(job).parameters
    if "day" in parameters and args["now"]:
        args["day"] = get_current_period(args.get("rotation", LOOT), args["now"])
    job_kwargs = {name: args[name] for name in parameters if args.get(name) is not None}
    result_df = job(build_session(), **job_kwargs)
    if args["result"]:
        result_df.write.parquet(args["result"])
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code."""
    try:
        _run_job(vars(_build_parser().parse_args(argv)))
    except (InvalidInput, PublishConflictError) as exc:
        print(f"lootsmith: {exc}", file=sys.stderr)
        return 1
    return 0
