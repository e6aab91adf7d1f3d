"""Run one job: ``python -m panelcast JOB --data-dir TABLES --workspace RESULTS``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from panelcast.plans import (
    assessment,
    exports,
    features,
    ingest,
    loading,
    refresh,
    reporting,
    training,
)
from panelcast.session import build_session
from panelcast.streaming import jobs as streaming

_MODULES = (
    training,
    loading,
    ingest,
    features,
    refresh,
    reporting,
    assessment,
    exports,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def season_range(text: str) -> range:
    """Parse a single season ('2019') or an inclusive range ('2010-2025')."""
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# argparse settings for each supported job parameter.
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "landing_dir": {
        "help": "folder of downloaded CSV files, with a subfolder per feed"
    },
    "line_breaks": {"action": "store_true", "help": "let quoted fields span lines"},
    "workspace": {
        "help": "folder for stores and results; without it they last only for this run"
    },
    "seasons": {
        "type": season_range,
        "metavar": "FIRST-LAST",
        "help": "seasons to load",
    },
    "holdout_season": {"type": int, "help": "season to test on; earlier ones train"},
    "force": {"action": "store_true", "help": "rebuild feeds that are already stored"},
    "skip_if_done": {"action": "store_true", "help": "do nothing if the metrics exist"},
    "buckets": {
        "type": int,
        "help": "buckets of a new store; by default it follows the size",
    },
    "estimators": {
        "metavar": "MODULE:FUNCTION",
        "help": "gives your own regressors by name",
    },
    "coverage": {"type": float, "help": "chance that an interval should hold"},
    "max_distance": {"type": int, "help": "most edits between two spellings of a name"},
    "max_weeks_late": {
        "type": int,
        "help": "ignore rows further behind the newest week",
    },
    "cutoff": {
        "type": moment,
        "help": "merge what was published from then on (UTC by default)",
    },
    "name": {"help": "name under which the selection is stored"},
    "positions": {"nargs": "*", "help": "positions to show; none means all"},
    "models": {"nargs": "*", "help": "models to show; none means all"},
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "interval": {
        "help": "keep running and look for new files this often, as in '1 minute'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run one forecasting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--output", help="new folder for the result; else its top is printed"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, master, output_path = (
        options.pop(name) for name in ("job", "master", "output")
    )
    spark = build_session(master)
    if "estimators" in options:
        # MLlib estimators can only be instantiated with an active Spark session.
        options["estimators"] = pkgutil.resolve_name(options["estimators"])()
    result = JOBS[job_name](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(40, truncate=False)
