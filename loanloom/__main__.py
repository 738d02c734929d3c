"""Run one job from the command line."""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanloom import jobs
from loanloom.models import load_model
from loanloom.session import build_session
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.database import Database
from loanloom.streaming.runner import StreamOptions

_BOOLEAN_FLAG = argparse.BooleanOptionalAction

# CLI option definitions by parameter name. A job exposes only the options matching its signature.
_OPTIONS = {
    "source": dict(required=True, help="the input folder"),
    "core": dict(required=True, help="a TOML file that describes the core database"),
    "warehouse": dict(
        required=True, help="a TOML file that describes the warehouse database"
    ),
    "out": dict(required=True, help="the folder of outputs and state"),
    "settings": dict(help="a TOML file of house rules"),
    "as_of": dict(required=True, type=date.fromisoformat, help="the business date"),
    "excluded_users": dict(
        nargs="*", metavar="LOGIN", help="logins that no report counts"
    ),
    "campaign_periods": dict(
        nargs="+", metavar="YYYYMM", help="the months of the competition"
    ),
    "model": dict(help="a model folder to use instead of the default model"),
    "run_at": dict(type=datetime.fromisoformat, help="the time to stamp this run with"),
    "dates": dict(nargs="+", type=date.fromisoformat, help="the closing days to load"),
    "book": dict(required=True, help="the name of the workbook"),
    "read_at": dict(
        required=True, type=datetime.fromisoformat, help="when it was exported"
    ),
    "skip_tabs": dict(nargs="+", metavar="TAB", help="tabs to leave out"),
    "workbook": dict(
        help="the folder of the CSV workbook that has today's insurance sales"
    ),
    "changes": dict(required=True, help="the folder in which the loan changes arrive"),
    "grace_days": dict(type=int, help="how many days longer to keep a day's loans"),
    "count": dict(type=int, help="how many rows to keep per group"),
    "months": dict(type=int, help="how many months to cover"),
    "catch_up": dict(
        action=_BOOLEAN_FLAG, help="first make up for runs that were missed"
    ),
    "corrected": dict(action=_BOOLEAN_FLAG, help="use the corrected interest rule"),
    "force": dict(action=_BOOLEAN_FLAG, help="ignore the clock and the change check"),
    "keep_inputs": dict(
        action=_BOOLEAN_FLAG, help="record the day as done without clearing anything"
    ),
    "trust_empty": dict(
        action=_BOOLEAN_FLAG, help="take an empty worklist to mean that everybody paid"
    ),
    "every": dict(help="keep running at this interval, such as '2 minutes'"),
    "files_per_batch": dict(type=int, help="the most files to take in one batch"),
    "split_snapshots": dict(
        action=_BOOLEAN_FLAG, help="wait until a poll or read is known to be whole"
    ),
}
# Job parameters that are built from several CLI options.
_OPTION_GROUPS = {
    "settings": ("settings", "as_of", "excluded_users", "campaign_periods"),
    "options": tuple(field.name for field in fields(StreamOptions)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the named job, show or save its result, and return the exit status."""
    cli_args = vars(_build_parser().parse_args(argv))
    job = getattr(jobs, cli_args.pop("job"))
    save_path = cli_args.pop("save", None)
    append_path = cli_args.pop("append_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    result_df = job(spark, **_build_job_kwargs(job, cli_args, spark))
    if save_path:
        result_df.write.parquet(save_path)
    elif append_path:
        result_df.write.parquet(append_path, mode="append")
    else:
        result_df.show(truncate=40)
    has_failures = (
        job is jobs.refresh_all_jobs
        and not result_df.filter("status = 'failed'").isEmpty()
    )
    return int(has_failures)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(job).parameters:
            for option in _OPTION_GROUPS.get(parameter, [parameter]):
                if option in _OPTIONS:
                    job_parser.add_argument(
                        f"--{option.replace('_', '-')}", **_OPTIONS[option]
                    )
        output_group = job_parser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        output_group.add_argument(
            "--append-to", help="add the result to this Parquet folder"
        )
    return parser


def _build_job_kwargs(
    job: Callable[..., DataFrame], cli_args: dict, spark: SparkSession
) -> dict:
    """Build the job's keyword arguments from the parsed CLI options."""
    parameters = inspect.signature(job).parameters
    kwargs = dict(cli_args)

    def pop_option_group(group: str) -> dict:
        return {
            name: kwargs.pop(name) for name in _OPTION_GROUPS[group] if name in kwargs
        }

    if "settings" in parameters:
        overrides = pop_option_group("settings")
        settings_path = overrides.pop("settings", None)
        kwargs["settings"] = replace(
            Settings.from_toml(settings_path) if settings_path else DEFAULTS,
            **overrides,
        )
    if "options" in parameters:
        kwargs["options"] = StreamOptions(**pop_option_group("options"))
    if "model" in kwargs:
        kwargs["model"] = load_model(spark, kwargs["model"])
    for name in {"core", "warehouse"} & kwargs.keys():
        kwargs[name] = Database(spark, **tomllib.loads(Path(kwargs[name]).read_text()))
    return kwargs


if __name__ == "__main__":
    sys.exit(main())
