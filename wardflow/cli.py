"""Command-line interface: ``python -m wardflow JOB [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from wardflow.errors import DataTestError, MissingInputError
from wardflow.jobs import JOBS
from wardflow.plans.dashboard.serving import CHARTS
from wardflow.plans.model.feed_marts import SELECTIONS, require_unblocked
from wardflow.plans.quality.data_tests import require_passing
from wardflow.reporting import log
from wardflow.session import start_session
from wardflow.sources.warehouse import TARGETS, Warehouse


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# argparse settings for each keyword-only argument a job can accept.
_OPTIONS = {
    "index_url": {
        "help": "the page of one publisher that links to its fiscal-year pages"
    },
    "from_year": {
        "type": int,
        "help": "first fiscal year, such as 2024 for 2024-25 (default: as in feeds)",
    },
    "to_year": {"type": int, "help": "last fiscal year (default: the first)"},
    "all_years": {
        "action": "store_true",
        "help": "every fiscal year that has CSV files",
    },
    "folder": {"help": "only the feed that lands in this folder"},
    "landing_root": {
        "help": "where the feeds' folders lie (default: landing in the warehouse)"
    },
    "csv_folder": {
        "help": "read the *.csv files at this path instead of the table landed_files"
    },
    "select": {"choices": SELECTIONS, "help": "what to build (default: both)"},
    "cutoff": {
        "type": _parse_timestamp,
        "help": "a first build takes the rows landed before this instant; UTC by default",
    },
    "states_dir": {
        "help": "the folder that holds dashboard_states (default: the data folder)"
    },
    "chart": {"choices": CHARTS, "help": "only this chart (default: all four)"},
    "regions": {"nargs": "*", "help": "only providers now in these regions"},
    "trusts": {
        "nargs": "*",
        "help": "only providers with these labels, like 'NAME[CODE]'",
    },
    "from_date": {
        "type": date.fromisoformat,
        "help": "only months that start on or after this day",
    },
    "until_date": {
        "type": date.fromisoformat,
        "help": "only months that start before this day",
    },
    "retained_versions": {
        "type": int,
        "help": "how many versions of each table must stay readable (default: 5)",
    },
    "stored_model": {
        "action": "store_true",
        "help": "use the warehouse's model instead of fitting one",
    },
    "every": {
        "help": "keep running, looking for input at this interval, such as '5 minutes'"
    },
}

# Validators that run on a job's result and determine its exit status.
_RESULT_VALIDATORS = {
    "run_staging_tests": require_passing,
    "build_tested_marts": require_unblocked,
    "publish_tested_dashboard": require_unblocked,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardflow", description="A warehouse for monthly emergency-care returns."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data",
            help="the folder of input tables (default: read from the warehouse)",
        )
        subparser.add_argument(
            "--warehouse", help="the warehouse's root folder (default: keep no tables)"
        )
        subparser.add_argument(
            "--target", choices=TARGETS, default="dev", help="(default: dev)"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for keyword, default in (job.__kwdefaults__ or {}).items():
            subparser.add_argument(
                f"--{keyword.replace('_', '-')}", default=default, **_OPTIONS[keyword]
            )
    return parser


def _run_job(
    job: str,
    data: str | None,
    warehouse: str | None,
    target: str,
    output: str | None,
    **options,
) -> None:
    spark = start_session()
    job_warehouse = (
        Warehouse(spark, warehouse) if warehouse else Warehouse.scratch(spark)
    )
    result_df = JOBS[job](spark, data, job_warehouse.for_target(target), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
    if job in _RESULT_VALIDATORS:
        _RESULT_VALIDATORS[job](result_df)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if a data test failed, and 2 if an input is missing."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(**options)
    except (DataTestError, MissingInputError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, DataTestError) else 2
    return 0
