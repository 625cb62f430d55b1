"""Command-line interface to land an export, load it, verify the target, or run a job by name."""

import argparse
import inspect
import os
import sys
import traceback
from collections.abc import Mapping, Sequence

from tidyload import catalog
from tidyload.plans import full_load
from tidyload.plans.feeds import SALES_HEADER
from tidyload.session import start_session
from tidyload.settings import Settings


def main(
    argv: Sequence[str] | None = None, environ: Mapping[str, str] = os.environ
) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.handler(arguments, Settings(environ))
    except Exception as error:
        traceback.print_exc()
        reason = full_load.failure_reason(error)
        print(f"tidyload {arguments.command} failed: {reason}", file=sys.stderr)
        return 1
    return 0


def _land(_: argparse.Namespace, settings: Settings) -> None:
    export = settings.export()
    landing = settings.landing()
    full_load.land_export(start_session(), export, landing, SALES_HEADER)
    print(f"Landed {export.uri} at {landing.uri}")


def _load(arguments: argparse.Namespace, settings: Settings) -> None:
    full_load.load_sales(
        start_session(), settings, arguments.retries, arguments.retry_delay
    )


def _verify(_: argparse.Namespace, settings: Settings) -> None:
    target, spark = settings.target(), start_session()
    print(f"{target} holds {full_load.count_rows(spark, target)} rows")
    full_load.show_rows(spark, target)


def _list(_: argparse.Namespace, __: Settings) -> None:
    for name, job in catalog.get_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace, _: Settings) -> None:
    result = catalog.get_jobs()[arguments.job](start_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidyload",
        description="Sources and targets come from environment variables.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command(
        "land", _land, "copy the CSV export at LOCAL_DATASET_PATH into the landing area"
    )

    load = add_command(
        "load", _load, "clean the landed CSV and replace the target with the result"
    )
    load.add_argument(
        "--retries", type=int, default=0, help="attempts to make after a failure"
    )
    load.add_argument(
        "--retry-delay",
        type=float,
        default=full_load.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )

    add_command("verify", _verify, "count the rows of the target and show ten of them")
    add_command("list", _list, "list the jobs that 'run' knows")

    run = add_command("run", _run, "run a job over a folder of Parquet tables")
    run.add_argument("job", choices=catalog.get_jobs(), metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR")
    run.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the whole result"
    )
    return parser
