"""Command-line interface for listing jobs or running one on a directory of raw tables."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from trackmill.catalog import JOBS, Job
from trackmill.session import build_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the command in `argv`, which defaults to `sys.argv[1:]`."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(name.ljust(max(map(len, jobs)) + 1), inspect.getdoc(job))
        return

    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if args.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no tables, so it takes no --work-dir")
        options["work_dir"] = args.work_dir
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trackmill").setLevel(logging.INFO)
    result = job(build_session(dict(args.conf)), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackmill", description="Spark jobs over a ticket tracker's tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run_parser = subparsers.add_parser("run", help="run one job")
    job_subparsers = run_parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="a name that 'list' prints"
    )
    for name, job in jobs.items():
        _add_arguments(
            job_subparsers.add_parser(
                name, description=inspect.getdoc(inspect.getmodule(job))
            ),
            job,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", required=True, help="folder that holds the raw tables as NAME.parquet"
    )
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are printed",
    )
    parser.add_argument(
        "--work-dir",
        help="folder in which the job keeps its tables from one run to the next",
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    kwargs_by_type = {
        datetime: {"type": _parse_utc_timestamp, "metavar": "TIME"},
        int: {"type": _parse_positive_int, "metavar": "N"},
        Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    }
    for option in _get_job_options(job):
        flag = f"--{option.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            default=option.default,
            help="default: %(default)s",
            **kwargs_by_type[option.annotation],
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's keyword-only parameters, each of which is exposed as a CLI option."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number from 1, got {text!r}"
        )
    return int(text)


def _parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp into a naive UTC datetime, matching how the tables store timestamps."""
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected a time such as 2024-10-01T09:00, got {text!r}"
        ) from error
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
