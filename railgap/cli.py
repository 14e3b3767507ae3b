"""Command-line interface to list jobs, run a job, or fetch a year of API pages."""

import argparse
import inspect
import json
import os
from collections.abc import Sequence

from railgap.jobs import discover_jobs, get_job_summary
from railgap.plans.access.inputs import PUBLISHED_ACCESS_SETTING
from railgap.plans.ingest.collection import YEAR, fetch_year
from railgap.session import build_session
from railgap.sources.fetch import PaginatedApiClient
from railgap.sources.tables import SINGLE_LINE_SETTING

API_KEY_ENV_VAR = "RAILGAP_API_KEY"


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railgap", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for what the job stores, and for results/JOB"
    )
    run_parser.add_argument(
        "--access", help="a published stop_access folder to use instead of computing it"
    )
    run_parser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no CSV value holds a line break: split the files",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, such as min_km=1.5 or weights=[0.2,0.6,0.2]",
    )

    fetch_parser = subparsers.add_parser(
        "fetch", help=f"fetch a year of pages with the key in {API_KEY_ENV_VAR}"
    )
    fetch_parser.set_defaults(action=_fetch)
    fetch_parser.add_argument(
        "--data", required=True, help="folder for the table api_pages"
    )
    fetch_parser.add_argument(
        "--endpoint", required=True, help="address of the service, without the key"
    )
    fetch_parser.add_argument("--year", type=int, default=YEAR)
    fetch_parser.add_argument(
        "--connections", type=int, default=PaginatedApiClient.connections
    )
    fetch_parser.add_argument(
        "--alias",
        type=_parse_option,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="the publisher's name for one of the five tables",
    )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{get_job_summary(job)}")


def _run_job(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = dict(args.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(options.keys() - valid_options):
        raise SystemExit(
            f"{args.job} has no option {unknown_options[0]!r}; its options are {valid_options}"
        )
    if "out_dir" in valid_options:
        options.setdefault("out_dir", args.out)
    settings = {
        PUBLISHED_ACCESS_SETTING: args.access,
        SINGLE_LINE_SETTING: args.single_line_csv,
    }
    spark = build_session(
        settings={name: str(value) for name, value in settings.items() if value}
    )
    result_df = job(spark, args.data, **options)
    if args.out:
        path = f"{args.out}/results/{args.job}"
        result_df.write.parquet(path, mode="overwrite")
        result_df = spark.read.parquet(path)
    result_df.show(args.show)


def _fetch(args: argparse.Namespace) -> None:
    if not os.environ.get(API_KEY_ENV_VAR):
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the service's access key")
    client = PaginatedApiClient(
        os.environ[API_KEY_ENV_VAR], args.connections, aliases=dict(args.alias)
    )
    request_log = fetch_year(
        build_session(), args.data, args.endpoint, client, args.year
    )
    print(f"{request_log.count()} requests are in the log")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(args)
