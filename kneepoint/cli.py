"""Command-line interface: ``python -m kneepoint JOB --tables DIR`` or ``--tree ROOT``."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kneepoint.jobs import Job, discover_jobs
from kneepoint.plans.inputs import build_comparison_request
from kneepoint.session import build_session
from kneepoint.sources import Source
from kneepoint.sources.tree import ReportTree


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = parse_job_settings(job, args.set, args.output)
    except (TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    if args.legend and len(args.legend) != len(args.tree or ()):
        parser.error("give one --legend for each --tree")
    if args.retest_list and not args.tree:
        parser.error("--retest-list goes with --tree")
    spark = SparkSession.getActiveSession() or build_session()
    result_df = job(spark, _source(spark, args), **settings)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show(truncate=60)


def parse_job_settings(
    job: Job, assignments: Sequence[str], output_dir: str | None = None
) -> dict:
    """Parse ``name=value`` and ``group.name=value`` strings into a job's keyword arguments."""
    signature = inspect.signature(job)
    settings = {"output_dir": output_dir} if output_dir else {}
    group_overrides: dict[str, dict] = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator:
            raise ValueError(f"expected name=value, not {assignment!r}")
        group, _, name = name.rpartition(".")
        (group_overrides.setdefault(group, {}) if group else settings)[name] = _value(
            raw_value
        )
    for group, overrides in group_overrides.items():
        if group not in signature.parameters:
            raise ValueError(f"there is no setting {group!r}")
        settings[group] = dataclasses.replace(
            signature.parameters[group].default, **overrides
        )
    signature.bind("spark", "source", **settings)
    return settings


def _value(raw_value: str) -> object:
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.tables:
        return args.tables
    tables = {}
    if args.legend:
        campaign_ids = range(1, len(args.tree) + 1)
        request_df = build_comparison_request(
            spark, campaign_ids, args.legend, args.color
        )
        tables["comparison_entries"] = request_df
    return ReportTree(*args.tree, retest_list=args.retest_list, tables=tables)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    source = common.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", metavar="DIR", nargs="+", help="folders of tables or of output"
    )
    source.add_argument(
        "--tree", metavar="ROOT", nargs="+", help="report trees to read instead"
    )
    common.add_argument(
        "--legend", nargs="+", help="compare the trees under these labels"
    )
    common.add_argument(
        "--color", nargs="+", default=[], help="colours of the compared trees"
    )
    common.add_argument(
        "--retest-list", metavar="CSV", help="the retest list of the trees"
    )
    common.add_argument(
        "--output", metavar="DIR", help="where the job keeps its tables and files"
    )
    common.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a setting of the job, such as thresholds=[1,5] or rules.max_tests=30",
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the result to this new folder"
    )
    common.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(prog="kneepoint")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
    return parser
