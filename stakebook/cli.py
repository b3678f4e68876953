"""The command line: build the warehouse, run one job, or list the jobs."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakebook.jobs import JOBS
from stakebook.plans.build import Build, build_from_lines, summarize
from stakebook.plans.layers import GOLD_TABLES
from stakebook.session import create_spark_session
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.csv_files import LAYOUTS, read_lines
from stakebook.sources.tables import SCHEMAS, read_table
from stakebook.storage.targets import TARGET_NAMES, Target
from stakebook.storage.warehouse import NUM_BUCKETS, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stakebook").setLevel(logging.INFO)
    spark = create_spark_session()
    if args.command == "build":
        _run_build(spark, args).show(truncate=False)
    elif args.output:
        _run_job(spark, args).write.parquet(args.output)
    else:
        _run_job(spark, args).show(truncate=40)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _create_warehouse(spark, args)
    settings = _settings(DEFAULT_SETTINGS, args)
    if not args.csv:
        build = Build(
            warehouse, partial(read_table, spark, args.data), settings, args.build_id
        )
        return summarize(build.run(args.only))
    lines = DataFrame.unionByName(
        *(read_lines(spark, path, layout) for layout, path in zip(LAYOUTS, args.csv))
    )
    holidays = (
        spark.read.csv(args.holidays, SCHEMAS["holidays"], header=True)
        if args.holidays
        else None
    )
    return summarize(
        build_from_lines(warehouse, lines, holidays, settings, args.build_id, args.only)
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    if "settings" in job_params:
        job_kwargs["settings"] = _settings(job_params["settings"].default, args)
    if "warehouse" in job_params:
        job_kwargs["warehouse"] = _create_warehouse(spark, args)
    if "folders" in job_params:
        job_kwargs["folders"] = args.csv
    return job(spark, args.data, **job_kwargs)


def _settings(defaults: Settings, args: argparse.Namespace) -> Settings:
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    target = Target(args.target, args.database, args.schema, args.ci_schema)
    warehouse = (
        Warehouse(spark, args.root, target)
        if args.root
        else Warehouse.sandbox(spark, target)
    )
    return replace(warehouse, buckets=args.buckets)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    warehouse_group = common_parser.add_argument_group("warehouse")
    warehouse_group.add_argument(
        "--root",
        help="the warehouse's folder; default: a new sandbox in spark.checkpoint.dir",
    )
    warehouse_group.add_argument("--target", choices=TARGET_NAMES, default="dev")
    warehouse_group.add_argument(
        "--database",
        help="the database of dev and prod for tables outside the three layers",
    )
    warehouse_group.add_argument("--schema", help="the schema of the ops targets")
    warehouse_group.add_argument(
        "--ci-schema",
        default=os.environ.get("CI_SCHEMA"),
        help="the schema of the ci targets",
    )
    warehouse_group.add_argument(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="the partitions of tables that batches update",
    )
    calendar_group = common_parser.add_argument_group("calendar")
    for flag in ("--run-date", "--calendar-start", "--calendar-end"):
        calendar_group.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD")
    calendar_group.add_argument(
        "--fiscal-start-month", type=int, choices=range(1, 13), metavar="1..12"
    )
    calendar_group.add_argument(
        "--include-holidays", action=argparse.BooleanOptionalAction
    )

    parser = argparse.ArgumentParser(prog="stakebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    build_parser = subparsers.add_parser(
        "build", parents=[common_parser], help="build and check the whole warehouse"
    )
    input_group = build_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help="the folder of input tables")
    input_group.add_argument(
        "--csv",
        nargs=2,
        metavar=("FUNDS", "COMPANIES"),
        help="CSV files, or folders of them",
    )
    build_parser.add_argument(
        "--holidays", help="with --csv: a CSV file with the column holiday_date"
    )
    build_parser.add_argument(
        "--build-id", help="a name for this build; repeat it to resume after a stop"
    )
    build_parser.add_argument(
        "--only", nargs="+", choices=GOLD_TABLES, default=GOLD_TABLES, metavar="TABLE"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--csv",
        nargs=2,
        metavar=("FUNDS", "COMPANIES"),
        help="the folders for load_files_by_header",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: show its first rows",
    )
    return parser
