"""The command line: run a project's dataflows, and inspect and maintain the tables of a lake."""

from __future__ import annotations

import json
import os
import sys
import uuid
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path
from pkgutil import resolve_name

import yaml
from pyspark.sql import SparkSession

from siltbed.customers import PROJECT
from siltbed.errors import LoadRefused, LoadTypeRefused
from siltbed.plans import recovery
from siltbed.plans.dataflow import Dataflow
from siltbed.plans.project import Project
from siltbed.plans.runs import Run
from siltbed.plans.save_modes import SAVE_MODES
from siltbed.runtime import create_local_session
from siltbed.sources.landing import LandingFolder
from siltbed.sources.timeslice import Timeslice
from siltbed.storage import Folder
from siltbed.streaming.jobs import create_dataflow_stream
from siltbed.tables import Lake, catalog

Command = Callable[[SparkSession, Namespace], None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if a load was refused."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(spark or _get_spark_session(), options)
    except LoadRefused as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """run a dataflow for one or more timeslices, and print what each load did"""
    parameters = {name: yaml.safe_load(value) for name, value in options.parameter}
    runs = [
        Run(
            dates,
            options.save_mode,
            options.run_id or str(uuid.uuid4()),
            by_day=options.by_day,
            parameters=parameters,
        )
        for dates in options.timeslice or [Timeslice.today()]
    ]
    flow = _build_dataflow(spark, options)
    print(
        json.dumps(
            [asdict(record) for record in flow.run_all(runs)], indent=2, default=str
        )
    )
    if refusal := flow.refusal(options.save_mode):
        raise LoadTypeRefused(refusal)


def stream(spark: SparkSession, options: Namespace) -> None:
    """run a dataflow on the files that have landed since it last ran"""
    flow = _build_dataflow(spark, options)
    job = create_dataflow_stream(flow, flow.lake.checkpoint(flow.name))
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def alter(spark: SparkSession, options: Namespace) -> None:
    """give a dataflow's tables the checks and properties that the project declares now"""
    flow = _build_dataflow(spark, options)
    for target in flow.targets:
        target.alter(flow.lake)


def release(spark: SparkSession, options: Namespace) -> None:
    """load the quarantined rows of a dataflow that pass its tables' constraints now"""
    flow = _build_dataflow(spark, options)
    for target in flow.targets:
        recovery.release(flow.lake, target)


def register(spark: SparkSession, options: Namespace) -> None:
    """point Spark's catalog at the latest version of every table, for readers that share a metastore"""
    Lake(spark, options.lake).register_all()


def sql(spark: SparkSession, options: Namespace) -> None:
    """run a SQL query over the tables of a lake"""
    register(spark, options)
    spark.sql(options.statement).show(options.rows, truncate=False)


def describe(spark: SparkSession, options: Namespace) -> None:
    """print a table's columns, layout, constraints, properties and row count"""
    for row in catalog.describe(
        Lake(spark, options.lake).table(options.table).snapshot()
    ).collect():
        print(*row, sep="\t")


def compact(spark: SparkSession, options: Namespace) -> None:
    """merge a table's small files, and print the folders that it no longer uses"""
    table = Lake(spark, options.lake).table(options.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def reset(spark: SparkSession, options: Namespace) -> None:
    """drop every table of a lake and print their names; landing files stay"""
    print(*Lake(spark, options.lake).reset(), sep="\n")


def unused(spark: SparkSession, options: Namespace) -> None:
    """print the folders of a lake that nothing uses any more, for retention rules to clear"""
    print(*Lake(spark, options.lake).unused_folders(), sep="\n")


def query(spark: SparkSession, options: Namespace) -> None:
    """run a ready-made job or report, such as history.versioned_month"""
    resolve_name(f"siltbed.queries.{options.name}")(spark, options.data_dir).show(
        options.rows, truncate=False
    )


def _build_dataflow(spark: SparkSession, options: Namespace) -> Dataflow:
    project = PROJECT
    if options.project:
        # A project's transformations may be modules in its own folder.
        sys.path.append(str(options.project))
        project = Project(options.project)
    landing = LandingFolder(Folder.at(spark, options.landing or options.lake))
    overrides = defaultdict(dict)
    for source, name, value in options.source_option:
        overrides[source][name] = {"true": True, "false": False}.get(value, value)
    return project.dataflow(
        options.dataflow, Lake(spark, options.lake), landing, source_options=overrides
    )


def _get_spark_session() -> SparkSession:
    """The session that spark-submit has configured, or else a local one."""
    return (
        SparkSession.builder.getOrCreate()
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else create_local_session()
    )


def _build_parser() -> ArgumentParser:
    on_lake = ArgumentParser(add_help=False)
    on_lake.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    on_dataflow = ArgumentParser(add_help=False, parents=[on_lake])
    on_dataflow.add_argument("dataflow")
    on_dataflow.add_argument(
        "--project", type=Path, help="a project folder (default: the customer project)"
    )
    on_dataflow.add_argument(
        "--landing", help="the folder in which source paths start (default: the lake)"
    )
    on_dataflow.add_argument(
        "--source-option",
        nargs=3,
        action="append",
        default=[],
        metavar=("SOURCE", "NAME", "VALUE"),
    )
    on_table = ArgumentParser(add_help=False, parents=[on_lake])
    on_table.add_argument("table", help="database.table")
    showing = ArgumentParser(add_help=False)
    showing.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = ArgumentParser(prog="siltbed", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    running = add(run, on_dataflow)
    running.add_argument(
        "--timeslice",
        type=Timeslice.parse,
        nargs="+",
        help="such as 2022-07-* (default: today)",
    )
    running.add_argument(
        "--save-mode",
        choices=SAVE_MODES,
        help="instead of the mode that each target declares",
    )
    running.add_argument(
        "--run-id",
        help="repeating a command with the same id completes it and repeats nothing",
    )
    running.add_argument(
        "--by-day",
        action="store_true",
        help="judge and audit each file date as a load of its own",
    )
    running.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add(stream, on_dataflow).add_argument(
        "--every", help="keep watching at an interval such as '5 minutes'"
    )
    add(alter, on_dataflow)
    add(release, on_dataflow)
    add(register, on_lake)
    add(sql, on_lake, showing).add_argument("statement")
    add(describe, on_table)
    add(compact, on_table)
    add(reset, on_lake)
    add(unused, on_lake)
    querying = add(query, showing)
    querying.add_argument("name")
    querying.add_argument("data_dir", help="the folder that holds the input tables")
    return parser
