"""Update a warehouse, query it, or run one of the built-in jobs."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from smeltery import jobs
from smeltery.functions.times import utc_today
from smeltery.plans.feeds import FEEDS_BY_NAME
from smeltery.session import build_session
from smeltery.warehouse import Warehouse, open_layers

MAX_DISPLAY_ROWS = 20

Command = Callable[[Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _update(options: Namespace) -> None:
    """Load newly landed files and upsert them into silver."""
    _build_warehouse(options).update(options.landing, options.files_per_batch)


def _publish(options: Namespace) -> None:
    """Write a SQL script that defines the silver and gold views, and print its path."""
    print(_build_warehouse(options).publish_sql())


def _refresh(options: Namespace) -> None:
    """Rebuild silver from all of bronze."""
    _build_warehouse(options).refresh()


def _compact(options: Namespace) -> None:
    """Compact each silver table into one part and list the unused directories."""
    warehouse = _build_warehouse(options)
    warehouse.compact()
    for path in warehouse.unused_paths(options.keep_versions):
        print(path)


def _promote(options: Namespace) -> None:
    """Promote a field in a feed's rescued data to a bronze and silver column."""
    warehouse = _build_warehouse(options)
    feed = FEEDS_BY_NAME[options.feed]
    warehouse.promote(feed, options.column, options.type)
    warehouse.refine(feed)


def _purge(options: Namespace) -> None:
    """Delete a feed's bronze rows loaded before a cutoff date and list the unused directories."""
    warehouse = _build_warehouse(options)
    feed = FEEDS_BY_NAME[options.feed]
    warehouse.purge(feed, options.before)
    for path in warehouse.bronze_table(feed).unused_paths():
        print(path)


def _report_expectations(options: Namespace) -> None:
    """Report the expectation metrics recorded by previous runs, newest first."""
    log = _build_warehouse(options).expectation_log()
    _write_or_show(log.orderBy("committed_at", ascending=False), options)


def _run_sql(options: Namespace) -> None:
    """Run a query on the gold views, bronze_<feed> and silver_<feed>."""
    layers = open_layers(build_session(options.master), options.data, options.run_date)
    layers.publish()
    layers.publish_tables()
    _write_or_show(layers.spark.sql(options.query), options)


def _list_jobs(_options: Namespace) -> None:
    """List the built-in jobs."""
    for name in jobs.__all__:
        print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    """Run a built-in job."""
    job = getattr(jobs, options.job)
    job_kwargs = _parse_job_arguments(job, options)
    _write_or_show(
        job(build_session(options.master), options.data, **job_kwargs), options
    )


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.root, options.run_date)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _parse_job_arguments(
    job: Callable[..., DataFrame], options: Namespace
) -> dict[str, Any]:
    """Parse the job's optional arguments, converting each to the type of its default."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    converters = {date: date.fromisoformat, int: int, float: float}
    job_kwargs = {"run_date": options.run_date} if "run_date" in defaults else {}
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{options.job} has no parameter {name!r}; it has {list(defaults)}"
            )
        try:
            job_kwargs[name] = converters.get(type(defaults[name]), str)(raw_value)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from None
    return job_kwargs


def _build_parser() -> ArgumentParser:
    session_args = ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    session_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=utc_today(),
        help="stands in for today",
    )
    warehouse_args = ArgumentParser(add_help=False, parents=[session_args])
    warehouse_args.add_argument("--root", required=True, help="the warehouse's folder")
    source_args = ArgumentParser(add_help=False, parents=[session_args])
    source_args.add_argument(
        "--data", required=True, help="a warehouse, or a folder of bronze exports"
    )
    feed_args = ArgumentParser(add_help=False)
    feed_args.add_argument("feed", choices=list(FEEDS_BY_NAME))
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )

    parser = ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    update = add_command("update", _update, warehouse_args)
    update.add_argument(
        "--landing", required=True, help="holds one folder of CSV files per feed"
    )
    update.add_argument("--files-per-batch", type=int, default=1)
    add_command("publish", _publish, warehouse_args)
    add_command("refresh", _refresh, warehouse_args)
    add_command("compact", _compact, warehouse_args).add_argument(
        "--keep-versions", type=int, default=2
    )
    promote = add_command("promote", _promote, warehouse_args, feed_args)
    promote.add_argument("column")
    promote.add_argument("--type", default="string", help="the column's SQL type")
    purge = add_command("purge", _purge, warehouse_args, feed_args)
    purge.add_argument("--before", type=date.fromisoformat, required=True)
    add_command("expectations", _report_expectations, warehouse_args, output_args)
    add_command("sql", _run_sql, source_args, output_args).add_argument("query")
    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job, source_args, output_args)
    run.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    return parser
