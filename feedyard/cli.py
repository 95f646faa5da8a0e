"""Run a job or a built-in query from the command line.

Each job parameter is exposed as an option. STORE is a directory, a table is STORE/NAME, and ROWS is a table
or a Parquet path. Timestamps are ISO 8601 in UTC, and durations look like 30s, 15m, 4h or 2d.
"""

import argparse
import dataclasses
import inspect
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedyard.catalog import get_builtin_queries
from feedyard.plans import maintenance
from feedyard.plans.board import grading
from feedyard.plans.contacts import sync as contacts
from feedyard.plans.duty import logs
from feedyard.plans.fleet import devices, registry, vehicles
from feedyard.plans.hr import groups, profiles
from feedyard.plans.hr.extract import extract_hr
from feedyard.plans.telematics import archive
from feedyard.plans.telematics.extract import extract_telematics
from feedyard.plans.telematics.sync import sync_fleet_events
from feedyard.plans.timeoff import sync as timeoff
from feedyard.plans.timeoff.recovery import recover_timeoff
from feedyard.plans.timeoff.replay import replay_timeoff
from feedyard.plans.warehouse.publishing import publish_warehouse
from feedyard.plans.warehouse.sync_all import sync_warehouse
from feedyard.session import build_session
from feedyard.sources import (
    csv_export,
    csv_files,
    database,
    new_tables,
    parquet_files,
    sql_names,
)
from feedyard.sources.store import Store, Table
from feedyard.streaming import ingest, sync, views


def list_unused_files(store: Store) -> None:
    """Print the directories in a store that no table references, so they can be cleaned up."""
    for path in store.unused_paths():
        print(path)


def run_sql(store: Store, statement: str) -> DataFrame:
    """Run a SQL query against the named tables in a store."""
    sql_names.register_names(store)
    return store.spark.sql(statement)


JOBS: tuple[Callable[..., Any], ...] = (
    extract_hr,
    extract_telematics,
    sync_fleet_events,
    archive.archive_batch,
    archive.compact_archive,
    archive.read_archive_window,
    archive.archive_inventory,
    sync_warehouse,
    publish_warehouse,
    sql_names.name_table,
    sql_names.register_names,
    sql_names.tidy_catalog,
    run_sql,
    profiles.sync_profiles,
    profiles.preview_profile_sync,
    profiles.prune_profile_log,
    groups.sync_groups,
    groups.build_staff_table,
    timeoff.sync_timeoff,
    timeoff.load_timeoff_report,
    timeoff.migrate_timeoff_table,
    replay_timeoff,
    recover_timeoff,
    contacts.sync_contacts_from_rows,
    contacts.sync_contacts_from_profiles,
    devices.refresh_device_status,
    devices.sync_device_locations,
    registry.refresh_driver_table,
    vehicles.refresh_vehicle_table,
    logs.refresh_duty_logs,
    logs.refresh_duty_and_drivers,
    grading.load_csv_files,
    grading.promote_grading_table,
    csv_files.combine_csv_folder,
    csv_export.parquet_to_csv,
    csv_export.refresh_csv_export,
    parquet_files.load_by_name,
    parquet_files.load_new_files,
    new_tables.table_from_csv_folder,
    new_tables.table_from_parquet_folder,
    database.publish_table,
    database.import_table,
    maintenance.sync_change_log,
    maintenance.refresh_snapshot,
    maintenance.drain_staging,
    maintenance.prune_staging,
    maintenance.delete_absent_rows,
    maintenance.migrate_table,
    maintenance.copy_table,
    maintenance.compact_table,
    list_unused_files,
    ingest.ingest_files,
    ingest.ingest_timeoff,
    ingest.ingest_grading_lines,
    ingest.ingest_csv_files,
    views.follow_groups,
    views.follow_timeoff_batches,
    views.follow_device_positions,
    views.follow_exception_counts,
    sync.follow_device_snapshots,
    sync.follow_profiles,
    sync.follow_duty_logs,
    sync.follow_timeoff,
)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``36h``."""
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{units[text[-1]]: int(text[:-1])})


def name_and_value(text: str) -> tuple[str, str]:
    """Parse a key-value pair such as ``leave_end=date``."""
    name, value = text.split("=", 1)
    return name, value


# The argparse settings for each parameter type. Any other type is passed as a string.
_OPTIONS = {
    DataFrame: {"metavar": "ROWS"},
    Table: {"metavar": "STORE/NAME"},
    Store: {"metavar": "STORE"},
    datetime: {"metavar": "TIME", "type": datetime.fromisoformat},
    timedelta: {"metavar": "DURATION", "type": duration},
    int: {"metavar": "N", "type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence: {"nargs": "*"},
    Mapping: {"nargs": "*", "metavar": "NAME=VALUE", "type": name_and_value},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``query`` for the built-in queries."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "feedyard", description=__doc__, formatter_class=formatter
    )
    conf_kwargs = {
        "action": "append",
        "default": [],
        "type": name_and_value,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--conf",
        help="a Spark setting that overrides the recommended one",
        **conf_kwargs,
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    queries = get_builtin_queries()
    epilog = "\n".join(
        f"{name}: {_get_help_summary(query)}" for name, query in queries.items()
    )
    subparser = subparsers.add_parser(
        "query",
        help="Run a ready-made query.",
        epilog=epilog,
        formatter_class=formatter,
    )
    subparser.add_argument("name", choices=queries, metavar="NAME")
    subparser.add_argument(
        "data_dir", help="the folder that holds one <feed>.parquet for each raw feed"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, first rows are shown",
    )
    subparser.set_defaults(job=_run_query)

    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(job),
            description=inspect.getdoc(job),
            formatter_class=formatter,
        )
        _add_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await termination if it returns a streaming query or show the first rows of a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session(conf=dict(options["conf"]))
    result = _call_with_options(options.pop("job"), options, spark)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame | None:
    result_df = get_builtin_queries()[name](spark, data_dir)
    return result_df if output is None else result_df.write.parquet(output)


def _get_help_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _iter_typed_parameters(
    function: Callable[..., Any],
) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield each parameter with its annotated type, stripped of ``| None`` and type arguments."""
    hints = get_type_hints(
        function, localns={param_type.__name__: param_type for param_type in _OPTIONS}
    )
    for parameter in inspect.signature(function).parameters.values():
        param_type = hints[parameter.name]
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        yield parameter, get_origin(param_type) or param_type


def _is_option_group(param_type: type) -> bool:
    return dataclasses.is_dataclass(param_type) and param_type not in _OPTIONS


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., Any], prefix: str = ""
) -> None:
    for parameter, param_type in _iter_typed_parameters(function):
        name = prefix + parameter.name
        if _is_option_group(param_type):
            _add_options(parser, param_type, f"{name}_")
        elif param_type is not SparkSession:
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            )
            flag = "--" + name.replace("_", "-")
            option_kwargs = _OPTIONS.get(param_type, {})
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **option_kwargs,
            )


def _call_with_options(
    function: Callable[..., Any],
    options: Mapping[str, Any],
    spark: SparkSession,
    prefix: str = "",
) -> Any:
    kwargs = {}
    for parameter, param_type in _iter_typed_parameters(function):
        name = prefix + parameter.name
        if param_type is SparkSession:
            kwargs[parameter.name] = spark
        elif _is_option_group(param_type):
            kwargs[parameter.name] = _call_with_options(
                param_type, options, spark, f"{name}_"
            )
        elif name in options:
            kwargs[parameter.name] = _open(param_type, options[name], spark)
    return function(**kwargs)


def _open(param_type: type, value: Any, spark: SparkSession) -> Any:
    if param_type is Store:
        return Store(spark, value)
    if param_type in (Table, DataFrame):
        store_dir, _, table_name = value.rstrip("/").rpartition("/")
        store = Store(spark, store_dir or ".")
        if param_type is Table:
            return store.table(table_name)
        return (
            store.table(table_name).read()
            if table_name in store.snapshots()
            else spark.read.parquet(value)
        )
    return dict(value) if param_type is Mapping else value
