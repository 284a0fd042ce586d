"""Command-line interface with one subcommand per batch job, streaming job and query.

Each command's options are derived from its function signature. DataFrame parameters are named
after source tables and are loaded from the directory given by ``--data-dir``.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from martwork.lake import (
    countries,
    exports,
    feed_files,
    gold_refresh,
    landing_zone,
    medallion,
    multi_source,
    order_analytics,
    reseller_orders,
    sales_cleaning,
    store_dumps,
    timestamps,
    web_logs,
)
from martwork.queries import all_queries
from martwork.session import build_session
from martwork.sources.csv_files import read_csv
from martwork.sources.tables import read_table, run_sql
from martwork.streaming import matching, orders, payments, shop
from martwork.streaming.runner import run_streams, stream_table
from martwork.warehouse import (
    backfill,
    bookkeeping,
    change_cycle,
    customer_dimension,
    daily_payments,
    dated_sales,
    incremental,
    keyed_sales,
    order_load,
    order_updates,
    reporting,
    star,
)

JOBS = (
    run_sql,
    read_csv,
    landing_zone.read_received_files,
    sales_cleaning.publish_clean_sales,
    sales_cleaning.screen_orders,
    countries.load_country_layers,
    order_analytics.load_order_analytics,
    medallion.load_medallion,
    medallion.inspect_lake,
    store_dumps.land_store_dumps,
    store_dumps.load_store_dumps,
    store_dumps.stage_drifted_dumps,
    reseller_orders.load_reseller_orders,
    web_logs.load_web_log_totals,
    exports.transfer_orders,
    exports.archive_customer_feed,
    exports.cluster_order_feed,
    exports.export_staff_list,
    feed_files.land_order_feed,
    feed_files.compact_order_feed,
    gold_refresh.refresh_gold,
    gold_refresh.rebuild_gold,
    multi_source.load_all_orders,
    timestamps.load_timed_orders,
    incremental.load_sales_increment,
    incremental.extract_changes,
    order_load.load_orders,
    order_updates.merge_order_batch,
    order_updates.load_original_orders,
    order_updates.apply_delete_requests,
    order_updates.apply_refunds,
    order_updates.replicate_orders,
    customer_dimension.overwrite_customers,
    customer_dimension.version_customers,
    customer_dimension.rebuild_city_history,
    customer_dimension.register_customers,
    keyed_sales.load_keyed_sales,
    star.load_star_schema,
    star.load_sales_mart,
    star.load_date_dimension,
    daily_payments.load_daily_payments,
    backfill.load_day,
    backfill.backfill_days,
    bookkeeping.read_step_log,
    change_cycle.change_orders,
    change_cycle.sync_order_sales,
    dated_sales.load_city_versions,
    dated_sales.load_dated_sales,
    reporting.load_reporting_tables,
    reporting.query_warehouse,
    reporting.list_superseded,
)
STREAMING_JOBS = (
    orders.ingest_order_changes,
    orders.drop_redeliveries,
    orders.maintain_sales_fact,
    matching.match_payments,
    payments.maintain_hourly_totals,
    shop.refine_shop_orders,
)
# These jobs also read streams, but return a result after processing all available data.
AVAILABLE_NOW_JOBS = (orders.count_hourly_changes, orders.publish_hourly_orders)

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its first rows, or write the full result to ``--save-to``."""
    options = build_parser().parse_args(argv)
    spark = build_session(f"martwork {options.command.__name__}")
    read = (
        stream_table
        if options.command in (*STREAMING_JOBS, *AVAILABLE_NOW_JOBS)
        else read_table
    )
    result = _run_command(options, spark, read)
    if options.command in STREAMING_JOBS:
        run_streams(result, options.every)
    elif options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands, using their docstrings as help text."""
    parser = argparse.ArgumentParser(prog="martwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in (*JOBS, *STREAMING_JOBS, *AVAILABLE_NOW_JOBS, *all_queries().values()):
        description = inspect.getdoc(func)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            func.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=func)
        _add_options(subparser, func)
    return parser


def _add_options(command: argparse.ArgumentParser, func: Callable[..., Any]) -> None:
    parameters = inspect.signature(func).parameters.values()
    if any(parameter.annotation is DataFrame for parameter in parameters):
        command.add_argument(
            "--data-dir", required=True, help="the folder of the source tables"
        )
    for parameter in parameters:
        if argument_options := _get_argument_options(parameter.annotation):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **argument_options,
            )
    if func in STREAMING_JOBS:
        command.add_argument(
            "--every", help='keep running, with a batch every "1 minute", say'
        )
    else:
        command.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )


def _get_argument_options(annotation: Any) -> dict[str, Any] | None:
    """Return ``add_argument`` kwargs for a type annotation, or None if the type is unsupported."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence and type_args[0] in _PARSERS:
        return {"type": _PARSERS[type_args[0]], "nargs": "+"}
    if origin is Mapping and type_args[1] in _PARSERS:
        return {"type": json.loads, "metavar": "JSON"}
    return (
        {"type": _PARSERS[annotation]}
        if origin is None and annotation in _PARSERS
        else None
    )


def _run_command(
    options: argparse.Namespace, spark: SparkSession, read: Callable[..., DataFrame]
) -> Any:
    kwargs = {}
    for name, parameter in inspect.signature(options.command).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is DataFrame:
            kwargs[name] = read(spark, options.data_dir, name)
        elif name in options:
            kwargs[name] = getattr(options, name)
    return options.command(**kwargs)
