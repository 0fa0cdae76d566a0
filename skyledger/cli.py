"""Command-line interface. Each command maps to a job function, and its options to the parameters."""

import argparse
import datetime
import inspect
import os
import sys
import typing
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import clock, queries
from skyledger.operators import (
    climate,
    filing,
    forecasts,
    gaps,
    quality,
    readings,
    runs,
    snapshots,
)
from skyledger.plans import (
    climates,
    convert,
    dashboard,
    exports,
    forecasting,
    hourly,
    ingest,
    maintenance,
    refresh,
    rollups,
)
from skyledger.session import build_session
from skyledger.sources import raw, tables
from skyledger.sources.provider import HttpProvider, Provider, RecordedProvider
from skyledger.streaming import convert as streaming_convert
from skyledger.streaming import daily, fanout, live


def run_query(
    spark: SparkSession, name: str, data_dir: str, today: datetime.date
) -> DataFrame:
    """Run one of the named queries over a dataset folder."""
    registry = queries.get_queries_by_name()
    if name not in registry:
        raise SystemExit(f"no query {name}; choose from {', '.join(sorted(registry))}")
    accepts_today = "today" in inspect.signature(registry[name]).parameters
    return (
        registry[name](spark, data_dir, today)
        if accepts_today
        else registry[name](spark, data_dir)
    )


COMMANDS: dict[str, Callable] = {
    "daily-refresh": refresh.daily_refresh,
    "fetch-day": ingest.fetch_day,
    "fetch-range": ingest.fetch_range,
    "import-files": ingest.import_files,
    "find-misfiled": filing.find_misfiled,
    "missing-dates": gaps.missing_dates,
    "missing-runs": gaps.missing_runs,
    "backfill": ingest.backfill,
    "daily-rollup": rollups.roll_up_raw_folder,
    "rollup-files": rollups.roll_up_files,
    "upsert-days": rollups.upsert_days,
    "historical-rollup": rollups.roll_up_archives,
    "rebuild-timeline": rollups.rebuild_timeline,
    "split-archives": rollups.split_archives,
    "corrected-rollup": readings.corrected_rollup,
    "validate": convert.quarantine,
    "discover-fields": convert.discover_fields,
    "json-to-csv": convert.convert_folder,
    "archive-snapshots": hourly.archive_snapshots,
    "load-snapshots": hourly.load_snapshots,
    "restore-snapshots": hourly.restore_snapshots,
    "hour-coverage": snapshots.hour_coverage,
    "create-table": maintenance.create_daily_table,
    "sql": maintenance.query_daily_table,
    "compact": maintenance.compact_daily_table,
    "scan-files": maintenance.scan_folder,
    "partition": maintenance.partition_folder,
    "repair": maintenance.repair_folder,
    "audit": quality.audit_stations,
    "reconcile": quality.reconcile,
    "export-csv": exports.export_csv,
    "export-extract": exports.export_typed_extract,
    "lookup": exports.answer_lookups,
    "dashboard": dashboard.refresh_dashboard,
    "monthly-summary": climate.monthly_summary,
    "cluster-climates": climates.cluster_climates,
    "refresh-series": forecasting.refresh_series,
    "fit-models": forecasting.fit_models,
    "score-models": forecasting.score_models,
    "forecast": forecasting.publish_forecast,
    "publish-runs": forecasting.publish_runs,
    "forecast-accuracy": runs.accuracy,
    "latest-forecast": runs.latest_forecast,
    "impute": forecasts.impute,
    "stream-daily-rollup": daily.stream_daily_rollup,
    "stream-distinct-readings": daily.stream_distinct_readings,
    "stream-json-to-csv": streaming_convert.stream_json_to_csv,
    "stream-hourly-fanout": fanout.stream_hourly_fanout,
    "stream-condition-counts": live.stream_condition_counts,
    "stream-current-conditions": live.stream_current_conditions,
    "query": run_query,
}


class InputSpec(NamedTuple):
    """A DataFrame job parameter, passed on the command line as a location and loaded by `read`."""

    help: str
    read: Callable[[SparkSession, str], DataFrame]


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    df = spark.read.parquet(location)
    return df.toDF(*[name.lower() for name in df.columns])


def _read_valid_documents(folder: raw.RawFolder) -> DataFrame:
    documents, failures = folder.read()
    if failures is not None:
        examples = ", ".join(
            f"{path} ({error})" for path, error, _ in failures.take(10)
        )
        print(
            f"skipping {failures.count()} in {folder.location}, such as {examples}",
            file=sys.stderr,
        )
    return documents


INPUTS = {
    "stations": InputSpec("Parquet table of stations", _read_parquet),
    "daily": InputSpec("Parquet daily rows, with real or text dates", _read_parquet),
    "stored": InputSpec("Parquet daily rows, with real or text dates", _read_parquet),
    "runs": InputSpec("Parquet table of forecast runs", _read_parquet),
    "requests": InputSpec("Parquet table of lookup requests", _read_parquet),
    "bodies": InputSpec(
        "Parquet table with JSON documents in its body column", _read_parquet
    ),
    "documents": InputSpec(
        "raw folder of daily JSON documents",
        lambda spark, location: _read_valid_documents(
            raw.read_daily_documents(spark, location)
        ),
    ),
    "archives": InputSpec(
        "folder of monthly JSON documents",
        lambda spark, location: _read_valid_documents(raw.archives(spark, location)),
    ),
    "snapshots": InputSpec("hourly snapshots as JSON lines", tables.read_snapshots),
    "forecasts": InputSpec(
        "folder of published forecasts",
        lambda spark, location: tables.forecast_table(spark, location).read(),
    ),
    "arriving_snapshots": InputSpec(
        "folder that gains JSON snapshots", tables.watch_snapshots
    ),
    "arriving_documents": InputSpec(
        "raw folder to watch",
        lambda spark, location: tables.read_stream(
            tables.raw_documents_table(spark, location)
        ),
    ),
    "arriving_rows": InputSpec(
        "daily table to watch",
        lambda spark, location: tables.read_stream(tables.daily_table(spark, location)),
    ),
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_types = typing.get_args(parameter.annotation) or (parameter.annotation,)
    has_default = parameter.default is not parameter.empty
    required = not has_default and type(None) not in param_types
    option_kwargs = {
        "required": required,
        "default": parameter.default if has_default else None,
    }
    if parameter.name == "today" and required:
        parser.add_argument(
            flag, type=clock.run_day, default=clock.today(), metavar="yyyyMMdd"
        )
    elif parameter.name == "provider":
        help_text = "URL with {station}, {date} and any $VARIABLES, or a Parquet table of responses"
        parser.add_argument(flag, required=True, help=help_text)
        parser.add_argument(
            "--max-requests", type=int, default=HttpProvider.max_requests
        )
        parser.add_argument(
            "--max-attempts", type=int, help="budget of a retry; by default none"
        )
        parser.add_argument(
            "--slice-requests", type=int, default=HttpProvider.slice_requests
        )
    elif DataFrame in param_types:
        parser.add_argument(flag, required=required, help=INPUTS[parameter.name].help)
        if parameter.name in ("daily", "stored"):
            parser.add_argument(
                "--station", help="the station, if the rows have no such column"
            )
    elif datetime.date in param_types:
        parser.add_argument(
            flag, type=clock.run_day, metavar="yyyyMMdd", **option_kwargs
        )
    elif bool in param_types:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(flag, type=param_types[0], **option_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="skyledger")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output", help="store the result as Parquet; without it, preview it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _create_provider(spark: SparkSession, location: str, options: dict) -> Provider:
    if location.startswith(("http://", "https://")):
        limits = [
            options[name] for name in ("max_requests", "max_attempts", "slice_requests")
        ]
        return HttpProvider(os.path.expandvars(location), *limits)
    return RecordedProvider(_read_parquet(spark, location))


def _resolve_argument(spark: SparkSession, name: str, options: dict) -> object:
    if name == "spark":
        return spark
    if name == "provider":
        return _create_provider(spark, options[name], options)
    if name not in INPUTS or options[name] is None:
        return options[name]
    df = INPUTS[name].read(spark, options[name])
    if options.get("station") and "station" not in df.columns:
        return df.withColumn("station", F.lit(options["station"]))
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    spark = build_session(f"skyledger {options['command']}")
    parameters = inspect.signature(job).parameters
    result = job(
        **{name: _resolve_argument(spark, name, options) for name in parameters}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and options["output"]:
        result.write.parquet(options["output"])
    elif result is not None:
        result.show(truncate=40)
