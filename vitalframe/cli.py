"""Command-line interface. Prints reports to stdout as JSON lines; exits with 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.catalog import Query, all_queries
from vitalframe.defaults import HOME_ZONE, LOOKBACK_DAYS
from vitalframe.jobs.adoption import import_personal_table
from vitalframe.jobs.compaction import compact_responses
from vitalframe.jobs.erasure import erase_folder
from vitalframe.jobs.export import build_monthly_documents
from vitalframe.jobs.fetch import MAX_CONCURRENT_REQUESTS, fetch_and_land_responses
from vitalframe.jobs.ingest import ingest, ingest_and_rebuild_view
from vitalframe.jobs.legacy import conform_sleep_files
from vitalframe.jobs.nightly import fetch_and_ingest_nightly
from vitalframe.jobs.publishing import publish, list_stale_snapshots
from vitalframe.jobs.refresh import upsert_and_refresh
from vitalframe.jobs.upserts import upsert_batches, process_backlog
from vitalframe.operators.validation import validate_raw_responses, filter_by_feeds
from vitalframe.plans.backfill import plan_backfill_requests
from vitalframe.plans.requests import plan_run
from vitalframe.plans.retries import plan_retry_requests
from vitalframe.schemas import (
    FEEDS,
    FEEDS_BY_NAME,
    HEART,
    LEGACY_SLEEP,
    RESPONSES,
    SOURCE_TABLES,
    STEPS,
    USERS,
    WEIGHT,
    Feed,
    TableSpec,
)
from vitalframe.session import build_session
from vitalframe.sources.parquet import write_parquet
from vitalframe.sources.store import list_stored_tables
from vitalframe.sources.tables import (
    open_table,
    read_raw_table,
    read_batches,
    read_feeds,
    read_table,
    register_views,
    table_exists,
)
from vitalframe.streaming import collectors, daily_health, scale, tracker
from vitalframe.streaming.ingest import build_ingest_writer
from vitalframe.streaming.runner import read_stream, run_stream
from vitalframe.views.daily_health import DAILY_HEALTH

log = logging.getLogger(__name__)

Options = argparse.Namespace

# Parsers for query parameters passed as strings, keyed by the type of the parameter's default.
_PARAMETER_TYPES: dict[type, Callable[[str], object]] = {
    bool: json.loads,
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    Feed: FEEDS_BY_NAME.__getitem__,
}
_STREAMS = (
    "ingest",
    "daily-health",
    "latest-weight",
    "weekly-steps",
    "heart-alerts",
    "error-rates",
    "sessions",
    "silent-feeds",
)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except Exception:
        log.exception("the %s command failed", options.name)
        return 1
    return 0


def _fetch(options: Options) -> None:
    """Send the planned requests and land the raw responses."""
    spark = build_session()
    users_df = read_table(spark, options.data, USERS)
    feeds = _get_selected_feeds(options)
    if options.plan == "backfill":
        tables = read_feeds(
            spark, _get_store_dir(options), [feed for feed in feeds if feed.is_daily]
        )
        requests_df = plan_backfill_requests(
            users_df, tables, options.as_of, options.lookback_days
        )
    elif options.plan == "retries":
        validated_df = validate_raw_responses(
            filter_by_feeds(_read_landed_responses(options), feeds), feeds
        )
        requests_df = plan_retry_requests(
            users_df, validated_df, options.as_of, options.lookback_days
        )
    else:
        requests_df = plan_run(users_df, options.as_of, options.lookback_days, feeds)
    transport = pkgutil.resolve_name(options.transport)()
    now = datetime.now(UTC)
    landed_df = fetch_and_land_responses(
        requests_df, transport, options.data, now, options.max_concurrent
    )
    _print_json_lines(
        row.asDict()
        for row in landed_df.groupBy("feed", "http_status").count().collect()
    )


def _ingest(options: Options) -> None:
    """Validate landed responses and upsert them into the stored tables."""
    responses_df = _read_landed_responses(options)
    feeds = _get_selected_feeds(options)
    reports = ingest(
        responses_df, _get_store_dir(options), feeds, options.strict, options.data
    )
    _print_json_lines(map(asdict, reports))


def _nightly(options: Options) -> None:
    """Fetch all four feeds, ingest only those responses, and refresh the affected view dates."""
    reports = fetch_and_ingest_nightly(
        read_table(build_session(), options.data, USERS),
        pkgutil.resolve_name(options.transport)(),
        _get_store_dir(options),
        options.as_of,
        options.zone,
        options.strict,
        start_from=options.data,
        max_concurrent=options.max_concurrent,
    )
    _print_json_lines({"as_of": options.as_of, **asdict(report)} for report in reports)


def _replay(options: Options) -> None:
    """Ingest the response log for all four feeds, then fully rebuild the daily view."""
    responses_df = _read_landed_responses(options)
    store_dir = _get_store_dir(options)
    reports = ingest_and_rebuild_view(
        responses_df, store_dir, options.zone, options.strict, options.data
    )
    _print_json_lines(map(asdict, reports))


def _publish(options: Options) -> None:
    """Publish the four tables and the daily view as plain Parquet at stable paths."""
    spark = build_session()
    specs = [*(feed.stored for feed in FEEDS), DAILY_HEALTH]
    existing_specs = [
        spec for spec in specs if table_exists(spark, _get_store_dir(options), spec)
    ]
    _print_json_lines(
        {"path": path}
        for path in publish(spark, _get_store_dir(options), existing_specs)
    )


def _export(options: Options) -> None:
    """Export every user's history as JSON lines, one document per month."""
    tables = read_feeds(build_session(), _get_store_dir(options))
    build_monthly_documents(tables, options.zone).write.text(options.target)


def _upsert(options: Options) -> None:
    """Upsert the pending typed batches into the stored tables."""
    spark = build_session()
    for feed, batches_df in read_batches(
        spark, options.data, _get_selected_feeds(options)
    ).items():
        table = open_table(spark, _get_store_dir(options), feed.stored, options.data)
        if options.backlog:
            report = {
                "weeks_applied": process_backlog(table, batches_df, options.backlog)
            }
        else:
            report = asdict(upsert_batches(table, batches_df))
        _print_json_lines([{"feed": feed.name, **report}])


def _refresh(options: Options) -> None:
    """Upsert the pending typed batches and recompute the affected dates in the daily view."""
    spark = build_session()
    batches = read_batches(spark, options.data)
    upsert_and_refresh(
        spark, _get_store_dir(options), batches, options.zone, options.data
    )


def _adopt(options: Options) -> None:
    """Upsert a single-user Parquet table, which has no user_id column, into a store."""
    feed = FEEDS_BY_NAME[options.feed]
    report = import_personal_table(
        build_session(), options.path, options.user, feed, options.data
    )
    _print_json_lines([asdict(report)])


def _conform(options: Options) -> None:
    """Convert the legacy sleep files and write a table of rejected users."""
    legacy_df = read_raw_table(build_session(), options.data, LEGACY_SLEEP)
    converted_df, rejected_df = conform_sleep_files(legacy_df, _get_store_dir(options))
    _print_json_lines(
        [
            {
                "rows_converted": converted_df.count(),
                "users_rejected": rejected_df.count(),
            }
        ]
    )


def _compact(options: Options) -> None:
    """Compact the response log, storing each run of identical responses once."""
    compact_responses(
        read_table(build_session(), options.data, RESPONSES), _get_store_dir(options)
    )


def _erase(options: Options) -> None:
    """Rewrite the tables in the data directory or a store, excluding users who withdrew consent."""
    spark = build_session()
    source_dir = _get_store_dir(options)
    _print_json_lines(
        map(
            asdict,
            erase_folder(
                spark, source_dir, options.target, options.as_of, options.data
            ),
        )
    )


def _files(options: Options) -> None:
    """List the Parquet files that hold the current rows of a store's tables."""
    for table in list_stored_tables(build_session(), _get_store_dir(options)):
        _print_json_lines(
            {"table": table.spec.name, "path": path} for path in table.paths()
        )


def _superseded(options: Options) -> None:
    """List the files and directories in a store that are no longer read and can be deleted."""
    spark = build_session()
    store_dir = _get_store_dir(options)
    paths = [
        path
        for table in list_stored_tables(spark, store_dir)
        for path in table.superseded_paths()
    ]
    _print_json_lines(
        {"path": path} for path in paths + list_stale_snapshots(spark, store_dir)
    )


def _stream(options: Options) -> None:
    """Stream files that land in the data directory into tables in a separate store."""
    if _get_store_dir(options).rstrip("/") == options.data.rstrip("/"):
        raise ValueError("a stream needs a --store other than its data folder")
    run_stream(_build_stream_writer(build_session(), options), options.every)


def _query(options: Options) -> None:
    """Run a named query and either show its first rows or write the full result."""
    query_fn = all_queries()[options.query]
    parameters = _parse_query_parameters(query_fn, options.set)
    _write_or_show(
        query_fn(build_session(), options.data, **parameters), options.output
    )


def _sql(options: Options) -> None:
    """Run Spark SQL against the data directory's tables and its published daily view."""
    spark = build_session()
    register_views(spark, options.data, [USERS, *SOURCE_TABLES, DAILY_HEALTH])
    _write_or_show(spark.sql(options.statement), options.output)


def _list(options: Options) -> None:
    """List the named queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")


def _build_stream_writer(spark: SparkSession, options: Options) -> DataStreamWriter:
    data_dir = options.data
    store_dir = _get_store_dir(options)

    def read_source(spec: TableSpec) -> DataFrame:
        return read_stream(spark, data_dir, spec, options.files_per_batch)

    match options.stream:
        case "ingest":
            return build_ingest_writer(read_source(RESPONSES), store_dir, data_dir)
        case "daily-health":
            streams = {feed: read_source(feed.incoming) for feed in FEEDS}
            return daily_health.build_daily_view_writer(
                streams, store_dir, options.zone
            )
        case "latest-weight":
            return scale.build_recent_weights_writer(
                read_source(WEIGHT.incoming), store_dir
            )
        case "weekly-steps":
            return tracker.build_weekly_steps_writer(
                read_source(STEPS.incoming), store_dir
            )
        case "heart-alerts":
            stored_df = read_table(spark, data_dir, HEART.stored)
            return tracker.build_heart_alerts_writer(
                read_source(HEART.incoming), stored_df, store_dir
            )
        case "error-rates":
            return collectors.build_error_rates_writer(
                read_source(RESPONSES), store_dir
            )
        case "sessions":
            return scale.build_sessions_writer(read_source(WEIGHT.stored), store_dir)
        case _:
            return collectors.build_inactivity_writer(read_source(RESPONSES), store_dir)


def _read_landed_responses(options: Options) -> DataFrame:
    responses_df = read_table(build_session(), options.data, RESPONSES)
    if options.since is None:
        return responses_df
    since = datetime.combine(options.since, datetime.min.time(), UTC)
    return responses_df.filter(responses_df["fetched_at"] >= since)


def _get_store_dir(options: Options) -> str:
    return options.store or options.data


def _get_selected_feeds(options: Options) -> list[Feed]:
    return [feed for feed in FEEDS if not options.feed or feed.name in options.feed]


def _parse_query_parameters(
    query_fn: Query, assignments: Sequence[str]
) -> dict[str, object]:
    parameters = inspect.signature(query_fn).parameters
    pairs = (assignment.split("=", 1) for assignment in assignments)
    return {
        name: _PARAMETER_TYPES[type(parameters[name].default)](value)
        for name, value in pairs
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_parquet(df, output_path)
    else:
        df.show(truncate=40)


def _print_json_lines(records: Iterable[dict]) -> None:
    for record in records:
        print(json.dumps(record, default=str))


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "query": {"help": "a name from the list command"},
        "statement": {},
        "stream": {"choices": _STREAMS},
        "feed": {"choices": list(FEEDS_BY_NAME)},
        "path": {"help": "Parquet file or folder"},
        "--user": {"required": True, "help": "the user_id to store the rows under"},
        "--data": {"required": True, "help": "folder with the input tables"},
        "--store": {
            "help": "folder of the tables to maintain (default: the data folder)"
        },
        "--target": {"required": True, "help": "new folder to write to"},
        "--output": {"help": "new folder to write the result to, as Parquet"},
        "--feed": {
            "action": "append",
            "choices": list(FEEDS_BY_NAME),
            "help": "default: all",
        },
        "--zone": {"default": HOME_ZONE, "help": "time zone that dates the weigh-ins"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
        "--since": {
            "type": date.fromisoformat,
            "help": "skip pulls before this UTC date",
        },
        "--lookback-days": {"type": int, "default": LOOKBACK_DAYS},
        "--strict": {
            "action": "store_true",
            "help": "write nothing if any pull is rejected",
        },
        "--plan": {"choices": ("regular", "backfill", "retries"), "default": "regular"},
        "--transport": {
            "required": True,
            "help": "module:function that returns a Transport",
        },
        "--max-concurrent": {
            "type": int,
            "default": MAX_CONCURRENT_REQUESTS,
            "help": "requests in flight",
        },
        "--backlog": {
            "metavar": "NAME",
            "help": "apply week by week, resuming under this name",
        },
        "--every": {"help": "keep running with this interval, such as '5 minutes'"},
        "--files-per-batch": {"type": int},
        "--set": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    }
    commands = {
        _fetch: "--data --store --transport --feed --as-of --lookback-days --plan --since "
        "--max-concurrent",
        _ingest: "--data --store --feed --since --strict",
        _nightly: "--data --store --transport --as-of --zone --strict --max-concurrent",
        _replay: "--data --store --zone --since --strict",
        _publish: "--data --store",
        _export: "--data --store --target --zone",
        _upsert: "--data --store --feed --backlog",
        _refresh: "--data --store --zone",
        _adopt: "feed path --user --data",
        _conform: "--data --store",
        _compact: "--data --store",
        _erase: "--data --store --target --as-of",
        _files: "--data --store",
        _superseded: "--data --store",
        _stream: "stream --data --store --zone --every --files-per-batch",
        _query: "query --data --output --set",
        _sql: "statement --data --output",
        _list: "",
    }
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for command, argument_names in commands.items():
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in argument_names.split():
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
