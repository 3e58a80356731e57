"""Nightly collector job: fetch responses, ingest them incrementally and refresh the affected dates.

Every step is idempotent. A restart neither resends requests whose responses have landed nor
reparses accepted responses, and nights may be ingested in any order.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE, RUN_DATE
from vitalframe.jobs.fetch import MAX_CONCURRENT_REQUESTS, fetch_and_land_responses
from vitalframe.jobs.ingest import (
    FeedReport,
    union_headline_measures,
    screened,
    upsert_accepted,
)
from vitalframe.jobs.quarantine import quarantine
from vitalframe.jobs.refresh import update_view
from vitalframe.operators.merge import semi_join
from vitalframe.operators.validation import VALIDATED_RESPONSES, extract_batches
from vitalframe.plans.requests import plan_run
from vitalframe.schemas import FEEDS, RESPONSES, USERS
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import WriterRun, StoredTable
from vitalframe.sources.tables import read_feeds, read_table
from vitalframe.sources.transport import RecordedTransport, Transport

# A fixed time of day keeps ``fetched_at`` deterministic, so a restart finds its earlier pulls.
PULL_TIME = time(12, tzinfo=UTC)
ACCEPTED_RESPONSES = replace(VALIDATED_RESPONSES, name="accepted_responses")


def fetch_and_ingest_nightly(
    users: DataFrame,
    transport: Transport,
    store_dir: str,
    as_of: date,
    zone: str = HOME_ZONE,
    strict: bool = False,
    start_from: str | None = None,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> list[FeedReport]:
    """Fetch all feeds for users active on ``as_of`` into the response log, then ingest them."""
    fetched_at = datetime.combine(as_of, PULL_TIME)
    requests = plan_run(users, as_of)
    landed = fetch_and_land_responses(
        requests, transport, store_dir, fetched_at, max_concurrent
    )
    return ingest_nightly_responses(landed, store_dir, as_of, zone, strict, start_from)


def ingest_nightly_responses(
    landed: DataFrame,
    store_dir: str,
    as_of: date,
    zone: str = HOME_ZONE,
    strict: bool = False,
    start_from: str | None = None,
) -> list[FeedReport]:
    """Upsert one night's ``landed`` responses and refresh the affected dates in the daily view.

    Clock skew makes the stored timestamps unreliable for ordering rows. Accepted responses are
    therefore kept in parsed form, and a late-arriving run is merged with the responses that later
    runs fetched for the same keys.
    """
    spark = landed.sparkSession
    fetched_at = F.lit(datetime.combine(as_of, PULL_TIME))
    is_current_run = F.col("fetched_at") == fetched_at
    journal = StoredTable(spark, store_dir, ACCEPTED_RESPONSES)
    writer_id = f"night of {as_of}"
    if not journal.last_run(writer_id):
        with screened(landed.filter(is_current_run), FEEDS, strict) as (
            accepted,
            invalid,
            reports,
        ):
            quarantine(invalid, store_dir)
            journal.append(
                accepted,
                WriterRun(writer_id, 0, json.dumps(list(map(asdict, reports)))),
            )
    reports = [
        FeedReport(**fields) for fields in json.loads(journal.last_run(writer_id).note)
    ]

    files = [
        file for file in journal.files if file.month >= as_of.replace(day=1).isoformat()
    ]
    current_and_later = journal.read(files).filter(F.col("fetched_at") >= fetched_at)
    batches = {
        feed: extract_batches(current_and_later.filter(is_current_run), feed)
        for feed in FEEDS
    }
    if not current_and_later.filter(~is_current_run).isEmpty():
        batches = {
            f: semi_join(extract_batches(current_and_later, f), batch, f.key)
            for f, batch in batches.items()
        }
    reports = upsert_accepted(spark, store_dir, batches, reports, start_from)
    update_view(spark, store_dir, batches, zone)
    return reports


@query
def nightly_fetch_and_ingest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    nights: int = 2,
    strict: bool = False,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Simulate ``nights`` collector runs starting on ``as_of`` by replaying the response log.

    Returns every row of the four final tables, with the feed's headline measure as ``value``.
    """
    store_dir = new_scratch_path(spark, "store")
    users = read_table(spark, data_dir, USERS)
    transport = RecordedTransport(read_table(spark, data_dir, RESPONSES))
    for day_offset in range(nights):
        run_date = as_of + timedelta(day_offset)
        fetch_and_ingest_nightly(
            users,
            transport,
            store_dir,
            run_date,
            HOME_ZONE,
            strict,
            data_dir,
            max_concurrent,
        )
    return union_headline_measures(read_feeds(spark, store_dir))
