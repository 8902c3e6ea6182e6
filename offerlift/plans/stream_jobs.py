"""Streaming jobs over a data folder's event log, each run to the end of the present input.

Each job keeps one table and one checkpoint for its input under the session's shared checkpoint
root. A later run goes on where the last one stopped, also if that was in the middle, and
returns the whole table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from offerlift.plans.context import EVENTS_TABLE, Campaign, table_path
from offerlift.session import checkpoint_root, files_state
from offerlift.sources.store import load_parquet, newest, save_parquet
from offerlift.streaming import events as S


def _job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its table and checkpoint.

    A log kept as a folder grows, and the job goes on with its new files. If files that were there at an earlier
    run are gone, the log was replaced and the job starts afresh, with a new table. A single file is
    complete, so one that was replaced is another log.
    """
    path = table_path(data_dir, EVENTS_TABLE)
    files = files_state(spark, path)
    root = f"{checkpoint_root(spark)}/offerlift/streams/{job}"
    if len(files) == 1 and files[0][0].endswith(f"/{EVENTS_TABLE}.parquet"):
        return f"{root}-{hashlib.sha256(repr(files).encode()).hexdigest()[:16]}"
    root = f"{root}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    names = {repr(f) for f in files}
    start, known = uuid.uuid4().hex[:12], set()
    if newest(spark, f"{root}/files"):
        rows = load_parquet(spark, f"{root}/files").collect()  # a name for each file of the log
        if {r["file"] for r in rows} <= names:
            start, known = rows[0]["start"], {r["file"] for r in rows}
    if names != known:
        save_parquet(spark.createDataFrame([(start, f) for f in sorted(names)], "start string, file string"), f"{root}/files")
    return f"{root}/{start}"


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log, flatten each payload and append it to the flattened event table."""
    root = _job_folder(spark, "event_ingest", data_dir)
    S.ingest_stream(S.event_stream(spark, table_path(data_dir, EVENTS_TABLE)), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of events per day and kind from the event stream."""
    root = _job_folder(spark, "daily_event_counts", data_dir)
    S.daily_counts_stream(S.event_stream(spark, table_path(data_dir, EVENTS_TABLE)), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchase count, spend and last purchase time per customer from the stream."""
    root = _job_folder(spark, "customer_running_spend", data_dir)
    events = S.event_stream(spark, table_path(data_dir, EVENTS_TABLE))
    S.running_spend_stream(events, f"{root}/table", f"{root}/checkpoint")
    return S.newest_rows(spark, f"{root}/table", ["account_id"])


def stream_send_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First view and completion of every send within its validity window, from the event stream."""
    root = _job_folder(spark, "send_attribution", data_dir)
    S.offer_contacts_stream(S.event_stream(spark, table_path(data_dir, EVENTS_TABLE)), f"{root}/table", f"{root}/checkpoint")
    contacts = S.newest_rows(spark, f"{root}/table", ["account_id", "offer_id"])
    return S.attribute_contacts(contacts, Campaign.of(spark, data_dir).offers)
