"""Structured Streaming jobs over the event log: ingest, daily counts, running spend and answers to sends.

Each job reads the log with the explicit nested schema, keeps its progress and state in a
checkpoint folder on shared storage, and writes its result with a sink that survives a
restart: the file sink for appends (its commit log drops half-written batches), an overwrite
for a complete aggregate, and a table of changes for running values per key. With
``available_now`` the job processes everything present and stops; without it, it keeps running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.operators.prepare import flatten_payload
from offerlift.session import broadcast_bounded
from offerlift.sources.schemas import EVENTS_SCHEMA
from offerlift.sources.store import complete_versions


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The event log at ``path`` (a Parquet file or folder) as a stream, never inferring types.

    The file source watches a folder; a single file is watched as a one-file pattern in its
    parent folder, so later files of the same name pattern are not picked up by mistake.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(jvm_path):
        name = jvm_path.getName()
        path = f"{jvm_path.getParent().toString()}/{name[:-1]}[{name[-1]}]"
    return spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def _run(writer, available_now: bool) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()


def ingest_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Flatten each event's payload and append it to the flattened event table at ``out_path``."""
    writer = (
        flatten_payload(events)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, available_now)


def daily_counts_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Running count of events per day and kind, late rows counted in their own day.

    No watermark: a row for an old day still updates that day's count. The state has one row
    per day and kind, so it stays small however long the log grows. Every batch replaces the
    output with the complete counts, so a repeated batch after a restart writes the same table.
    """
    counts = events.groupBy(
        F.floor("time_since_test_start").cast("long").alias("day"), F.col("event")
    ).agg(F.count(F.lit(1)).alias("n"))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def _write_changes(out_path: str):
    """Sink for aggregates in update mode: every batch leaves the rows it changed in a version of its own.

    A batch that is replayed after a restart writes its own version again, from the same state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/v={batch_id}")

    return write


def newest_rows(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """The last written row of every key in a table of changes."""
    versions = [f"{out_path}/v={v}" for v in complete_versions(spark, out_path)]
    changes = spark.read.option("basePath", out_path).parquet(*versions)
    others = [c for c in changes.columns if c not in (*keys, "v")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "v").alias("row"))
    return newest.select(*keys, "row.*")


def running_spend_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Per customer: running purchase count, spend and latest purchase time.

    The aggregate runs in update mode, so each batch writes only the customers it changed, with their
    full running totals from the state store; :func:`newest_rows` reads the present totals.
    """
    tx = events.filter(F.col("event") == D.TRANSACTION)
    totals = tx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(F.col("value").getField("amount")).alias("total_spend"),
        F.max("time_since_test_start").alias("last_t"),
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_write_changes(out_path)).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def offer_contacts_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Per customer and offer: all times at which it was sent, viewed and completed.

    Sets of times do not depend on the order in which events arrive, and a repeated event adds nothing, so a view
    may come before the send that it answers. There is no watermark, since an event may be of use
    however late it is. Each batch writes only the customers and offers that it changed.
    """
    flat = flatten_payload(events).where(F.col("offer_id").isNotNull())
    times = lambda kind, name: F.collect_set(F.when(F.col("event") == kind, F.col("t"))).alias(name)
    contacts = flat.where(F.col("event").isin(D.RECEIVED, D.VIEWED, D.COMPLETED)).groupBy("account_id", "offer_id").agg(
        times(D.RECEIVED, "sent"), times(D.VIEWED, "views"), times(D.COMPLETED, "completions")
    )
    writer = contacts.writeStream.outputMode("update").foreachBatch(_write_changes(out_path)).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def attribute_contacts(contacts: DataFrame, offers: DataFrame) -> DataFrame:
    """First view and completion within each send's validity window, from the times of all contacts."""
    catalogue = broadcast_bounded(offers.select("offer_id", "duration", "discount_value"), D.MAX_CATALOGUE_ROWS)
    sends = contacts.join(catalogue, "offer_id").select("*", F.explode("sent").alias("wave"))
    first = lambda times: F.array_min(F.filter(times, lambda t: (t >= F.col("wave")) & (t <= F.col("wave") + F.col("duration"))))
    found = sends.withColumns({"first_view": first("views"), "first_comp": first("completions")})
    happened = lambda event: F.col(event).isNotNull()
    return found.select(
        "account_id",
        "offer_id",
        "wave",
        "first_view",
        "first_comp",
        happened("first_view").cast("int").alias("viewed"),
        happened("first_comp").cast("int").alias("completed"),
        F.coalesce(F.col("first_view") <= F.col("first_comp"), F.lit(False)).cast("int").alias("view_before_comp"),
        F.when(happened("first_comp"), F.col("discount_value")).otherwise(0.0).alias("reward_paid"),
    )
