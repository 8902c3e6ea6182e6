"""Streaming jobs against their batch equivalents, restarts and multi-batch upserts."""

import os
import tempfile

from pyspark.sql import functions as F

from offerlift.plans import oracles
from offerlift.plans import stream_jobs as J
from offerlift.plans.context import EVENTS_TABLE, Campaign, table_path
from offerlift.sources.schemas import EVENTS_SCHEMA
from offerlift.streaming import events as S
from tests.helpers import assert_same, duck_frame


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_equals_batch_flatten(spark, data_dir):
    same_rows(J.stream_event_ingest(spark, data_dir), Campaign.of(spark, data_dir).events)


def test_ingest_restart_neither_loses_nor_repeats(spark, data_dir):
    root = tempfile.mkdtemp(prefix="offerlift-stream-")
    out, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    S.ingest_stream(S.event_stream(spark, table_path(data_dir, EVENTS_TABLE)), out, ckpt)
    first = spark.read.parquet(out).count()
    S.ingest_stream(S.event_stream(spark, table_path(data_dir, EVENTS_TABLE)), out, ckpt)
    assert spark.read.parquet(out).count() == first == Campaign.of(spark, data_dir).raw_events.count()


def test_daily_counts_stream_equals_batch(spark, data_dir):
    raw = Campaign.of(spark, data_dir).raw_events
    want = raw.groupBy(F.floor("time_since_test_start").cast("long").alias("day"), "event").agg(
        F.count(F.lit(1)).alias("n")
    )
    same_rows(J.stream_daily_event_counts(spark, data_dir), want)


def test_running_spend_stream_equals_batch(spark, data_dir):
    raw = Campaign.of(spark, data_dir).raw_events.filter(F.col("event") == "transaction")
    want = raw.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(F.col("value").getField("amount")).alias("total_spend"),
        F.max("time_since_test_start").alias("last_t"),
    )
    got = J.stream_customer_running_spend(spark, data_dir)
    assert got.count() == want.count()
    diff = got.join(want.withColumnsRenamed({c: f"w_{c}" for c in want.columns if c != "account_id"}), "account_id")
    bad = diff.filter(
        (F.col("n_transactions") != F.col("w_n_transactions"))
        | (F.abs(F.col("total_spend") - F.col("w_total_spend")) > 1e-6)
        | (F.col("last_t") != F.col("w_last_t"))
    )
    assert diff.count() == want.count() and bad.count() == 0


def test_running_spend_upserts_across_batches(spark):
    # Made-up events in two files, read one file per batch; the later file holds an earlier
    # purchase of customer a, which must not move a's last purchase time back.
    root = tempfile.mkdtemp(prefix="offerlift-upsert-")
    src = os.path.join(root, "events")

    def tx(account, amount, t):
        return (account, "transaction", (None, None, amount, None), t)

    first = [tx("a", 5.0, 3.0), tx("b", 2.0, 1.0), ("a", "offer viewed", ("o1", None, None, None), 1.0)]
    second = [tx("a", 1.5, 2.0), tx("c", 4.0, 9.0), tx("c", 4.0, 9.0)]
    spark.createDataFrame(first, EVENTS_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    spark.createDataFrame(second, EVENTS_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    stream = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    out = os.path.join(root, "table")
    S.running_spend_stream(stream, out, os.path.join(root, "checkpoint"))
    got = {r.account_id: (r.n_transactions, r.total_spend, r.last_t) for r in S.newest_rows(spark, out, ["account_id"]).collect()}
    assert got == {"a": (2, 6.5, 3.0), "b": (1, 2.0, 1.0), "c": (2, 8.0, 9.0)}


def test_jobs_go_on_where_they_stopped(spark, tmp_path):
    # Made-up events; the second file arrives after the first run has ended.
    log = tmp_path / f"{EVENTS_TABLE}.parquet"

    def arrive(amounts):
        rows = [("a", "transaction", (None, None, amount, None), 1.0) for amount in amounts]
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(log))

    arrive([1.0, 2.0])
    assert J.stream_event_ingest(spark, str(tmp_path)).count() == 2
    assert J.stream_customer_running_spend(spark, str(tmp_path)).first()["total_spend"] == 3.0
    arrive([4.0])
    assert sorted(r["amount"] for r in J.stream_event_ingest(spark, str(tmp_path)).collect()) == [1.0, 2.0, 4.0]
    assert J.stream_daily_event_counts(spark, str(tmp_path)).first()["n"] == 3
    assert J.stream_customer_running_spend(spark, str(tmp_path)).first()["total_spend"] == 7.0
    assert J.stream_event_ingest(spark, str(tmp_path)).count() == 3


def test_a_replaced_log_starts_a_new_table(spark, tmp_path):
    # Made-up purchases; the second log takes the place of the first.
    log = str(tmp_path / f"{EVENTS_TABLE}.parquet")
    for count in (100, 40):
        rows = [("a", "transaction", (None, None, 1.0, None), float(i)) for i in range(count)]
        spark.createDataFrame(rows, EVENTS_SCHEMA).repartition(2).write.mode("overwrite").parquet(log)
        assert J.stream_event_ingest(spark, str(tmp_path)).count() == count
        assert J.stream_customer_running_spend(spark, str(tmp_path)).first()["n_transactions"] == count


def test_send_attribution_stream_equals_batch(spark, data_dir):
    assert_same(J.stream_send_attribution(spark, data_dir).toPandas(), duck_frame(data_dir, oracles.sql_text("stream_send_attribution")))


def test_send_attribution_takes_events_in_any_order(spark, tmp_path):
    # Made-up log of one offer valid for 5 days, sent on days 0 and 3; answers arrive before their sends.
    offers = spark.createDataFrame([("o1", 5.0, 2.0)], "offer_id string, duration double, discount_value double")
    seen = lambda kind, t: ("a", kind, ("o1", None, None, None), t)
    redeemed = ("a", "offer completed", (None, "o1", None, 2.0), 4.0)
    batches = [[redeemed, seen("offer viewed", 3.5)], [seen("offer received", 3.0)], [seen("offer viewed", 9.0), redeemed], [seen("offer received", 0.0)]]
    source, out, progress = (str(tmp_path / name) for name in ("log", "table", "checkpoint"))
    for rows in batches:  # each run goes on where the one before it stopped
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        S.offer_contacts_stream(S.event_stream(spark, source), out, progress)
    found = S.attribute_contacts(S.newest_rows(spark, out, ["account_id", "offer_id"]), offers)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(0.0, 3.5, 4.0, 1, 1, 1, 2.0), (3.0, 3.5, 4.0, 1, 1, 1, 2.0)]
