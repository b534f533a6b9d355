"""Streaming jobs fed download by download, with late rows and a restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tapsettle.operators import audit
from tapsettle.sources.schemas import TABLES
from tapsettle.sources.store import SettlementStore
from tapsettle.streaming import audit as stream_audit
from tapsettle.streaming import ingest as stream_ingest
from tapsettle.streaming import takings
from tests.helpers import bag

D = Decimal


def _row(nr, down, term, card, tapped, old, amount, new):
    return (nr, dt.datetime.fromisoformat(down), term, card, dt.datetime.fromisoformat(tapped), D(old), D(amount), D(new), "C", None)


# Made-up card payments: card K gets a row that arrives days late and lands
# between two earlier taps, which changes the finding of the tap after it.
DAY1 = [
    _row(1, "2025-03-01 02:00:00", "T1", "K", "2025-02-28 09:00:00", "50.00", "5.00", "45.00"),
    _row(2, "2025-03-01 02:00:00", "T1", "K", "2025-02-28 11:00:00", "40.00", "5.00", "35.00"),
    _row(3, "2025-03-01 02:00:00", "T2", "L", "2025-02-28 12:00:00", "20.00", "1.00", "19.00"),
    _row(3, "2025-03-01 02:00:00", "T2", "L", "2025-02-28 12:00:00", "20.00", "1.00", "19.00"),
]
DAY2 = [
    _row(4, "2025-03-02 02:00:00", "T1", "K", "2025-03-01 09:00:00", "35.00", "2.00", "33.00"),
    _row(3, "2025-03-02 02:00:00", "T2", "L", "2025-02-28 12:00:00", "20.00", "9.00", "11.00"),
    _row(None, "2025-03-02 02:00:00", "T2", "L", "2025-03-01 12:00:00", "19.00", "1.00", "18.00"),
]
DAY3 = [
    _row(5, "2025-03-09 02:00:00", "T1", "K", "2025-02-28 10:00:00", "45.00", "5.00", "40.00"),
]


def _write_inputs(spark, root, batches, loaded):
    for name in ["terminals", "merchants", "settle_params", "payer_org", "run_ledger", "settlement_history"]:
        rows = {"terminals": [("T1", 7), ("T2", 8)], "merchants": [(7, "Kay", "KAY", "111111", "1"), (8, "Lee", "LEE", "222222", "2")]}.get(name, [])
        spark.createDataFrame(rows, TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    spark.createDataFrame(loaded, TABLES["loaded_txns"]).write.parquet(os.path.join(root, "loaded_txns.parquet"))
    for rows in batches:
        spark.createDataFrame(rows, TABLES["txn_feed"]).coalesce(1).write.mode("append").parquet(
            os.path.join(root, "txn_feed.parquet")
        )


def test_stream_ingest_loads_each_new_number_once_and_keeps_late_rows(spark, scratch):
    root = os.path.join(scratch, "in")
    _write_inputs(spark, root, [DAY1, DAY2, DAY3], [])
    store = SettlementStore(spark, root, os.path.join(scratch, "work"))
    got = stream_ingest.streaming_feed_ingest(spark, root, store)
    numbers = sorted((r.transaction_nr or 0, str(r.amount)) for r in got.collect())
    # Both copies of 3 on day 1 load; the day-2 re-send of 3 does not.
    assert numbers == [(0, "1.00"), (1, "5.00"), (2, "5.00"), (3, "1.00"), (3, "1.00"), (4, "2.00"), (5, "5.00")]
    # Running again from the same checkpoint appends nothing twice.
    again = stream_ingest.streaming_feed_ingest(spark, root, store)
    assert again.count() == got.count()
    assert store.transactions().count() == 7


def test_stream_audit_revises_findings_for_late_rows(spark, scratch):
    root = os.path.join(scratch, "in")
    loaded = [r + (None,) for r in DAY1 + DAY2 + DAY3]
    _write_inputs(spark, root, [], loaded)
    # Stream the transactions table one download day at a time.
    table = os.path.join(scratch, "tx", "loaded_txns.parquet")
    for rows in [DAY1, DAY2, DAY3]:
        spark.createDataFrame([r + (None,) for r in rows], TABLES["loaded_txns"]).coalesce(1).write.mode("append").parquet(table)
    for name in ["terminals", "merchants"]:
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).write.parquet(os.path.join(scratch, "tx", f"{name}.parquet"))
    got = stream_audit.streaming_balance_audit(spark, os.path.join(scratch, "tx"), os.path.join(scratch, "audit"))
    batch = audit.fraud_report(spark.createDataFrame(loaded, TABLES["loaded_txns"]))
    assert bag(got.collect()) == bag(batch.collect())
    # Row 2 broke continuity (40 after 45) until late row 5 (45 -> 40) arrived.
    assert not got.filter((F.col("transaction_nr") == 2) & (F.col("finding") == "continuity")).count()


def test_hourly_takings_count_late_rows(spark, scratch):
    root = os.path.join(scratch, "in")
    _write_inputs(spark, root, [DAY1, DAY2, DAY3], [])
    got = takings.streaming_hourly_takings(spark, root, os.path.join(scratch, "hourly"))
    rows = {(r.terminal_id, r.window_start): (r.rows, str(r.amount_total)) for r in got.collect()}
    assert rows[("T1", dt.datetime(2025, 2, 28, 10, 0))] == (1, "5.00")
    assert rows[("T2", dt.datetime(2025, 2, 28, 12, 0))] == (3, "11.00")
    merchants = takings.streaming_merchant_takings(spark, root, os.path.join(scratch, "merchant"))
    by_day = {(r.merchant_id, r.tx_date): r.rows for r in merchants.collect()}
    assert by_day[(7, dt.date(2025, 2, 28))] == 3


def test_stream_audit_resumes_from_its_checkpoint(spark, scratch):
    table = os.path.join(scratch, "tx", "loaded_txns.parquet")
    work = os.path.join(scratch, "audit")
    loaded = []
    for rows in [DAY1, DAY2]:
        spark.createDataFrame([r + (None,) for r in rows], TABLES["loaded_txns"]).coalesce(1).write.mode("append").parquet(table)
        loaded += [r + (None,) for r in rows]
    stream_audit.streaming_balance_audit(spark, os.path.join(scratch, "tx"), work).collect()
    # The stream stops; a late download lands; the same checkpoint resumes.
    spark.createDataFrame([r + (None,) for r in DAY3], TABLES["loaded_txns"]).coalesce(1).write.mode("append").parquet(table)
    loaded += [r + (None,) for r in DAY3]
    resumed = stream_audit.streaming_balance_audit(spark, os.path.join(scratch, "tx"), work)
    batch = audit.fraud_report(spark.createDataFrame(loaded, TABLES["loaded_txns"]))
    assert bag(resumed.collect()) == bag(batch.collect())


def test_a_late_row_rewrites_only_its_own_day(spark, scratch):
    table = os.path.join(scratch, "tx", "loaded_txns.parquet")
    work = os.path.join(scratch, "audit")
    for rows in [DAY1, DAY2, DAY3]:
        spark.createDataFrame([r + (None,) for r in rows], TABLES["loaded_txns"]).coalesce(1).write.mode("append").parquet(table)
        stream_audit.streaming_balance_audit(spark, os.path.join(scratch, "tx"), work)
    versions = spark.read.parquet(os.path.join(work, "versions"))
    last = versions.where(F.col("batch") == versions.agg(F.max("batch")).first()[0])
    # Card K has rows on two days; the late one belongs to the first.
    assert [(r["card_id"], r["day"]) for r in last.collect()] == [("K", dt.date(2025, 2, 28))]


def test_takings_resume_without_counting_twice(spark, scratch):
    root = os.path.join(scratch, "in")
    _write_inputs(spark, root, [DAY1, DAY2], [])
    work = os.path.join(scratch, "hourly")
    takings.streaming_hourly_takings(spark, root, work).collect()
    # The stream stops; a late download lands; the same checkpoint resumes.
    spark.createDataFrame(DAY3, TABLES["txn_feed"]).coalesce(1).write.mode("append").parquet(
        os.path.join(root, "txn_feed.parquet")
    )
    resumed = takings.streaming_hourly_takings(spark, root, work)
    feed = spark.read.schema(TABLES["txn_feed"]).parquet(os.path.join(root, "txn_feed.parquet"))
    expected = (
        feed.filter(F.col("transaction_ts").isNotNull())
        .groupBy("terminal_id", F.date_trunc("hour", "transaction_ts").cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(18,2)").alias("amount_total"))
    )
    assert bag(resumed.collect()) == bag(expected.collect())
    assert sum(r.rows for r in resumed.collect()) == len(DAY1 + DAY2 + DAY3)
