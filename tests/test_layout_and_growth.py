"""Results that must not depend on file layout, growth, reruns or parallel runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapsettle.operators import monitoring, quality, replay, reports
from tapsettle.plans import jobs
from tapsettle.sources.once import publish, published
from tapsettle.sources.schemas import TABLES
from tapsettle.sources.store import ConcurrentRun, SettlementStore
from tapsettle.streaming import audit as stream_audit
from tapsettle.streaming.ingest import streaming_feed_ingest
from tests.helpers import bag

DAY1, DAY2 = dt.datetime(2025, 3, 1, 5), dt.datetime(2025, 3, 2, 5)


def feed_rows(spark, rows):
    """Feed rows from number, download time and amount."""
    full = [(nr, at, "T1", "1" * 17, at, None, Decimal(amount), None, "C", None) for nr, at, amount in rows]
    return spark.createDataFrame(full, TABLES["txn_feed"])


def save(spark, root, table, files):
    for rows in files:
        rows.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def test_feed_stream_does_not_depend_on_files(spark, scratch):
    day1, day2 = [(7, DAY1, "1.00"), (7, DAY1, "1.00"), (8, DAY1, "2.00")], [(7, DAY2, "9.00"), (9, DAY2, "3.00"), (None, DAY2, "4.00")]
    layouts = {
        "one": [day1 + day2],
        "split_day": [day1[:1], day1[1:], day2],
        "later_day_first": [day2, day1],
        "row_by_row": [[r] for r in reversed(day1 + day2)],
    }
    for name, files in layouts.items():
        root = os.path.join(scratch, name)
        save(spark, root, "loaded_txns", [spark.createDataFrame([], TABLES["loaded_txns"])])
        save(spark, root, "txn_feed", [feed_rows(spark, rows) for rows in files])
        got = streaming_feed_ingest(spark, root)
        assert sorted((r["transaction_nr"] or 0, r["amount"]) for r in got.collect()) == [
            (0, Decimal("4.00")), (7, Decimal("1.00")), (7, Decimal("1.00")), (8, Decimal("2.00")), (9, Decimal("3.00"))
        ], name


def test_stream_audit_keeps_its_layout_as_the_table_grows(spark, scratch, sf001):
    root, work = os.path.join(scratch, "tx"), os.path.join(scratch, "work")
    source = spark.read.parquet(os.path.join(sf001, "loaded_txns.parquet")).where("card_id IS NOT NULL")
    big = source.withColumn("transaction_nr", F.col("transaction_nr") + F.lit(9007199254740993))
    few = F.pmod(F.xxhash64("card_id"), F.lit(20)) == 0
    late = F.pmod(F.xxhash64("transaction_nr"), F.lit(5)) == 0
    rows = big.where(F.pmod(F.xxhash64("card_id"), F.lit(4)) == 0)
    save(spark, root, "loaded_txns", [rows.where(few & ~late)])
    stream_audit.streaming_balance_audit(spark, root, work).count()
    save(spark, root, "loaded_txns", [rows.where(~(few & ~late) | late.isNull())])
    got = stream_audit.streaming_balance_audit(spark, root, work)
    assert bag(got.collect()) == bag(jobs.fraud_report(spark, root).collect())


def test_of_two_runs_at_once_only_one_is_published(spark, scratch, sf001):
    first = SettlementStore(spark, sf001, os.path.join(scratch, "store"))
    second = SettlementStore(spark, sf001, os.path.join(scratch, "store"))
    first.commit_log(), second.commit_log()
    first.publish(first.new_attempt("a"), writes_open=False)
    with pytest.raises(ConcurrentRun):
        second.publish(second.new_attempt("b"), writes_open=False)
    SettlementStore(spark, sf001, os.path.join(scratch, "store")).publish(second.new_attempt("c"), writes_open=False)
    assert [r["kind"] for r in SettlementStore(spark, sf001, os.path.join(scratch, "store")).commit_log()] == ["a", "c"]


def test_a_second_audit_replaces_the_findings_that_are_read(spark, scratch):
    folder = os.path.join(scratch, "abnormal")
    for n in (3, 1):
        publish(spark.range(n), folder)
        assert published(spark, folder).count() == n


def test_corrected_files_never_cut_an_amount(spark):
    fields = "merchant_id long, lodge_ref string, total_amount decimal(18,2), last_name string, account_title string, bank_bsb string, bank_account string"
    rows = lambda amount: spark.createDataFrame([(1, "r", Decimal(amount), None, None, None, None)], fields)
    lines = [reports.deskbank_details(rows("1.00"), compat=False), reports.deskbank_details(
        rows("1.00").fillna({"bank_bsb": "062001", "bank_account": "12345678", "account_title": "x"}), compat=False)]
    assert len({len(df.first()["line"]) for df in lines}) == 1
    for make in (reports.deskbank_details, reports.summary_details):
        with pytest.raises(Exception, match="does not fit"):
            make(rows("123456789012.25"), compat=False).collect()
    with pytest.raises(Exception, match="does not fit"):
        reports.footer_line(reports.control_totals(rows("123456789.00")), compat=False).collect()


def test_replay_stops_at_the_last_counter(spark, monkeypatch):
    monkeypatch.setattr(replay, "COUNTER_WIDTH", 1)
    days = [DAY1 + dt.timedelta(days=i) for i in range(12)]
    tx = feed_rows(spark, [(i, day, "60.00") for i, day in enumerate(days)])
    terminals = spark.createDataFrame([("T1", 1)], TABLES["terminals"])
    merchants = spark.createDataFrame([(1, "a", "a", "1", "1")], TABLES["merchants"])
    with pytest.raises(Exception, match="counter passed 9"):
        replay.replay_settlements(tx, terminals, merchants, Decimal("50.00"), days[0].date(), days[-1].date()).collect()


def test_a_terminal_that_stopped_for_good_is_reported(spark):
    feed = feed_rows(spark, [(1, DAY1, "1.00")]).unionByName(
        feed_rows(spark, [(2, DAY1 + dt.timedelta(days=9), "1.00")]).withColumn("terminal_id", F.lit("T2")))
    terminals = spark.createDataFrame([("T1", 1), ("T2", 2)], TABLES["terminals"])
    paid = [(dt.date(2025, 3, 10), 1, "a", "r", Decimal("5.00"))]
    gaps = monitoring.terminal_activity_gaps(feed, terminals, spark.createDataFrame(paid, TABLES["settlement_history"]))
    assert [tuple(r) for r in gaps.collect()] == [("T1", 1, dt.date(2025, 3, 1), dt.date(2025, 3, 10), 9, 1)]


def test_a_line_end_is_not_part_of_a_card_number(spark):
    cards = spark.createDataFrame([("1" * 17,), ("1" * 17 + "\n",)], "card_id string")
    assert [r[0] for r in cards.select(F.col("card_id").rlike(quality.CARD_PATTERN)).collect()] == [True, False]
