"""Boundary cases of lateness, ageing buckets and counter reading (made-up rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tapsettle.operators import ingest, monitoring
from tapsettle.sources.schemas import TABLES

M = Decimal("1.00")


def test_lateness_across_a_year_end(spark):
    feed = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 5, 2, 0), "T1", "C", dt.datetime(2024, 12, 20, 23, 59), M, M, M, "C", None),
            (2, dt.datetime(2025, 1, 5, 2, 0), "T1", "C", dt.datetime(2024, 12, 29, 0, 0), M, M, M, "C", None),
            (3, dt.datetime(2025, 1, 5, 2, 0), "T1", "C", dt.datetime(2024, 12, 28, 0, 0), M, M, M, "C", None),
        ],
        TABLES["txn_feed"],
    )
    got = {r.transaction_nr: (r.late_days, r.crosses_month) for r in ingest.late_transactions(feed).collect()}
    assert got == {1: (16, True), 3: (8, True)}


def test_ageing_bucket_edges(spark):
    as_of = dt.date(2025, 4, 8)
    rows = []
    for nr, age in enumerate([0, 1, 2, 7, 8, 30, 31, 90]):
        down = dt.datetime.combine(as_of - dt.timedelta(days=age), dt.time(3, 0))
        rows.append((nr, down, "T1", "C", down, M, Decimal(str(age)), M, "C", None, None))
    rows.append((99, None, "T1", "C", None, M, M, M, "C", None, None))
    rows.append((100, dt.datetime(2025, 4, 1), "T1", "C", None, M, M, M, "C", None, "REF"))
    tx = spark.createDataFrame(rows, TABLES["loaded_txns"])
    terminals = spark.createDataFrame([("T1", 5)], TABLES["terminals"])
    got = {r.bucket: (r.rows, str(r.amount_total)) for r in monitoring.unsettled_aging(tx, terminals, as_of).collect()}
    assert got == {"0-1": (2, "1.00"), "2-7": (2, "9.00"), "8-30": (2, "38.00"), "31+": (2, "121.00")}
