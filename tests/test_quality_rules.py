"""Data-quality rules on crafted master and feed rows (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tapsettle.operators import quality
from tapsettle.sources.schemas import TABLES


def test_merchant_master_issues(spark):
    merchants = spark.createDataFrame(
        [
            (1, " Ann", "ANN CAFE", "062-01", "123"),
            (1, "Ann", "ANN CAFE", "062001", "0001234567"),
            (2, "Ö" * 32, None, "062001", "12a"),
            (None, None, "T" * 33, None, None),
            (3, "Fine", "FINE", "062001", "1"),
        ],
        TABLES["merchants"],
    )
    got = {(r.merchant_id, r.last_name): r.issues for r in quality.merchant_master_issues(merchants).collect()}
    assert got[(1, " Ann")] == ["bad_bsb", "repeated_id", "untrimmed_name"]
    assert got[(1, "Ann")] == ["bad_account", "repeated_id"]
    assert got[(2, "Ö" * 32)] == ["bad_account", "long_name", "long_title"]
    assert got[(None, None)] == ["bad_account", "bad_bsb", "long_title", "null_id", "null_name"]
    assert (3, "Fine") not in got


def test_terminal_master_issues(spark):
    terminals = spark.createDataFrame(
        [("T1", 1), ("T1", 1), ("T2", 1), ("T2", 2), ("T3", None), ("T4", 9), (None, 1), ("T5", 1)],
        TABLES["terminals"],
    )
    merchants = spark.createDataFrame([(1, "A", "A", "062001", "1"), (2, "B", "B", "062001", "2")], TABLES["merchants"])
    got = {r.terminal_id: (r.rows, r.issues) for r in quality.terminal_master_issues(terminals, merchants).collect()}
    assert got == {
        "T1": (2, ["repeated"]),
        "T2": (2, ["conflicting_merchants", "repeated"]),
        "T3": (1, ["null_merchant"]),
        "T4": (1, ["unknown_merchant"]),
    }


def test_feed_validation_reasons(spark):
    t = dt.datetime(2025, 3, 1, 9, 0)
    m = Decimal("1.00")
    feed = spark.createDataFrame(
        [
            (1, t, "T1", "12345678901234567", t, m, m, m, "C", None),
            (2, t, "T1", "12345678901234567", t, m, m, m, "E", "E01"),
            (2, t, "TX", "1234", None, None, m, m, "c", None),
            (None, None, None, None, t, m, m, m, None, None),
        ],
        TABLES["txn_feed"],
    )
    terminals = spark.createDataFrame([("T1", 1)], TABLES["terminals"])
    got = sorted((r.transaction_nr or 0, r.terminal_id or "", r.reasons) for r in quality.feed_validation(feed, terminals).collect())
    assert got == [
        (0, "", ["bad_card", "bad_status", "null_number", "null_time", "unknown_terminal"]),
        (2, "T1", ["repeated_number"]),
        (2, "TX", ["bad_card", "bad_status", "null_money", "null_time", "repeated_number", "unknown_terminal"]),
    ]
