"""Small tables whose results were worked out by hand (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from tapsettle.operators import accounts, audit
from tapsettle.plans import jobs
from tapsettle.sources.schemas import TABLES
from tests import scenario


def day(number, hour=0):
    return dt.datetime(2025, 3, number, hour)


def table(spark, name, columns, *rows):
    """The named table with only ``columns`` filled in."""
    names = columns.split()
    whole = [tuple(dict(zip(names, row)).get(field.name) for field in TABLES[name].fields) for row in rows]
    return spark.createDataFrame(whole, TABLES[name])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def terminals(spark):
    """A is listed twice, B belongs to two merchants, C to nobody."""
    return table(spark, "terminals", "terminal_id merchant_id", ("A", 1), ("A", 1), ("B", 1), ("B", 2), ("C", None))


def test_running_account(spark):
    tx = table(
        spark, "loaded_txns", "terminal_id download_ts amount",
        ("A", day(1, 8), D(10)), ("A", day(1, 9), None), ("B", day(1, 23), D(5)), ("A", None, D(7)), ("C", day(1), D(99)),
    )
    paid = table(
        spark, "settlement_history", "settle_date merchant_id lodge_ref total_amount",
        (day(2).date(), 1, "r1", D(12)), (day(2).date(), 2, None, D(3)), (day(3).date(), 2, "r2", D(8)), (None, 1, "r3", D(1)),
    )
    assert rows(accounts.merchant_account_ledger(tx, terminals(spark), paid)) == [
        (1, day(1).date(), D(0), D(15), D(0), D(15)),
        (1, day(2).date(), D(15), D(0), D(12), D(3)),
        (2, day(1).date(), D(0), D(5), D(0), D(5)),
        (2, day(3).date(), D(5), D(0), D(8), D(-3)),
    ]


def test_corrections_of_repeated_and_moved_transactions(spark):
    columns = "transaction_nr terminal_id download_ts amount lodge_ref"
    tx = table(
        spark, "loaded_txns", columns,
        (1, "A", day(1), D(10), "r1"), (1, "A", day(1), D(10), "r1"),  # paid twice, later corrected to 12
        (2, "D", day(1), D(5), "r2"),  # later moved to terminal A
        (3, "A", day(1), D(100), None),  # not paid yet
        (None, "A", day(1), D(1), "r1"), (None, "A", day(1), D(1), "r1"), (None, "A", day(2), D(1), "r1"),
    )
    feed = table(spark, "txn_feed", columns, (1, "A", day(2), D(12)), (2, "A", day(3), D(5)), (9, "A", day(3), D(50)))
    owners = terminals(spark).union(table(spark, "terminals", "terminal_id merchant_id", ("D", 4)))
    # Merchant 1 was paid 20 + 3 and should have had 12 + 5 + 2.
    assert rows(accounts.merchant_corrections(feed, tx, owners)) == [(1, D(23), D(19), D(-4)), (4, D(5), D(0), D(-5))]


def test_payout_forecast(spark):
    shops = table(spark, "merchants", "merchant_id last_name", (1, "One"), (2, "Two"), (3, "Three"), (4, "Four"))
    owners = table(spark, "terminals", "terminal_id merchant_id", ("A", 1), ("B", 2), ("C", 3), ("D", 4), ("E", 5))
    tx = table(
        spark, "loaded_txns", "terminal_id download_ts amount lodge_ref",
        ("A", day(1), D(20), None), ("A", day(2), D("10.01"), "r1"),  # 30.01 over two days: 15.005, rounded up
        ("B", day(1), D(60), None),  # above the minimum, so today's run pays it
        ("C", day(1), D(1), None),  # slow: waits for the last day of the month
        ("D", day(1), D(-2), None),  # only refunds: never paid
        ("E", day(1), D(500), None),
    )
    found = accounts.merchant_payout_forecast(tx, owners, shops, D(50), dt.date(2025, 4, 8))
    assert rows(found) == [
        (1, "One", D(20), D("15.01"), dt.date(2025, 4, 10), D("50.02")),
        (2, "Two", D(0), D(30), dt.date(2025, 4, 10), D(60)),
        (3, "Three", D(1), D("0.50"), dt.date(2025, 4, 30), D(12)),
        (4, "Four", D(-2), D(-1), None, None),
    ]
    assert accounts.merchant_payout_forecast(tx, owners, shops, None, dt.date(2025, 4, 8)).count() == 0


def test_refunds_beyond_what_was_spent(spark):
    tx = table(
        spark, "loaded_txns", "transaction_nr card_id terminal_id transaction_ts amount",
        (1, "k", "A", day(1, 10), D(5)), (2, "k", "A", day(1, 11), D(-7)), (3, "k", "A", day(1, 12), D(10)),
        (4, "k", "A", day(2, 9), D(-8)),  # leaves exactly nothing
        (5, "k", "A", day(2, 10), D(-1)), (6, "k", "D", day(1, 10), D(-3)),
        (7, "k", "A", None, D(-4)),  # without a time: after all others
        (8, None, "A", day(1), D(-9)), (9, "k", "C", day(1), D(-9)), (10, "j", "A", day(1), None),
    )
    owners = terminals(spark).union(table(spark, "terminals", "terminal_id merchant_id", ("D", 4)))
    assert rows(accounts.uncovered_refunds(tx, owners)) == [
        (1, "k", 2, day(1, 11), D(-7), D(-2)),
        (1, "k", 5, day(2, 10), D(-1), D(-1)),
        (1, "k", 7, None, D(-4), D(-5)),
        (4, "k", 6, day(1, 10), D(-3), D(-3)),
    ]


def test_money_on_cards(spark):
    tx = table(
        spark, "loaded_txns", "card_id transaction_ts card_new_value",
        ("k", day(1, 8), D(20)), ("k", day(1, 9), D(15)), ("j", day(2), D(5)), ("k", day(4), D(-1)),
        ("k", day(3), None), (None, day(3), D(7)), ("i", None, D(7)),
    )
    assert rows(accounts.card_float_by_day(tx)) == [
        (day(1).date(), 1, D(15), D(0)), (day(2).date(), 2, D(20), D(0)), (day(4).date(), 2, D(5), D(-1)),
    ]


CARD = "transaction_nr card_id transaction_ts download_ts card_old_value amount card_new_value"


def test_topups_and_missing_money(spark):
    tx = table(
        spark, "loaded_txns", CARD,
        (1, "k", day(1), day(1), D(20), D(5), D(15)),
        (2, "k", day(2), day(2), D(25), D(5), D(20)),  # 10 more than before
        (3, "k", day(3), day(3), D(18), D(19), D(-1)),  # 2 less
        (4, "k", day(4), day(4), D(50), D(5), D(45)),  # -1 stands for an unknown balance
        (5, "j", day(1), day(1), D(9), D(1), D(8)),
    )
    assert rows(audit.card_topups(tx)) == [("k", 1, D(10), 1, D(2))]


def test_late_rows_clear_a_finding_and_add_another(spark):
    early = [(1, "k", day(1), day(1), D(15), D(5), D(10)), (3, "k", day(3), day(3), D(5), D(1), D(4))]
    late = [(2, "k", day(2), day(9), D(10), D(5), D(5)), (4, "k", day(4), day(9), D(9), D(1), D(8))]
    before = audit.fraud_report(table(spark, "loaded_txns", CARD, *early))
    after = audit.fraud_report(table(spark, "loaded_txns", CARD, *early, *late))
    assert rows(audit.finding_changes(*audit.abnormal_tables(before), after)) == [
        ("cleared", 1, "continuity", 3, "k", day(3), D(5), D(1), D(4)),
        ("new", 1, "continuity", 4, "k", day(4), D(9), D(1), D(8)),
    ]


def test_fresh_settlement_ignores_earlier_loads_and_payments(spark, scratch):
    now = dt.datetime(2018, 4, 5, 20)
    filled = {
        "merchants": scenario.MERCHANTS, "terminals": scenario.TERMINALS, "settle_params": scenario.PARAMS,
        "payer_org": scenario.PAYER, "txn_feed": scenario.FEED_DAY1 + scenario.FEED_DAY2,
        "loaded_txns": [(*scenario.FEED_DAY1[0], "040420180000041")],
        "settlement_history": [(dt.date(2018, 4, 4), 1, "Adams", "040420180000041", D(5))],
        "run_ledger": [(1, now, now, "SUCCESS", None)],
    }
    for name, content in filled.items():
        spark.createDataFrame(content, TABLES[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert rows(jobs.settle_from_scratch(spark, scratch, now)) == [
        (now.date(), 1, "Adams", "040520180000042", D("14.50")), (now.date(), 2, "Baker", "040520180000043", D("8.75")),
    ]
