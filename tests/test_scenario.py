"""Four settlement runs, the day's files and the audit on the hand-worked scenario."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapsettle.operators import audit, reports
from tapsettle.plans import pipelines
from tapsettle.sources.files import write_text_file
from tapsettle.sources.store import SettlementStore
from tests import scenario


@pytest.fixture
def store(spark, scratch):
    root = os.path.join(scratch, "input")
    scenario.write_inputs(spark, root, scenario.FEED_DAY1)
    return SettlementStore(spark, root, os.path.join(scratch, "work"))


def _payments(result):
    return sorted((r.merchant_id, r.total_amount, r.lodge_ref) for r in result.payments.collect())


def _refs(store):
    return {r.transaction_nr: r.lodge_ref for r in store.transactions().collect()}


def test_four_runs(spark, store):
    run1 = pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    assert run1.ingested.count() == 5
    assert run1.ledger_entry["outcome"] == "SUCCESS"
    assert _payments(run1) == [(1, Decimal("12.50"), "040420180000001")]
    refs = _refs(store)
    assert refs == {1: "040420180000001", 2: "040420180000001", 3: None, 4: None, 5: None}

    run2 = pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 21, 0, 0))
    assert run2.ledger_entry["outcome"] == "FAIL"
    assert run2.ledger_entry["remarks"] == "Already settled earlier today"
    assert run2.payments.count() == 0 and run2.ingested.count() == 0

    scenario.append_feed(spark, store.inputs.root, scenario.FEED_DAY2)
    run3 = pipelines.daily_settlement(store, dt.datetime(2018, 4, 5, 20, 0, 0))
    assert run3.ingested.count() == 2
    assert _payments(run3) == [(2, Decimal("8.75"), "040520180000002")]
    refs = _refs(store)
    assert refs[3] == refs[6] == "040520180000002"

    run4 = pipelines.daily_settlement(store, dt.datetime(2018, 4, 30, 20, 0, 0))
    assert _payments(run4) == [(1, Decimal("2.00"), "043020180000003"), (3, Decimal("0.50"), "043020180000004")]
    refs = _refs(store)
    assert refs[7] == "043020180000003" and refs[4] == "043020180000004" and refs[5] is None

    ledger = sorted((r.run_id, r.outcome) for r in store.run_ledger().collect())
    assert ledger == [(1, "SUCCESS"), (2, "FAIL"), (3, "SUCCESS"), (4, "SUCCESS")]
    tx = store.transactions()
    settled = tx.filter(F.col("lodge_ref").isNotNull()).agg(F.sum("amount")).collect()[0][0]
    unsettled = tx.filter(F.col("lodge_ref").isNull()).agg(F.sum("amount")).collect()[0][0]
    assert (settled, unsettled) == (Decimal("23.75"), Decimal("9.00"))


def test_month_to_date_variant_leaves_last_month(spark, store):
    first = pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    assert len(_payments(first)) == 1
    scenario.append_feed(spark, store.inputs.root, scenario.FEED_DAY2)
    # In place of the 04-05 run: row 6 is dated March, so Baker stays at 7.75.
    variant = pipelines.month_to_date_settlement(store, dt.date(2018, 4, 5))
    assert _payments(variant) == []
    assert _refs(store)[6] is None


def test_files_for_the_first_day(spark, store, scratch):
    day = dt.date(2018, 4, 4)
    pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    payments = reports.settlements_for_date(store.settlements(), store.inputs.merchants, day)
    out = os.path.join(scratch, "files")
    names = reports.report_file_names(day)
    bank = reports.ordered_lines(reports.deskbank_file_lines(payments, day))
    report = reports.ordered_lines(reports.summary_report_lines(payments, store.inputs.payer_org, day, day))
    write_text_file(bank, os.path.join(out, names["bank_file"]))
    write_text_file(report, os.path.join(out, names["report"]))
    with open(os.path.join(out, "13029285_DS_04042018.dat"), encoding="utf-8") as fh:
        assert fh.read() == scenario.BANK_FILE_0404
    with open(os.path.join(out, "13029285_DSREP_04042018.rpt"), encoding="utf-8") as fh:
        assert fh.read() == scenario.REPORT_0404


def test_a_rerun_replaces_the_file_and_keeps_the_earlier_one_aside(spark, scratch):
    path = os.path.join(scratch, "out.txt")
    for text in "abc":
        assert write_text_file(spark.createDataFrame([(1, text)], "line_no long, line string"), path) == path
        assert open(path, encoding="utf-8").read() == f"{text}\n"
    aside = os.path.join(scratch, "superseded")
    assert sorted(open(os.path.join(aside, n), encoding="utf-8").read() for n in os.listdir(aside) if n[0] != ".") == ["a\n", "b\n"]
    assert sorted(n for n in os.listdir(scratch) if not n.endswith(".crc")) == ["out.txt", "superseded"]
    write_text_file(spark.createDataFrame([], "line_no long, line string"), path)
    assert open(path, encoding="utf-8").read() == ""


def test_a_stopped_rerun_leaves_the_file_whole(spark, scratch):
    path = os.path.join(scratch, "out.txt")
    write_text_file(spark.createDataFrame([(1, "old")], "line_no long, line string"), path)
    broken = spark.createDataFrame([(1, "new")], "line_no long, line string").withColumn("line", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_text_file(broken, path)
    assert open(path, encoding="utf-8").read() == "old\n"


def test_corrected_files_stop_instead_of_cutting_values(spark):
    def payments(amount, ref="040420180000001"):
        row = (1, ref, Decimal(amount), "Adams", "ADAMS CAFE", "062001", "123456789")
        return spark.createDataFrame(
            [row], "merchant_id long, lodge_ref string, total_amount decimal(18,2), last_name string, account_title string, "
            "bank_bsb string, bank_account string")

    payer = spark.createDataFrame([("ORG", "032797", "001005")], "account_title string, bank_bsb string, bank_account string")
    day = dt.date(2018, 4, 4)
    many = spark.createDataFrame([(1_000_000, Decimal("1.00"))], "payments long, total decimal(18,2)")
    too_long = [
        reports.deskbank_details(payments("1.00", "040420180000000001"), compat=False),
        reports.footer_line(many, compat=False),
        # Two payments fit, but their sum does not.
        reports.summary_report_lines(payments("9999999.55").union(payments("9999999.56")), payer, day, day, compat=False),
    ]
    for lines in too_long:
        with pytest.raises(Exception, match="does not fit"):
            lines.collect()
    cut = [r.line for r in reports.summary_report_lines(payments("12345678.55"), payer, day, day).collect()]
    assert any(line.startswith("BALANCE TOTAL") and line.endswith("12345678.5512345678.5") for line in cut)


def test_empty_day_files(spark, store):
    day = dt.date(2018, 4, 6)
    payments = reports.settlements_for_date(store.settlements(), store.inputs.merchants, day)
    footer = [r.line for r in reports.deskbank_file_lines(payments, day).collect() if r.block == 2]
    assert footer == ["7999-999" + " " * 12 + "0" * 10 + "0" * 20 + " " * 24 + "000000"]


def test_audit_findings(spark, store):
    scenario.append_feed(spark, store.inputs.root, scenario.FEED_DAY2)
    pipelines.daily_settlement(store, dt.datetime(2018, 4, 5, 20, 0, 0))
    tx = store.transactions()

    def found(compat):
        rows = audit.fraud_report(tx, compat=compat).collect()
        return (
            sorted(r.transaction_nr for r in rows if r.finding == "continuity"),
            sorted(r.transaction_nr for r in rows if r.finding == "arithmetic"),
        )

    assert found(True) == ([3], [5])
    assert found(False) == ([3, 7], [4, 5, 6, 7])
    accounts, transactions = audit.abnormal_tables(audit.fraud_report(tx, compat=True))
    (row,) = transactions.collect()
    assert row.transaction_nr == 5 and row.terminal_id is None and row.status is None and row.card_id == "B"


def test_corrected_bank_file_layout(spark, store):
    day = dt.date(2018, 4, 4)
    pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    payments = reports.settlements_for_date(store.settlements(), store.inputs.merchants, day)
    lines = [r.line for r in reports.ordered_lines(reports.deskbank_file_lines(payments, day, compat=False)).orderBy("line_no").collect()]
    assert lines[1] == (
        "1062-001123456789 500000001250" + "ADAMS CAFE".ljust(32) + "F  " + "040420180000001"
        + "032-797   001005SMARTCARD TRANS   00000000"
    )
    assert lines[2] == "7999-999" + " " * 12 + "0" * 10 + "0000001250" * 2 + " " * 24 + "000001"


def test_banking_files_from_the_store(spark, store, scratch):
    pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    paths = pipelines.banking_files(store, os.path.join(scratch, "outbox"), "04-APR-2018")
    with open(paths["bank_file"], encoding="utf-8") as fh:
        assert fh.read() == scenario.BANK_FILE_0404
    with open(paths["report"], encoding="utf-8") as fh:
        assert fh.read() == scenario.REPORT_0404


def test_corrected_summary_report(spark, store):
    day = dt.date(2018, 4, 4)
    pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    payments = reports.settlements_for_date(store.settlements(), store.inputs.merchants, day)
    lines = [
        r.line
        for r in reports.ordered_lines(
            reports.summary_report_lines(payments, store.inputs.payer_org, day, day, compat=False)
        ).orderBy("line_no").collect()
    ]
    assert lines[5] == "1             Adams                           062-001123456789                 12.5"
    assert lines[6] == "              SMARTCARD ORG                   032-797001005          12.5          "
    assert lines[9] == "Deskbank file name : 13029285_DS_04042018.dat"


def test_enrich_flagged_numbers(spark, store):
    pipelines.feed_ingest(store)
    flags = spark.createDataFrame([(5,), (3,), (99,)], "transaction_nr long")
    rows = sorted(audit.enrich_flagged(flags, store.transactions()).collect(), key=lambda r: r.transaction_nr)
    assert [(r.transaction_nr, r.card_id, str(r.amount)) for r in rows] == [(3, "A", "7.75"), (5, "B", "9.00")]
    assert all(r.terminal_id is None and r.status is None and r.lodge_ref is None for r in rows)
