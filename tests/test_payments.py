"""Rejected payments are paid again once, advices add up, and cloned cards are found."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tapsettle.operators import audit
from tapsettle.plans import payments, pipelines
from tapsettle.sources.store import SettlementStore
from tests import scenario

D = Decimal
FIRST, LATER = dt.datetime(2018, 4, 5, 20), dt.datetime(2018, 4, 9, 20)


@pytest.fixture
def store(spark, scratch):
    root = os.path.join(scratch, "input")
    scenario.write_inputs(spark, root, scenario.FEED_DAY1 + scenario.FEED_DAY2)
    return SettlementStore(spark, root, os.path.join(scratch, "work"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rejected_payments_are_paid_again_once(store):
    before = pipelines.daily_settlement(store, FIRST).payments.collect()
    size = store.transactions().count()
    again = pipelines.resettle_rejected(store, FIRST.date(), LATER).collect()
    assert before and {(r["merchant_id"], r["total_amount"]) for r in again} == {(r["merchant_id"], r["total_amount"]) for r in before}
    assert all(r["repaid_amount"] == r["total_amount"] for r in again)
    assert {r["lodge_ref"][:8] for r in again} == {"04092018"}
    assert min(int(r["lodge_ref"][8:]) for r in again) == max(int(r["lodge_ref"][8:]) for r in before) + 1
    assert rows(store.withdrawn_payments()) == sorted(map(tuple, before), key=str)
    assert {r["lodge_ref"] for r in store.settlements().collect()} == {r["lodge_ref"] for r in again}
    stamps = {r["lodge_ref"] for r in store.transactions().collect()} - {None}
    assert stamps == {r["lodge_ref"] for r in again} and store.transactions().count() == size
    assert pipelines.resettle_rejected(store, FIRST.date(), LATER).count() == 0
    assert store.transactions().count() == size and store.settlements().count() == len(again)


@pytest.mark.parametrize("stage", ["withdrawn", "ingested", "settlements", "stamped"])
def test_a_stopped_repeat_neither_loses_nor_repeats_a_payment(store, stage):
    def stop(reached):
        if reached == stage:
            raise pipelines.RunStopped(stage)

    paid = pipelines.daily_settlement(store, FIRST).payments.count()
    size = store.transactions().count()
    with pytest.raises(pipelines.RunStopped):
        pipelines.resettle_rejected(store, FIRST.date(), LATER, on_stage=stop)
    assert store.settlements().count() == 0 and store.transactions().where("lodge_ref IS NOT NULL").count() == 0
    again = pipelines.resettle_rejected(store, FIRST.date(), LATER).collect()
    assert len(again) == paid and all(r["repaid_amount"] == r["total_amount"] for r in again)
    assert store.transactions().count() == size and store.settlements().count() == paid


def test_archived_payments_can_be_withdrawn_too(store):
    paid = pipelines.daily_settlement(store, FIRST).payments.count()
    size = store.transactions().count()
    store.archive_paid(dt.date(2018, 4, 6))
    assert store.archived().count() > 0
    assert pipelines.resettle_rejected(store, FIRST.date(), LATER).count() == paid
    assert store.archived().count() == 0 and store.transactions().count() == size


TX = "lodge_ref string, terminal_id string, transaction_ts timestamp_ntz, amount decimal(18,2)"
PAYMENTS = "merchant_id long, lodge_ref string, total_amount decimal(18,2)"


def test_each_merchant_has_advices_of_its_own(spark, sf001, scratch):
    folder = f"{scratch}/advices"
    everything = payments.remittance_advices(spark, sf001, folder)
    merchant = everything.where("merchant_id IS NOT NULL").first()["merchant_id"]
    own = spark.read.parquet(f"{folder}/merchant_id={merchant}")
    assert own.count() == everything.where(f"merchant_id = {merchant}").count()


def test_cloned_cards_are_found_across_midnight_and_ties(spark):
    def at(seconds):
        return dt.datetime(2025, 3, 1, 23, 59, 30) + dt.timedelta(seconds=seconds)

    taps = [
        ("k", "A", at(0)), ("k", "A", at(0)), ("k", "B", at(60)), ("k", "B", at(61)),  # 60 seconds count, 61 do not
        ("tie", "B", at(5)), ("tie", "A", at(5)),
        ("same", "A", at(0)), ("same", "A2", at(9)),  # one merchant
        ("shared", "A", at(0)), ("shared", "AB", at(9)),
        ("lost", "?", at(0)), ("lost", "A", at(9)), (None, "A", at(0)), (None, "B", at(9)), ("null", None, at(0)), ("null", "A", None),
    ]
    tx = spark.createDataFrame(taps, "card_id string, terminal_id string, transaction_ts timestamp_ntz")
    terminals = spark.createDataFrame(
        [("A", 1), ("A", 1), ("A2", 1), ("B", 2), ("AB", 1), ("AB", 2), ("?", None), (None, 3)], "terminal_id string, merchant_id long"
    )
    assert rows(audit.cloned_card_taps(tx, terminals)) == [
        ("k", "A", at(0), "B", at(60), 60),
        ("tie", "A", at(5), "B", at(5), 0),
    ]
