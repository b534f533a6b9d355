"""Run publication: stopped runs stay invisible, restarts pay once, ingest is idempotent."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tapsettle.plans import pipelines
from tapsettle.sources.store import SettlementStore
from tests import scenario


@pytest.fixture
def store(spark, scratch):
    root = os.path.join(scratch, "input")
    scenario.write_inputs(spark, root, scenario.FEED_DAY1 + scenario.FEED_DAY2)
    return SettlementStore(spark, root, os.path.join(scratch, "work"))


@pytest.mark.parametrize("stage", ["ingested", "settlements", "stamped"])
def test_stopped_run_is_invisible_and_restart_pays_once(spark, store, stage):
    now = dt.datetime(2018, 4, 5, 20, 0, 0)

    def stop(name):
        if name == stage:
            raise pipelines.RunStopped(name)

    with pytest.raises(pipelines.RunStopped):
        pipelines.daily_settlement(store, now, on_stage=stop)
    assert store.settlements().count() == 0
    assert store.run_ledger().count() == 0
    assert store.transactions().count() == 0

    again = pipelines.daily_settlement(store, now)
    third = pipelines.daily_settlement(store, now)
    assert third.ledger_entry["outcome"] == "FAIL"
    paid = sorted((r.merchant_id, str(r.total_amount)) for r in store.settlements().collect())
    assert paid == sorted((r.merchant_id, str(r.total_amount)) for r in again.payments.collect())
    assert paid == [(1, "14.50"), (2, "8.75")]
    numbers = [r.transaction_nr for r in store.transactions().collect()]
    assert sorted(numbers) == [1, 2, 3, 4, 5, 6, 7]


def test_ingest_is_idempotent(spark, store):
    first = pipelines.feed_ingest(store)
    second = pipelines.feed_ingest(store)
    assert first.count() == 7 and second.count() == 0
    assert store.transactions().count() == 7


def test_counter_overflow_stops_the_run(spark, scratch):
    root = os.path.join(scratch, "input")
    scenario.write_inputs(spark, root, scenario.FEED_DAY1)
    from decimal import Decimal

    from tapsettle.sources.schemas import SETTLEMENTS

    # A made-up earlier payment whose counter is already at the last seven-digit value.
    history = [(dt.date(2018, 4, 1), 9, "Old", "040120189999999", Decimal("1.00"))]
    spark.createDataFrame(history, SETTLEMENTS).write.mode("overwrite").parquet(os.path.join(root, "settlement_history.parquet"))
    store = SettlementStore(spark, root, os.path.join(scratch, "work"))
    with pytest.raises(Exception, match="lodgement counter passed"):
        pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    assert store.settlements().count() == 1


def test_missing_minimum_fails_on_ordinary_days_only(spark, scratch):
    from tapsettle.operators.settle import SettlementConfigError
    from tapsettle.sources.schemas import TABLES

    root = os.path.join(scratch, "input")
    scenario.write_inputs(spark, root, scenario.FEED_DAY1)
    spark.createDataFrame([], TABLES["settle_params"]).write.mode("overwrite").parquet(os.path.join(root, "settle_params.parquet"))
    store = SettlementStore(spark, root, os.path.join(scratch, "work"))
    with pytest.raises(SettlementConfigError):
        pipelines.daily_settlement(store, dt.datetime(2018, 4, 4, 20, 0, 0))
    # The rows taken in before the failure stay taken in.
    assert store.transactions().count() == 5
    month_end = pipelines.daily_settlement(store, dt.datetime(2018, 4, 30, 20, 0, 0))
    assert sorted(r.merchant_id for r in month_end.payments.collect()) == [1, 2, 3]


def test_negative_total_is_not_paid_at_month_end(spark, scratch):
    from decimal import Decimal

    root = os.path.join(scratch, "input")
    # Made-up refund: Diaz (T5) only has a refund, so its total is negative.
    refund = [(8, dt.datetime(2018, 4, 30, 2, 0), "T5", "D", dt.datetime(2018, 4, 29, 9, 0),
               Decimal("5.00"), Decimal("-3.00"), Decimal("8.00"), "C", None)]
    scenario.write_inputs(spark, root, scenario.FEED_DAY1 + refund)
    store = SettlementStore(spark, root, os.path.join(scratch, "work"))
    run = pipelines.daily_settlement(store, dt.datetime(2018, 4, 30, 20, 0, 0))
    paid = {r.merchant_id: r.total_amount for r in run.payments.collect()}
    assert 4 not in paid
    assert paid[2] == Decimal("7.75")


def test_two_daily_minimum_rows_fail(spark, scratch):
    from decimal import Decimal

    from tapsettle.operators.settle import SettlementConfigError, daily_minimum, settlement_minimum
    from tapsettle.sources.schemas import TABLES

    params = spark.createDataFrame([("DMIN", Decimal("7.75")), ("DMIN", Decimal("9.00"))], TABLES["settle_params"])
    with pytest.raises(SettlementConfigError):
        daily_minimum(params)
    assert settlement_minimum(params, "2018-04-01", "2018-04-30").count() == 0


def test_emptied_tables_start_over_but_never_reuse_a_reference(spark, store):
    first = pipelines.daily_settlement(store, dt.datetime(2018, 4, 5, 20, 0, 0)).payments.collect()
    store.empty_tables()
    assert [t.count() for t in (store.transactions(), store.settlements(), store.run_ledger())] == [0, 0, 0]

    again = pipelines.daily_settlement(store, dt.datetime(2018, 4, 5, 21, 0, 0))
    second = again.payments.collect()
    assert again.ledger_entry["outcome"] == "SUCCESS"
    assert {(r.merchant_id, r.total_amount) for r in second} == {(r.merchant_id, r.total_amount) for r in first}
    assert min(r.lodge_ref for r in second) > max(r.lodge_ref for r in first)
    assert store.transactions().count() == 7 and store.run_ledger().count() == 1
