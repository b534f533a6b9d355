"""Numbered appends, merged runs and archived rows keep every row, once, also after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapsettle.operators import audit
from tapsettle.plans import pipelines, records
from tapsettle.sources import store as stores
from tapsettle.sources.numbered import ConcurrentAppend, NumberedTable
from tapsettle.sources.once import claim
from tapsettle.sources.store import SettlementStore
from tests import scenario

WORDS = StructType([StructField("word", StringType())])


def words(spark, *values):
    return spark.createDataFrame([(v,) for v in values], WORDS)


def test_appends_continue_without_gaps_after_a_stop(spark, scratch):
    table = NumberedTable(spark, f"{scratch}/log", WORDS, "id")
    assert table.read().collect() == []
    assert table.append(words(spark, "b", "a"), [F.col("word")]) == 2
    stopped = words(spark, "x", "y").withColumn("word", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        table.append(stopped, [F.lit(1)])
    claim(spark, f"{scratch}/log/claims", 2)  # as if it had stopped at the very end
    assert table.append(words(spark), [F.col("word")]) == 2
    assert NumberedTable(spark, f"{scratch}/log", WORDS, "id").append(words(spark, "c", "c"), [F.col("word")]) == 4
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b"), (3, "c"), (4, "c")]


def test_the_second_of_two_appends_at_once_fails(spark, scratch, monkeypatch):
    one, other = (NumberedTable(spark, f"{scratch}/log", WORDS, "id") for _ in range(2))
    before = one._appends()
    other.append(words(spark, "first"), [F.col("word")])
    monkeypatch.setattr(one, "_appends", lambda: before)
    monkeypatch.setattr("tapsettle.sources.numbered.claimed", lambda *_: [])
    with pytest.raises(ConcurrentAppend):
        one.append(words(spark, "second"), [F.col("word")])
    assert [tuple(r) for r in other.read().collect()] == [(1, "first")]


def test_a_case_keeps_its_number(spark, scratch):
    def findings(*numbers):
        rows = [("continuity", n, None, None, None, None, None) for n in numbers]
        return spark.createDataFrame(rows, "finding string, transaction_nr long, card_id string, transaction_ts timestamp_ntz, "
                                     "card_old_value decimal(18,2), amount decimal(18,2), card_new_value decimal(18,2)")

    register = records.CaseRegister(spark, scratch, findings().schema)
    register.record(1, findings(7, 3, 3))
    register.record(2, findings(1, 7))
    register.record(2, findings(1, 7))  # run again after a stop
    register.record(3, findings())
    cases = [(r["case_id"], r["first_audit"], r["last_audit"], r["transaction_nr"]) for r in register.read().orderBy("case_id").collect()]
    assert cases == [(1, 1, 1, 3), (2, 1, 2, 7), (3, 2, 2, 1)]


@pytest.fixture
def store(spark, scratch):
    root = os.path.join(scratch, "input")
    scenario.write_inputs(spark, root, scenario.FEED_DAY1 + scenario.FEED_DAY2)
    return SettlementStore(spark, root, os.path.join(scratch, "work"))


def state(store):
    return [sorted(map(str, part.collect())) for part in (store.transactions(), store.settlements(), store.run_ledger())]


def test_merged_runs_change_no_result_and_bound_the_folders(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MERGED_RUNS", 1000)
    for day in range(5, 9):
        pipelines.daily_settlement(store, dt.datetime(2018, 4, day, 20))
    apart = state(store)
    monkeypatch.setattr(stores, "MERGED_RUNS", 2)
    merged = 0
    while store.merge_runs():
        merged += 1
        assert state(store) == apart
    assert merged and len(store._history(store.commit_log())[0]) < 4
    for day in range(9, 13):
        pipelines.daily_settlement(store, dt.datetime(2018, 4, day, 20))
        while store.merge_runs():
            pass
    assert len(store._history(store.commit_log())[0]) <= 4
    assert len(state(store)[0]) == len(apart[0])


def test_archived_rows_are_not_taken_in_and_paid_again(spark, store):
    pipelines.daily_settlement(store, dt.datetime(2018, 4, 5, 20))
    before, payments = state(store)[:2]
    store.archive_paid(dt.date(2018, 4, 5))
    assert store.archived().count() == 0  # nothing was paid earlier
    store.archive_paid(dt.date(2018, 4, 6))
    archived = sorted(map(str, store.archived().collect()))
    assert archived and sorted(archived + state(store)[0]) == before
    assert state(store)[1] == payments
    later = pipelines.daily_settlement(store, dt.datetime(2018, 4, 6, 20))
    assert later.ingested.where("transaction_nr IS NOT NULL").count() == 0
    store.empty_tables()
    assert store.archived().count() == 0 and store.settlements().count() == 0
    assert len(store.settlements(ever=True).collect()) >= len(payments)


def test_flagged_numbers_need_exactly_one_match(spark):
    tx = spark.createDataFrame(
        [(1, "A", None, None, None, None), (2, "B", None, None, None, None), (2, "B", None, None, None, None)],
        "transaction_nr long, card_id string, transaction_ts timestamp_ntz, card_old_value decimal(18,2), amount decimal(18,2), card_new_value decimal(18,2)")
    flags = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "transaction_nr long")
    rows = {r["transaction_nr"]: (r["matches"], r["card_id"]) for r in audit.flagged_details(flags, tx).collect()}
    assert rows == {1: (1, "A"), 2: (2, None), 3: (0, None)}
