"""Physical plans: filters and column pruning reach the scan, no Python in batch jobs."""

from __future__ import annotations

import pytest

from tapsettle.operators import audit
from tapsettle.plans import jobs
from tapsettle.sources.tables import read_table

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    "settle_merchants",
    "held_back_merchants",
    "merchant_daily_total",
    "card_summary",
    "lodgement_reconciliation",
    "merchant_position",
    "unknown_terminal_transactions",
    "terminal_daily_takings",
    "approx_distinct_cards_per_merchant",
    "replay_settlements",
    "changed_resends",
    "feed_validation",
]


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, sf001, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_day_filter_and_columns_reach_the_scan(spark, sf001, capsys):
    plan = _plan(jobs.merchant_daily_total(spark, sf001), capsys)
    assert "GreaterThanOrEqual(transaction_ts,2025-03-14T00:00)" in plan
    assert "LessThan(transaction_ts,2025-03-15T00:00)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<terminal_id")]
    assert scan and "card_id" not in scan[0]


def test_unsettled_filter_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(jobs.settle_merchants(spark, sf001), capsys)
    assert "IsNull(lodge_ref)" in plan
    assert "ReadSchema: struct<terminal_id:string,amount:decimal(18,2),lodge_ref:string>" in plan


def test_card_audit_windows_are_short_blocks(spark, sf001, capsys):
    """A window by card would put a busy card's whole history into one task."""
    tx = read_table(spark, sf001, "loaded_txns")
    plan = _plan(audit.fraud_report(tx), capsys)
    assert "Window" in plan and "hashpartitioning(_block" in plan
    assert "hashpartitioning(card_id" not in plan
