"""Sketch answers stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from tapsettle.plans import jobs
from tests.conftest import duck_views

OWNERS = "(SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_card_sketches(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck_views(root)
    got = {r.tx_date: r.cards_estimate for r in jobs.approx_daily_active_cards(spark, root).collect()}
    exact = dict(con.sql(
        "SELECT transaction_ts::DATE, count(DISTINCT card_id) FROM txn_feed "
        "WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in exact.items())
    got = {(r.merchant_id, r.tx_date): r.cards_estimate for r in jobs.approx_distinct_cards_per_merchant(spark, root).collect()}
    exact = {(m, d): n for m, d, n in con.sql(
        f"SELECT o.merchant_id, x.transaction_ts::DATE, count(DISTINCT x.card_id) FROM loaded_txns x "
        f"JOIN {OWNERS} o ON x.terminal_id = o.terminal_id "
        f"WHERE x.card_id IS NOT NULL AND x.transaction_ts IS NOT NULL GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck_views(root)
    amounts: dict[int, list] = {}
    for m, a in con.sql(
        f"SELECT o.merchant_id, x.amount FROM loaded_txns x JOIN {OWNERS} o ON x.terminal_id = o.terminal_id "
        "WHERE x.amount IS NOT NULL").fetchall():
        amounts.setdefault(m, []).append(a)
    rows = jobs.approx_amount_quantiles_per_merchant(spark, root).collect()
    assert {r.merchant_id for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.merchant_id])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.median), (0.95, r.p95)):
            exact = max(1, math.ceil(q * n))
            tol = max(1, 0.01 * n)
            assert any(values[i - 1] == got and abs(i - exact) <= tol for i in range(1, n + 1))


def test_learned_scores_cover_every_card_row(spark, sf001):
    from tapsettle.operators.scoring import learned_fraud_scores

    scored = learned_fraud_scores(spark, sf001)
    rows = scored.collect()
    loaded = spark.read.parquet(f"{sf001}/loaded_txns.parquet").filter("card_id IS NOT NULL").count()
    assert len(rows) == loaded
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    # Held-out cards: flagged rows should on average score above unflagged ones.
    held = [r for r in rows if r.holdout]
    flagged = [r.score for r in held if r.rule_finding]
    clean = [r.score for r in held if not r.rule_finding]
    assert flagged and clean and sum(flagged) / len(flagged) > sum(clean) / len(clean)
    from tapsettle.operators.scoring import holdout_auc

    assert holdout_auc(scored) > 0.6
