"""The backfill replay pays exactly what one daily settlement run per day pays."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tapsettle.operators.replay import replay_settlements
from tapsettle.plans import pipelines
from tapsettle.sources.schemas import TABLES
from tapsettle.sources.store import SettlementStore

FIRST = dt.date(2025, 1, 26)
LAST = dt.date(2025, 2, 4)


def _feed_by_day(seed: int = 7):
    # Made-up payments: small amounts so that some merchants stay under the
    # minimum for days and are swept at the month end; one refund.
    rng = random.Random(seed)
    days = {}
    nr = 1
    for offset in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=offset)
        rows = []
        for _ in range(rng.randint(3, 9)):
            terminal = rng.choice(["A1", "A2", "B1", "C1", "D1", "Z9"])
            amount = Decimal(rng.randint(50, 2500)) / 100
            tapped = dt.datetime.combine(day - dt.timedelta(days=rng.randint(0, 3)), dt.time(rng.randint(6, 22), 0))
            rows.append((nr, dt.datetime.combine(day, dt.time(2, 0)), terminal, f"C{rng.randint(1, 5)}", tapped,
                         Decimal("100.00"), amount, Decimal("100.00") - amount, "C", None))
            nr += 1
        days[day] = rows
    days[FIRST + dt.timedelta(days=2)].append(
        (nr, dt.datetime.combine(FIRST + dt.timedelta(days=2), dt.time(2, 0)), "B1", "C1",
         dt.datetime(2025, 1, 27, 9, 0), Decimal("10.00"), Decimal("-4.00"), Decimal("14.00"), "C", None))
    return days


def test_replay_matches_day_by_day_runs(spark, scratch):
    root = os.path.join(scratch, "input")
    fixed = {
        "terminals": [("A1", 1), ("A2", 1), ("B1", 2), ("C1", 3), ("D1", 4), ("D1", 4)],
        "merchants": [(1, "Ames", "AMES", "111111", "1"), (2, "Bell", "BELL", "222222", "2"),
                      (3, "Cruz", "CRUZ", "333333", "3"), (4, "Dunn", "DUNN", "444444", "4")],
        "settle_params": [("DMIN", Decimal("30.00"))],
        "payer_org": [("PAYER", "999999", "9")],
        "loaded_txns": [],
        "run_ledger": [],
        "settlement_history": [],
    }
    for name, rows in fixed.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    feed_path = os.path.join(root, "txn_feed.parquet")
    store = SettlementStore(spark, root, os.path.join(scratch, "work"))
    all_rows = []
    for day, rows in sorted(_feed_by_day().items()):
        spark.createDataFrame(rows, TABLES["txn_feed"]).write.mode("append").parquet(feed_path)
        all_rows += rows
        pipelines.daily_settlement(store, dt.datetime.combine(day, dt.time(23, 30)))

    daily = sorted(
        (r.settle_date, r.merchant_id, r.merchant_name, r.lodge_ref, r.total_amount)
        for r in store.settlements().collect()
    )
    tx = spark.createDataFrame(all_rows, TABLES["txn_feed"]).withColumn("lodge_ref", F.lit(None).cast("string"))
    replayed = replay_settlements(
        tx, store.inputs.terminals, store.inputs.merchants, Decimal("30.00"), FIRST, LAST
    )
    backfill = sorted(
        (r.settle_date, r.merchant_id, r.merchant_name, r.lodge_ref, r.total_amount) for r in replayed.collect()
    )
    assert daily == backfill
    assert any(d == dt.date(2025, 1, 31) for d, *_ in daily)
