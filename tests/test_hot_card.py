"""A card holding a third of all rows is spread over partitions and audited exactly."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tapsettle.functions.numbering import with_sequence
from tapsettle.functions.ordering import by_card_order
from tapsettle.operators import audit
from tapsettle.sources.schemas import TABLES
from tests.helpers import bag


def _rows(seed: int = 3):
    # Made-up card histories: card HOT has a third of the rows; balances
    # mostly chain, with some top-ups, wrong arithmetic and -1.00 markers.
    rng = random.Random(seed)
    cards = ["HOT"] * 600 + [f"C{i:03d}" for i in range(400) for _ in range(3)]
    rng.shuffle(cards)
    balance: dict[str, Decimal] = {}
    out = []
    start = dt.datetime(2025, 3, 1)
    for nr, card in enumerate(cards, 1):
        old = balance.get(card, Decimal("200.00"))
        if rng.random() < 0.05:
            old += Decimal("20.00")
        amount = Decimal(rng.randint(1, 500)) / 100
        new = old - amount
        if rng.random() < 0.03:
            new += Decimal("1.00")
        if rng.random() < 0.02:
            new = Decimal("-1.00")
        balance[card] = new
        tapped = start + dt.timedelta(minutes=nr // 2)
        out.append((nr, tapped, "T1", card, tapped, old, amount, new, "C", None, None))
    return out


def _brute_force(rows):
    found = []
    by_card: dict[str, list] = {}
    for r in rows:
        by_card.setdefault(r[3], []).append(r)
    for history in by_card.values():
        history.sort(key=lambda r: (r[4], r[0]))
        for prev, r in zip(history, history[1:]):
            p = prev[7]
            if p is None or p == Decimal("-1.00"):
                continue
            if r[5] != p:
                found.append(("continuity", r[0], r[3], r[4], r[5], r[6], r[7]))
            if r[5] - r[6] != r[7]:
                found.append(("arithmetic", r[0], r[3], r[4], r[5], r[6], r[7]))
    return found


def test_hot_card_spreads_over_partitions(spark):
    df = spark.createDataFrame(_rows(), TABLES["loaded_txns"])
    ordered = with_sequence(df, by_card_order(), name="seq", partitions=6)
    spread = ordered.filter(F.col("card_id") == "HOT").select(F.spark_partition_id()).distinct().count()
    assert spread >= 2


def test_hot_card_audit_matches_brute_force(spark):
    rows = _rows()
    got = audit.fraud_report(spark.createDataFrame(rows, TABLES["loaded_txns"]))
    assert bag(got.collect()) == bag(_brute_force(rows))
