"""Property checks: number text for any amount, results independent of partitioning."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapsettle.functions.text import number_text
from tapsettle.operators import audit
from tapsettle.plans import jobs
from tests.helpers import bag


def _expected_text(value: Decimal) -> str:
    text = format(value, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    if text in ("", "-"):
        text = "0"
    if text.startswith("0."):
        text = text[1:]
    elif text.startswith("-0."):
        text = "-" + text[2:]
    return text


@settings(deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=50, max_size=200))
def test_number_text_matches_plain_rule(spark, cents):
    values = [Decimal(c).scaleb(-2) for c in cents] + [Decimal("0.00"), Decimal("-0.05"), Decimal("100.00")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,2)")
    got = [r[0] for r in df.select(number_text(F.col("x"))).collect()]
    assert got == [_expected_text(v) for v in values]


def test_audit_does_not_depend_on_partitioning(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/loaded_txns.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(bag(audit.fraud_report(tx.repartition(int(parts))).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_settlement_totals_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(bag(jobs.replay_settlements(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
