"""Global numbering without a single task, and the printed number and field rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapsettle.functions.numbering import with_sequence
from tapsettle.functions.text import branch_code, centred, join_fields, number_text, right_pad


def test_sequence_is_dense_and_ordered_with_a_hot_key(spark):
    # One key holds a third of the rows; numbering must still follow the order.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 37}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    out = with_sequence(df, [F.col("k").asc(), F.col("v").desc()], name="n", start=11, partitions=5).collect()
    assert sorted(r.n for r in out) == list(range(11, 11 + len(rows)))
    by_n = [(r.k, -r.v) for r in sorted(out, key=lambda r: r.n)]
    assert by_n == sorted(by_n)


def test_sequence_of_empty_frame(spark):
    df = spark.createDataFrame([], "k string")
    assert with_sequence(df, [F.col("k")]).count() == 0


@pytest.mark.parametrize(
    "value,text",
    [("12.50", "12.5"), ("100.00", "100"), ("0.50", ".5"), ("-0.50", "-.5"), ("0.00", "0"), ("1250.00", "1250"), ("-3.10", "-3.1")],
)
def test_number_text(spark, value, text):
    df = spark.createDataFrame([(Decimal(value),)], "x decimal(18,2)")
    assert df.select(number_text(F.col("x"))).first()[0] == text


def test_null_fields_vanish_and_pads_cut(spark):
    df = spark.createDataFrame([("062001", None, "ABCDEFGHIJ")], "b string, n string, t string")
    row = df.select(
        branch_code(F.col("b")).alias("compat"),
        branch_code(F.col("b"), compat=False).alias("fixed"),
        join_fields("[", right_pad(F.col("n"), 5), "]").alias("gone"),
        right_pad(F.col("t"), 4).alias("cut"),
    ).first()
    assert (row.compat, row.fixed, row.gone, row.cut) == ("062-200", "062-001", "[]", "ABCD")


def test_centred_titles():
    assert centred("SMARTCARD SETTLEMENT SYSTEM") == " " * 26 + "SMARTCARD SETTLEMENT SYSTEM" + " " * 26
    assert len(centred("DAILY DESKBANK SUMMARY")) == 80


def test_transactions_by_card_follow_the_listing_order(spark, sf001):
    from tapsettle.plans import jobs

    rows = jobs.transactions_by_card(spark, sf001).orderBy("seq").collect()
    def key(r):
        return (r.card_id is None, r.card_id or "", r.transaction_ts is None, r.transaction_ts or dt.datetime.min,
                r.transaction_nr is None, r.transaction_nr or 0)
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
