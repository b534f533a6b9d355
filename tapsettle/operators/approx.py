"""Approximate counts and quantiles: sketches that merge across tasks.

Distinct cards use HyperLogLog sketches (``hll_sketch_agg``: one compact
binary buffer per group, exact while a group is small, mergeable with
``hll_union_agg``); quantiles use ``percentile_approx`` summaries. Each keeps
a bounded sketch per group, merged partially on every task, so a busy
merchant or day costs the same as a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsettle.operators.attribution import distinct_owners
from tapsettle.sources.schemas import MONEY

#: log2 of the HLL sketch size: relative error about 1.04 / sqrt(2**k),
#: 0.4% per day (2% allowed) and 1.1% per merchant-day (5% allowed).
DAILY_CARDS_LG_K = 16
MERCHANT_CARDS_LG_K = 13
#: Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _card() -> Column:
    # Sketches skip empty strings; with a fixed character in front they count.
    return F.concat(F.lit("#"), "card_id")


def approx_daily_active_cards(feed: DataFrame) -> DataFrame:
    return (
        feed.filter(F.col("card_id").isNotNull() & F.col("transaction_ts").isNotNull())
        .groupBy(F.to_date("transaction_ts").alias("tx_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_card(), DAILY_CARDS_LG_K)).cast("double").alias("cards_estimate"))
    )


def approx_distinct_cards_per_merchant(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Distinct cards per merchant and tap date, sketched per terminal first.

    One sketch per terminal and date is built next to the data; only those
    sketches meet the owners table, and a merchant's sketches are unioned.
    """
    per_terminal = (
        tx.filter(F.col("card_id").isNotNull() & F.col("transaction_ts").isNotNull())
        .groupBy("terminal_id", F.to_date("transaction_ts").alias("tx_date"))
        .agg(F.hll_sketch_agg(_card(), MERCHANT_CARDS_LG_K).alias("_cards"))
    )
    return (
        per_terminal.join(distinct_owners(terminals), "terminal_id")
        .groupBy("merchant_id", "tx_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_cards")).cast("double").alias("cards_estimate"))
    )


def approx_amount_quantiles_per_merchant(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    rows = tx.filter(F.col("amount").isNotNull()).select("terminal_id", "amount").join(
        distinct_owners(terminals), "terminal_id"
    )
    q = F.percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        rows.groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "merchant_id",
            "rows",
            F.col("_q")[0].cast(MONEY).alias("median"),
            F.col("_q")[1].cast(MONEY).alias("p95"),
        )
    )
