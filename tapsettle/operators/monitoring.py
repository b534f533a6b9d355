"""Operational views: terminal takings, statements, ageing, errors, unknown terminals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date
from tapsettle.operators.attribution import distinct_owners, settlement_owners, with_owner_merchants
from tapsettle.operators.reconcile import _ranked
from tapsettle.sources.schemas import MONEY


def _zero():
    return F.lit(0).cast(MONEY)


def terminal_daily_takings(tx: DataFrame) -> DataFrame:
    """Rows, amount and distinct cards per terminal and tap date."""
    return tx.groupBy("terminal_id", F.to_date("transaction_ts").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("amount_total"),
        F.count_distinct("card_id").alias("cards"),
    )


def top_terminals_by_takings(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` terminals taking the most money."""
    totals = (
        tx.filter(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(F.sum("amount").cast(MONEY).alias("amount_total"), F.count(F.lit(1)).alias("rows"))
    )
    return _ranked(totals, [F.col("amount_total").desc_nulls_last(), F.col("terminal_id").asc()], n).select(
        "rank", "terminal_id", "amount_total", "rows"
    )


def merchant_monthly_statement(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per merchant and tap month: takings, stamped (paid) and open amounts.

    Summed per terminal and month first, so the join to owners sees one row
    per terminal-month rather than one per transaction.
    """
    per_terminal = (
        tx.filter(F.col("transaction_ts").isNotNull() & F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", F.trunc(F.to_date("transaction_ts"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").alias("takings"),
            F.sum(F.when(F.col("lodge_ref").isNotNull(), F.col("amount"))).alias("stamped"),
            F.sum(F.when(F.col("lodge_ref").isNull(), F.col("amount"))).alias("open"),
        )
    )
    return (
        per_terminal.join(distinct_owners(terminals), "terminal_id")
        .groupBy("merchant_id", "month")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            *[F.coalesce(F.sum(c), _zero()).cast(MONEY).alias(c) for c in ("takings", "stamped", "open")],
        )
    )


#: Age buckets of unsettled money, in calendar days since download.
AGE_BUCKETS = [(1, "0-1"), (7, "2-7"), (30, "8-30")]
OLDEST_BUCKET = "31+"


def unsettled_aging(tx: DataFrame, terminals: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Unsettled rows and amounts per merchant (NULL when none) and age bucket."""
    age = F.datediff(F.lit(as_date(as_of)), F.to_date("download_ts"))
    bucket = F.lit(OLDEST_BUCKET)
    for limit, name in reversed(AGE_BUCKETS):
        bucket = F.when(age <= limit, F.lit(name)).otherwise(bucket)
    rows = tx.filter(F.col("lodge_ref").isNull() & F.col("download_ts").isNotNull()).select(
        "terminal_id", "amount", bucket.alias("bucket")
    )
    per_terminal = rows.groupBy("terminal_id", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total")
    )
    return (
        with_owner_merchants(per_terminal, terminals, keep_unknown=True)
        .groupBy("merchant_id", "bucket")
        .agg(F.sum("rows").cast("long").alias("rows"), F.sum("amount_total").cast(MONEY).alias("amount_total"))
    )


def error_status_summary(tx: DataFrame) -> DataFrame:
    """Money per status and error code, and how much of it was paid anyway."""
    settled = F.col("lodge_ref").isNotNull()
    return tx.groupBy("status", "error_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("amount_total"),
        F.count(F.when(settled, 1)).alias("settled_rows"),
        F.coalesce(F.sum(F.when(settled, F.col("amount"))), _zero()).cast(MONEY).alias("settled_amount"),
    )


def unknown_terminal_transactions(tx: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Takings whose terminal leads to no known merchant, per terminal id.

    ``case_variant`` marks ids that match a known terminal once trimmed and
    upper-cased - usually a terminal typed in lower case.
    """
    attributable = settlement_owners(terminals, merchants).select("terminal_id").distinct()
    stray = tx.join(attributable, "terminal_id", "left_anti")
    per = stray.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast(MONEY).alias("amount_total"),
        F.count(F.when(F.col("lodge_ref").isNull(), 1)).alias("unsettled_rows"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )
    normal = F.upper(F.trim(F.col("terminal_id")))
    known = terminals.filter(F.col("terminal_id").isNotNull()).select(normal.alias("_norm")).distinct().withColumn("_hit", F.lit(True))
    return (
        per.withColumn("_norm", normal)
        .join(known, "_norm", "left")
        .select(
            "terminal_id",
            "rows",
            "amount_total",
            "unsettled_rows",
            "first_ts",
            "last_ts",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("case_variant"),
        )
    )


#: Days without a download after which a terminal counts as silent.
SILENT_DAYS = 3


def terminal_activity_gaps(
    feed: DataFrame, terminals: DataFrame, settlements: DataFrame, min_days: int = SILENT_DAYS
) -> DataFrame:
    """Terminals that stopped downloading for a while although their merchant was still paid.

    Download days are made distinct per terminal first, so the window that
    finds each silent stretch sees at most one row per terminal and day, never
    one per transaction. A stretch counts when more than ``min_days`` calendar
    days pass between two download days; payments to the terminal's merchant
    dated strictly inside the stretch are counted. A terminal that stopped for
    good has a last stretch up to the feed's latest download day, that day's
    payments included.
    """
    days = (
        feed.filter(F.col("terminal_id").isNotNull() & F.col("download_ts").isNotNull())
        .select("terminal_id", F.to_date("download_ts").alias("day"))
        .distinct()
    )
    per_terminal = Window.partitionBy("terminal_id").orderBy("day")
    latest = days.agg(F.max("day").alias("latest"))
    ended = (
        days.groupBy("terminal_id").agg(F.max("day").alias("gap_start"))
        .join(F.broadcast(latest))
        .select("terminal_id", "gap_start", F.col("latest").alias("gap_end"), F.datediff("latest", "gap_start").alias("gap_days"))
        .filter(F.col("gap_days") > min_days)
        .withColumn("still_silent", F.lit(True))
    )
    gaps = (
        days.withColumn("gap_start", F.lag("day").over(per_terminal))
        .withColumn("gap_days", F.datediff(F.col("day"), F.col("gap_start")))
        .filter(F.col("gap_days") > min_days)
        .select("terminal_id", "gap_start", F.col("day").alias("gap_end"), F.col("gap_days").cast("int").alias("gap_days"))
        .withColumn("still_silent", F.lit(False))
        .unionByName(ended)
    )
    paid = (
        settlements.filter(F.col("settle_date").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "settle_date")
        .agg(F.count(F.lit(1)).alias("_payments"))
    )
    owned = gaps.join(distinct_owners(terminals), "terminal_id")
    inside = (F.col("settle_date") > F.col("gap_start")) & (
        (F.col("settle_date") < F.col("gap_end")) | (F.col("still_silent") & (F.col("settle_date") == F.col("gap_end")))
    )
    return (
        owned.join(paid, (owned["merchant_id"] == paid["merchant_id"]) & inside, "left")
        .groupBy("terminal_id", owned["merchant_id"], "gap_start", "gap_end", "gap_days")
        .agg(F.coalesce(F.sum("_payments"), F.lit(0)).cast("long").alias("payments_during_gap"))
        .filter(F.col("payments_during_gap") > 0)
    )
