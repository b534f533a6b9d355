"""Running accounts: what merchants are owed day by day, and what cards still hold.

Transactions are summed per terminal or per card and day before anything is
joined or ordered, so running balances are worked out over one row per day,
never over a busy terminal's or card's whole history.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date
from tapsettle.operators.attribution import distinct_owners, settlement_owners
from tapsettle.session import shared_work_dir
from tapsettle.sources.schemas import FEED_COLUMNS, MONEY

#: Days ahead that a payout forecast looks.
FORECAST_DAYS = 365


def _sum(value: Column | str) -> Column:
    """Sum in money, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def merchant_account_ledger(tx: DataFrame, terminals: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each merchant's opening balance, takings, payments and closing balance per day.

    Takings count on their download date, payments with a reference on their
    settlement date. Days without either have no row.
    """
    per_terminal = (
        tx.filter(F.col("download_ts").isNotNull())
        .groupBy("terminal_id", F.to_date("download_ts").alias("account_date"))
        .agg(_sum("amount").alias("takings"))
    )
    came_in = per_terminal.join(distinct_owners(terminals), "terminal_id").select(
        "merchant_id", "account_date", "takings", F.lit(0).cast(MONEY).alias("paid")
    )
    went_out = settlements.filter("merchant_id IS NOT NULL AND settle_date IS NOT NULL AND lodge_ref IS NOT NULL").select(
        "merchant_id", F.col("settle_date").alias("account_date"), F.lit(0).cast(MONEY).alias("takings"),
        F.col("total_amount").alias("paid"),
    )
    days = came_in.unionByName(went_out).groupBy("merchant_id", "account_date").agg(
        _sum("takings").alias("takings"), _sum("paid").alias("paid")
    )
    so_far = Window.partitionBy("merchant_id").orderBy("account_date").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("takings") - F.col("paid")
    closing = F.sum(change).over(so_far)
    return days.select(
        "merchant_id",
        "account_date",
        (closing - change).cast(MONEY).alias("opening_balance"),
        "takings",
        "paid",
        closing.cast(MONEY).alias("closing_balance"),
    )


def merchant_corrections(feed: DataFrame, tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per merchant: what it was paid, what the paid transactions are worth, and the difference.

    Rows with one number are one transaction; unnumbered rows are when all
    else agrees. A transaction is worth the amount of its latest download
    (then the largest amount, then terminal id), on that row's terminal.
    """
    others = [c for c in FEED_COLUMNS if c != "transaction_nr"]
    versions = tx.select(*FEED_COLUMNS, F.col("lodge_ref").isNotNull().alias("is_paid")).unionByName(
        feed.select(*FEED_COLUMNS, F.lit(False).alias("is_paid"))
    )
    unnumbered = F.when(F.col("transaction_nr").isNull(), F.struct(*others))
    worth = (
        versions.groupBy("transaction_nr", unnumbered.alias("_row"))
        .agg(F.max("is_paid").alias("is_paid"), F.max(F.struct("download_ts", "amount", "terminal_id")).alias("last"))
        .filter("is_paid")
        .groupBy(F.col("last.terminal_id").alias("terminal_id"))
        .agg(_sum("last.amount").alias("due"))
        .withColumn("paid", F.lit(0).cast(MONEY))
    )
    paid = (
        tx.filter(F.col("lodge_ref").isNotNull())
        .groupBy("terminal_id")
        .agg(_sum("amount").alias("paid"))
        .withColumn("due", F.lit(0).cast(MONEY))
    )
    totals = (
        worth.unionByName(paid)
        .join(distinct_owners(terminals), "terminal_id")
        .groupBy("merchant_id")
        .agg(_sum("paid").alias("paid"), _sum("due").alias("due"))
    )
    return totals.withColumn("correction", (F.col("due") - F.col("paid")).cast(MONEY))


def merchant_payout_forecast(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame, minimum: Decimal | None, today: dt.date | str
) -> DataFrame:
    """Per merchant, the first run after today's whose minimum its balance would pass.

    The balance carried over today's run grows by the merchant's average
    takings per download day. On a month's last day anything above zero is
    paid, on other days anything above ``minimum``. Without a minimum there
    are no rows.
    """
    shared_work_dir(tx.sparkSession)
    open_amount = F.when(F.col("lodge_ref").isNull(), F.col("amount"))
    daily = (
        tx.groupBy("terminal_id", F.to_date("download_ts").alias("day"))
        .agg(_sum("amount").alias("takings"), _sum(open_amount).alias("unsettled"))
        .checkpoint()
    )
    days = daily.agg(F.count_distinct("day").alias("days")).first()["days"]
    owned = (
        daily.groupBy("terminal_id")
        .agg(_sum("takings").alias("takings"), _sum("unsettled").alias("unsettled"))
        .join(settlement_owners(terminals, merchants), "terminal_id")
        .groupBy("merchant_id", "merchant_name")
        .agg(_sum("takings").alias("takings"), _sum("unsettled").alias("unsettled"))
    )
    if minimum is None:
        owned = owned.filter(F.lit(False))
    least = F.lit(minimum).cast(MONEY)
    # Whole cents, so that halves are rounded exactly.
    cents = F.abs("takings") * 100
    average = F.floor((cents * 2 + days) / (2 * days)) * F.signum("takings").cast("int") / 100 if days else F.lit(None)
    merchant = owned.select(
        "merchant_id",
        "merchant_name",
        F.when(F.col("unsettled") > least, F.lit(0)).otherwise(F.col("unsettled")).cast(MONEY).alias("carried"),
        average.cast(MONEY).alias("daily_takings"),
    )
    today = F.lit(as_date(today))

    def balance(day: Column) -> Column:
        return F.col("carried") + F.col("daily_takings") * F.datediff(day, today)

    def is_paid(day: Column) -> Column:
        return balance(day) > F.when(day == F.last_day(day), F.lit(0).cast(MONEY)).otherwise(least)

    ahead = F.sequence(F.date_add(today, 1), F.date_add(today, FORECAST_DAYS))
    dated = merchant.withColumn("payout_date", F.get(F.filter(ahead, is_paid), F.lit(0)))
    return dated.withColumn("expected_amount", balance(F.col("payout_date")).cast(MONEY))


def uncovered_refunds(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Refunds that take a card's spending at a merchant below zero.

    Daily sums tell on which days that can have happened; only the rows of
    those days are put in order.
    """
    rows = (
        tx.filter(F.col("card_id").isNotNull() & F.col("amount").isNotNull())
        .select("terminal_id", "card_id", "transaction_nr", "transaction_ts", "amount")
        .join(distinct_owners(terminals), "terminal_id")
        .withColumn("day", F.to_date("transaction_ts"))
    )
    until = (
        Window.partitionBy("card_id", "merchant_id")
        .orderBy(F.col("day").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suspect = (
        rows.groupBy("card_id", "merchant_id", "day")
        .agg(F.sum("amount").alias("net"), F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("refunds"))
        .withColumn("before", F.sum("net").over(until) - F.col("net"))
        .filter(F.col("before") + F.col("refunds") < 0)
    )
    r, s = rows.alias("r"), suspect.alias("s")
    same = (
        (F.col("r.card_id") == F.col("s.card_id"))
        & (F.col("r.merchant_id") == F.col("s.merchant_id"))
        & F.col("r.day").eqNullSafe(F.col("s.day"))
    )
    within = (
        Window.partitionBy("card_id", "merchant_id", "day")
        .orderBy(
            F.col("transaction_ts").asc_nulls_last(), F.col("transaction_nr").asc_nulls_last(), F.col("amount").desc()
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spent = F.col("before") + F.sum("amount").over(within)
    return (
        r.join(s, same)
        .select("r.*", "s.before")
        .withColumn("net_spent", spent.cast(MONEY))
        .filter("amount < 0 AND net_spent < 0")
        .select("merchant_id", "card_id", "transaction_nr", "transaction_ts", "amount", "net_spent")
    )


def card_float_by_day(tx: DataFrame) -> DataFrame:
    """Cards seen so far and the money on them at the end of each day with taps.

    Each card's last balance of a day replaces the one before it; the changes
    of all cards add up to the day's change of the total.
    """
    known = tx.filter("card_id IS NOT NULL AND transaction_ts IS NOT NULL AND card_new_value IS NOT NULL")
    # The greatest value is the last row in card history order; a missing value comes after all others.
    place = F.struct(
        "transaction_ts",
        F.col("transaction_nr").isNull(), "transaction_nr",
        F.col("card_old_value").isNull(), -F.col("card_old_value"),
        -F.col("card_new_value"),
    )
    by_date = Window.partitionBy("card_id").orderBy("balance_date")
    balances = (
        known.groupBy("card_id", F.to_date("transaction_ts").alias("balance_date"))
        .agg(F.max_by("card_new_value", place).alias("balance"))
        .withColumn("earlier", F.lag("balance").over(by_date))
    )

    def change(part) -> Column:
        zero = F.lit(0).cast(MONEY)
        return F.sum(part(F.col("balance"), zero) - part(F.coalesce("earlier", zero), zero))

    changes = balances.groupBy("balance_date").agg(
        F.count(F.when(F.col("earlier").isNull(), 1)).alias("cards"),
        change(F.greatest).alias("outstanding"),
        change(F.least).alias("overdrawn"),
    )
    # One row per calendar day is left to add up.
    so_far = Window.orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "balance_date",
        F.sum("cards").over(so_far).alias("cards"),
        F.sum("outstanding").over(so_far).cast(MONEY).alias("outstanding"),
        F.sum("overdrawn").over(so_far).cast(MONEY).alias("overdrawn"),
    )
