"""Settlement: the minimum, the merchant totals, lodgement references and stamps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date, is_month_end, ntz
from tapsettle.functions.numbering import with_sequence
from tapsettle.operators.attribution import settlement_owners
from tapsettle.sources.schemas import MONEY

#: Name of the daily minimum payout in the parameters table.
DAILY_MINIMUM_KEY = "DMIN"
#: Digits of the lodgement counter in the packaged settlement.
COUNTER_WIDTH = 7


class SettlementConfigError(ValueError):
    """The parameters do not name exactly one daily minimum."""


def daily_minimum(params: DataFrame) -> Decimal | None:
    """The single ``DMIN`` value; raises unless exactly one row has that id.

    Only the (tiny) matching parameter rows reach the driver.
    """
    found = (
        params.filter(F.col("parameter_id") == DAILY_MINIMUM_KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.first("value").alias("value"))
        .collect()[0]
    )
    if found["n"] != 1:
        raise SettlementConfigError(
            f"expected one {DAILY_MINIMUM_KEY} parameter, found {found['n']}"
        )
    return found["value"]


def minimum_for(run_date: dt.date | str, dmin: Decimal | None) -> Decimal | None:
    """Zero on the last day of a month, otherwise the daily minimum."""
    return Decimal("0.00") if is_month_end(run_date) else dmin


def run_minimum(params: DataFrame, run_date: dt.date | str) -> Decimal:
    """The threshold of a run: 0 on a month's last day, where ``DMIN`` is not read."""
    if is_month_end(run_date):
        return Decimal("0.00")
    return daily_minimum(params)


def settlement_minimum(params: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The threshold a run on each date from ``first`` to ``last`` applies.

    No rows when the parameters do not hold exactly one daily minimum.
    """
    spark = params.sparkSession
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{as_date(first)}', DATE'{as_date(last)}', INTERVAL 1 DAY)) AS run_date"
    )
    try:
        dmin = daily_minimum(params)
    except SettlementConfigError:
        return days.filter(F.lit(False)).select("run_date", F.lit(None).cast(MONEY).alias("minimum"))
    month_end = F.col("run_date") == F.last_day("run_date")
    return days.select(
        "run_date",
        F.when(month_end, F.lit(Decimal("0.00")))
        .otherwise(F.lit(dmin).cast(MONEY))
        .cast(MONEY)
        .alias("minimum"),
    )


def unsettled(tx: DataFrame) -> DataFrame:
    """Rows no payment has stamped yet: NULL lodgement reference, any age or status."""
    return tx.filter(F.col("lodge_ref").isNull())


def merchant_totals(
    tx: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    by: list[Column | str] | None = None,
) -> DataFrame:
    """Unsettled amounts per merchant id and last name (plus ``by`` keys).

    The aggregate is partial on each task before the shuffle, so a busy
    merchant costs one row per task, not one per transaction.
    """
    owners = settlement_owners(terminals, merchants).drop("account_title")
    keys: list[Column | str] = ["merchant_id", "merchant_name"] + list(by or [])
    return (
        unsettled(tx)
        .select("terminal_id", "amount", "transaction_ts", "download_ts")
        .join(owners, "terminal_id")
        .groupBy(*keys)
        .agg(
            F.sum("amount").cast(MONEY).alias("total_amount"),
            F.count(F.lit(1)).alias("unsettled_rows"),
            F.min("transaction_ts").alias("oldest_ts"),
        )
    )


def settle_merchants(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame, minimum: Decimal | None
) -> DataFrame:
    """Merchants whose unsettled total is strictly above ``minimum``."""
    totals = merchant_totals(tx, terminals, merchants)
    if minimum is None:
        return totals.filter(F.lit(False)).select("merchant_id", "merchant_name", "total_amount")
    return totals.filter(F.col("total_amount") > F.lit(minimum).cast(MONEY)).select(
        "merchant_id", "merchant_name", "total_amount"
    )


def held_back_merchants(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame, minimum: Decimal | None
) -> DataFrame:
    """Merchants whose unsettled total is at most ``minimum`` and carries forward."""
    totals = merchant_totals(tx, terminals, merchants)
    if minimum is None:
        return totals.filter(F.lit(False)).select(
            "merchant_id", "merchant_name", "total_amount", "unsettled_rows", "oldest_ts"
        )
    return totals.filter(F.col("total_amount") <= F.lit(minimum).cast(MONEY)).select(
        "merchant_id", "merchant_name", "total_amount", "unsettled_rows", "oldest_ts"
    )


def settle_by_download_date(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame, minimum: Decimal | None
) -> DataFrame:
    """One total per merchant and download day of its unsettled rows, above ``minimum``."""
    totals = merchant_totals(
        tx, terminals, merchants, by=[F.to_date("download_ts").alias("download_date")]
    )
    if minimum is None:
        return totals.filter(F.lit(False)).select("merchant_id", "merchant_name", "download_date", "total_amount")
    return totals.filter(F.col("total_amount") > F.lit(minimum).cast(MONEY)).select(
        "merchant_id", "merchant_name", "download_date", "total_amount"
    )


def settle_prior_months(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame, run_date: dt.date | str
) -> DataFrame:
    """Sweep unsettled rows dated before the run's month, paying every positive total."""
    d = as_date(run_date)
    first = dt.datetime(d.year, d.month, 1)
    earlier = tx.filter(F.col("transaction_ts") < ntz(first))
    return settle_merchants(earlier, terminals, merchants, Decimal("0.00"))


def lodge_counter(ref: Column) -> Column:
    """The counter written after the eighth character, or NULL when not all digits."""
    tail = F.substring(ref, 9, 1 << 20)
    return F.when(tail.rlike("^[0-9]+$"), tail.cast("decimal(38,0)"))


def highest_counter(settlements: DataFrame, last_digits: int | None = None) -> int:
    """Largest lodgement counter already issued, 0 when none.

    ``last_digits`` reads only the trailing digits of each reference's
    counter (the month-to-date variant continues the seven-digit series).
    """
    counter = lodge_counter(F.col("lodge_ref"))
    if last_digits:
        counter = counter % F.lit(10**last_digits)
    row = settlements.select(F.max(counter).alias("m")).collect()[0]
    return int(row["m"] or 0)


def assign_lodge_refs(
    payments: DataFrame,
    run_date: dt.date | str,
    last_counter: int,
    width: int = COUNTER_WIDTH,
) -> DataFrame:
    """Number new payments and give each its reference ``MMDDYYYY`` + counter.

    Counters continue after ``last_counter`` in merchant id, then name order
    (NULL last). A counter that would need more than ``width`` digits stops
    the run: cutting it would hand out a reference already in use.
    """
    d = as_date(run_date)
    numbered = with_sequence(
        payments,
        [F.col("merchant_id").asc_nulls_last(), F.col("merchant_name").asc_nulls_last()],
        name="_counter",
        start=last_counter + 1,
    )
    limit = 10**width - 1
    counter = F.when(
        F.col("_counter") <= F.lit(limit), F.col("_counter")
    ).otherwise(
        F.raise_error(F.lit(f"lodgement counter passed {limit}")).cast("long")
    )
    prefix = d.strftime("%m%d%Y")
    return numbered.select(
        F.lit(d).alias("settle_date"),
        "merchant_id",
        "merchant_name",
        F.concat(F.lit(prefix), F.lpad(counter.cast("string"), width, "0")).alias("lodge_ref"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
    )


def stamp_map(payments: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Terminal to the lowest new reference of a paid merchant owning it."""
    lowest = payments.groupBy("merchant_id").agg(F.min("lodge_ref").alias("new_ref"))
    owners = settlement_owners(terminals, merchants).select("terminal_id", "merchant_id")
    return owners.join(lowest, "merchant_id").groupBy("terminal_id").agg(
        F.min("new_ref").alias("new_ref")
    )


def stamp_transactions(
    tx: DataFrame, stamps: DataFrame, eligible: Column | None = None
) -> DataFrame:
    """Give unsettled rows of paid merchants their new reference.

    Existing references never change; ``eligible`` limits which unsettled
    rows a run may stamp (the month-to-date variant stamps only its month).
    """
    cond = F.col("lodge_ref").isNull() & F.col("new_ref").isNotNull()
    if eligible is not None:
        cond = cond & eligible
    joined = tx.join(stamps, "terminal_id", "left")
    return joined.select(
        *[
            F.when(cond, F.col("new_ref")).otherwise(F.col("lodge_ref")).alias("lodge_ref")
            if c == "lodge_ref"
            else F.col(c)
            for c in tx.columns
        ]
    )
