"""Backfill: what running the daily settlement once a day over a range pays.

A merchant's carried balance resets whenever it is paid, so no window frame
expresses it. Each merchant's daily totals are gathered into a map (one entry
per day of the range, so its size is bounded by the range, not the data) and
folded over the calendar with the higher-order ``aggregate`` function, on the
executors. Days without transactions are part of the calendar, so a month-end
sweep is never skipped.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date, day_range, is_month_end
from tapsettle.functions.numbering import with_sequence
from tapsettle.operators.attribution import settlement_owners
from tapsettle.operators.settle import COUNTER_WIDTH
from tapsettle.sources.schemas import MONEY


def replay_settlements(
    tx: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    dmin: Decimal | None,
    first: dt.date | str,
    last: dt.date | str,
) -> DataFrame:
    """Payments of one daily run per day from ``first`` to ``last``.

    Every row counts as unsettled and becomes eligible on its download date.
    References are numbered from 1 in settlement date, merchant, name order.
    """
    start, end = as_date(first), as_date(last)
    days = day_range(start, end)
    calendar = ", ".join(
        f"named_struct('d', DATE'{d}', 'm', CAST({'0.00' if is_month_end(d) else (dmin if dmin is not None else 'NULL')} AS DECIMAL(18,2)))"
        for d in days
    )
    owners = settlement_owners(terminals, merchants).drop("account_title")
    daily = (
        tx.select("terminal_id", "amount", F.to_date("download_ts").alias("d"))
        .filter((F.col("d") >= F.lit(start)) & (F.col("d") <= F.lit(end)))
        .join(owners, "terminal_id")
        .groupBy("merchant_id", "merchant_name", "d")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("t"))
    )
    per_merchant = daily.groupBy("merchant_id", "merchant_name").agg(
        F.map_from_entries(F.collect_list(F.struct("d", "t"))).alias("by_day")
    )
    fold = f"""
        aggregate(
            array({calendar}),
            named_struct('bal', CAST(0 AS DECIMAL(28,2)),
                         'paid', CAST(array() AS ARRAY<STRUCT<d: DATE, amt: DECIMAL(28,2)>>)),
            (acc, day) -> IF(
                acc.bal + coalesce(by_day[day.d], CAST(0 AS DECIMAL(28,2))) > day.m,
                named_struct('bal', CAST(0 AS DECIMAL(28,2)),
                             'paid', array_append(acc.paid, named_struct(
                                 'd', day.d,
                                 'amt', CAST(acc.bal + coalesce(by_day[day.d], CAST(0 AS DECIMAL(28,2))) AS DECIMAL(28,2))))),
                named_struct('bal', CAST(acc.bal + coalesce(by_day[day.d], CAST(0 AS DECIMAL(28,2))) AS DECIMAL(28,2)),
                             'paid', acc.paid)
            ),
            acc -> acc.paid
        )
    """
    payments = per_merchant.select(
        "merchant_id", "merchant_name", F.explode(F.expr(fold)).alias("p")
    ).select(
        F.col("p.d").alias("settle_date"),
        "merchant_id",
        "merchant_name",
        F.col("p.amt").cast(MONEY).alias("total_amount"),
    )
    numbered = with_sequence(
        payments,
        [
            F.col("settle_date").asc(),
            F.col("merchant_id").asc_nulls_last(),
            F.col("merchant_name").asc_nulls_last(),
        ],
        name="_counter",
    )
    limit = 10**COUNTER_WIDTH - 1
    counter = F.when(F.col("_counter") <= F.lit(limit), F.col("_counter")).otherwise(
        F.raise_error(F.lit(f"lodgement counter passed {limit}")).cast("long")
    )
    return numbered.select(
        "settle_date",
        "merchant_id",
        "merchant_name",
        F.concat(
            F.date_format("settle_date", "MMddyyyy"),
            F.lpad(counter.cast("string"), COUNTER_WIDTH, "0"),
        ).alias("lodge_ref"),
        "total_amount",
    )
