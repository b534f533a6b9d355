"""Taking feed rows into the transactions table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsettle.functions.dates import ntz, on_day
from tapsettle.functions.numbering import with_sequence
from tapsettle.sources.schemas import FEED_COLUMNS, TRANSACTION_COLUMNS


def new_feed_rows(feed: DataFrame, tx: DataFrame) -> DataFrame:
    """Feed rows whose transaction number is not loaded yet, as unsettled rows.

    Only numbers already loaded are compared: repeats inside the feed all
    load, a NULL number always counts as new, and a re-sent number with other
    content is ignored. NULL-number rows bypass the anti join, so they never
    pile into the one shuffle partition that NULL keys hash to.
    """
    # Repeated stored numbers collapse before the join (partial aggregation on
    # every task), so a heavily repeated number cannot swell one join partition.
    loaded = tx.select("transaction_nr").filter(F.col("transaction_nr").isNotNull()).distinct()
    numbered = feed.filter(F.col("transaction_nr").isNotNull()).join(
        loaded, "transaction_nr", "left_anti"
    )
    unnumbered = feed.filter(F.col("transaction_nr").isNull())
    return (
        numbered.select(*FEED_COLUMNS)
        .unionByName(unnumbered.select(*FEED_COLUMNS))
        .withColumn("lodge_ref", F.lit(None).cast("string"))
        .select(*TRANSACTION_COLUMNS)
    )


def new_feed_rows_for_date(feed: DataFrame, tx: DataFrame, day: dt.date | str) -> DataFrame:
    """As :func:`new_feed_rows`, limited to rows tapped on ``day``."""
    return new_feed_rows(feed.filter(on_day(F.col("transaction_ts"), day)), tx)


#: Order in which newly taken-in rows receive their row ids.
NEW_ROW_ORDER = [
    "download_ts",
    "transaction_nr",
    "terminal_id",
    "card_id",
    "transaction_ts",
    "amount",
]


def number_new_rows(
    new_rows: DataFrame, stored_rows: int, loaded_at: dt.datetime
) -> DataFrame:
    """Row ids ``stored_rows + 1 ...`` for new rows, and their load time.

    Numbering is distributed (see :func:`tapsettle.functions.numbering.with_sequence`),
    so a large append never funnels through one task.
    """
    order = [F.col(c).asc_nulls_last() for c in NEW_ROW_ORDER]
    numbered = with_sequence(new_rows.select(*FEED_COLUMNS), order, name="row_id", start=stored_rows + 1)
    return numbered.select(
        "row_id", ntz(loaded_at).alias("loaded_ts"), *FEED_COLUMNS
    )


def changed_resends(feed: DataFrame, tx: DataFrame) -> DataFrame:
    """Feed rows re-sent under a loaded number but unlike every loaded copy.

    A null-safe anti join on all ten columns keeps the feed rows matching no
    loaded row exactly; a semi join on the number keeps those whose number
    is loaded.
    """
    loaded = tx.select(*FEED_COLUMNS).filter(F.col("transaction_nr").isNotNull()).dropDuplicates()
    numbered = feed.filter(F.col("transaction_nr").isNotNull()).select(*FEED_COLUMNS)
    same = [numbered[c].eqNullSafe(loaded[c]) for c in FEED_COLUMNS]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    differing = numbered.join(loaded, cond, "left_anti")
    loaded_numbers = tx.select("transaction_nr").filter(F.col("transaction_nr").isNotNull()).distinct()
    return differing.join(loaded_numbers, "transaction_nr", "left_semi").select(*FEED_COLUMNS)


def ingest_gap_by_download_day(feed: DataFrame, tx: DataFrame) -> DataFrame:
    """Per download day: feed rows, rows still waiting for ingest, and their amount."""
    loaded = (
        tx.select("transaction_nr")
        .filter(F.col("transaction_nr").isNotNull())
        .distinct()
        .withColumn("_loaded", F.lit(True))
    )
    flagged = feed.select("transaction_nr", "download_ts", "amount").join(
        loaded, "transaction_nr", "left"
    )
    waiting = F.col("_loaded").isNull()
    return (
        flagged.groupBy(F.to_date("download_ts").alias("download_day"))
        .agg(
            F.count(F.lit(1)).alias("feed_rows"),
            F.count(F.when(waiting, 1)).alias("waiting_rows"),
            F.coalesce(F.sum(F.when(waiting, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("waiting_amount"),
        )
        .select(
            "download_day",
            "feed_rows",
            "waiting_rows",
            (F.col("feed_rows") - F.col("waiting_rows")).alias("loaded_rows"),
            "waiting_amount",
        )
    )


def late_transactions(feed: DataFrame, min_days: int = 7) -> DataFrame:
    """Feed rows downloaded more than ``min_days`` calendar days after the tap."""
    tap = F.to_date("transaction_ts")
    down = F.to_date("download_ts")
    late = F.datediff(down, tap)
    return feed.filter(
        F.col("transaction_ts").isNotNull() & F.col("download_ts").isNotNull() & (late > min_days)
    ).select(
        "transaction_nr",
        "terminal_id",
        "transaction_ts",
        "download_ts",
        late.cast("int").alias("late_days"),
        ((F.year(tap) != F.year(down)) | (F.month(tap) != F.month(down))).alias("crosses_month"),
    )


def first_download_day(rows: DataFrame) -> DataFrame:
    """Of the rows with one number, those of its earliest download day; unnumbered rows all stay.

    Rows without a download time come after every dated day. Repeats within
    the day stay, however the rows are spread over files.
    """
    day = F.coalesce(F.to_date("download_ts"), F.lit("9999-12-31").cast("date"))
    numbered = rows.filter(F.col("transaction_nr").isNotNull())
    first = numbered.groupBy(F.col("transaction_nr").alias("_nr")).agg(F.min(day).alias("_first"))
    kept = numbered.join(first, (F.col("transaction_nr") == F.col("_nr")) & (day == F.col("_first")))
    return kept.select(*rows.columns).unionByName(rows.filter(F.col("transaction_nr").isNull()))
