"""Data-quality checks on the feed and the master tables.

Each check returns the offending rows with the sorted list of reasons, so a
quarantine table can be written without holding rows back from settlement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsettle.sources.schemas import FEED_COLUMNS, MONEY, TRANSACTION_COLUMNS

#: Digits-only patterns (ASCII) for card ids and bank details.
CARD_PATTERN = "^[0-9]{17}\\z"
BSB_PATTERN = "^[0-9]{6}\\z"
ACCOUNT_PATTERN = "^[0-9]{1,9}\\z"
#: Longest last name and account title the printed layouts hold.
NAME_WIDTH = 31
TITLE_WIDTH = 32
#: Transaction statuses the feed may carry: completed and error.
STATUSES = ["C", "E"]


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda r: r.isNotNull())))


def feed_validation(feed: DataFrame, terminals: DataFrame) -> DataFrame:
    """Feed rows failing any schema expectation, with their reasons."""
    repeated = (
        feed.filter(F.col("transaction_nr").isNotNull())
        .groupBy("transaction_nr")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") >= 2)
        .select("transaction_nr", F.lit(True).alias("_repeated"))
    )
    known = terminals.filter(F.col("terminal_id").isNotNull()).select("terminal_id").distinct().withColumn("_known", F.lit(True))
    joined = feed.join(repeated, "transaction_nr", "left").join(known, "terminal_id", "left")
    reasons = _reasons(
        [
            ("null_number", F.col("transaction_nr").isNull()),
            ("repeated_number", F.col("_repeated").isNotNull()),
            ("unknown_terminal", F.col("_known").isNull()),
            ("bad_card", F.col("card_id").isNull() | ~F.col("card_id").rlike(CARD_PATTERN)),
            ("null_time", F.col("transaction_ts").isNull() | F.col("download_ts").isNull()),
            (
                "null_money",
                F.col("card_old_value").isNull() | F.col("amount").isNull() | F.col("card_new_value").isNull(),
            ),
            ("bad_status", F.col("status").isNull() | ~F.col("status").isin(STATUSES)),
        ]
    )
    return (
        joined.select(*FEED_COLUMNS, reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def merchant_master_issues(merchants: DataFrame) -> DataFrame:
    """Merchant rows that would break settlement, the bank file or the report."""
    repeated = (
        merchants.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= 2)
        .select("merchant_id", F.lit(True).alias("_repeated"))
    )
    name = F.col("last_name")
    reasons = _reasons(
        [
            ("repeated_id", F.col("_repeated").isNotNull()),
            ("null_id", F.col("merchant_id").isNull()),
            ("null_name", name.isNull()),
            ("untrimmed_name", name.rlike(r"^\s|\s$")),
            ("long_name", F.char_length(name) > NAME_WIDTH),
            ("long_title", F.col("account_title").isNull() | (F.char_length("account_title") > TITLE_WIDTH)),
            ("bad_bsb", F.col("bank_bsb").isNull() | ~F.col("bank_bsb").rlike(BSB_PATTERN)),
            ("bad_account", F.col("bank_account").isNull() | ~F.col("bank_account").rlike(ACCOUNT_PATTERN)),
        ]
    )
    return (
        merchants.join(repeated, "merchant_id", "left")
        .select("merchant_id", "last_name", reasons.alias("issues"))
        .filter(F.size("issues") > 0)
    )


def terminal_master_issues(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Terminals whose attribution is ambiguous or impossible."""
    known = merchants.filter(F.col("merchant_id").isNotNull()).select("merchant_id").distinct().withColumn("_known", F.lit(True))
    rows = terminals.join(known, "merchant_id", "left")
    per = rows.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("merchant_id").isNull(), 1)).alias("_null"),
        F.count(F.when(F.col("merchant_id").isNotNull() & F.col("_known").isNull(), 1)).alias("_unknown"),
        F.count_distinct("merchant_id").alias("_owners"),
    )
    issues = _reasons(
        [
            ("repeated", F.col("rows") >= 2),
            ("null_merchant", F.col("_null") > 0),
            ("unknown_merchant", F.col("_unknown") > 0),
            ("conflicting_merchants", F.col("_owners") >= 2),
        ]
    )
    return per.select("terminal_id", "rows", issues.alias("issues")).filter(F.size("issues") > 0)


def duplicate_transaction_numbers(tx: DataFrame) -> DataFrame:
    """Numbers stored more than once, and whether the copies agree.

    Aggregated in two steps - identical rows first, then per number - so
    heavily repeated rows collapse before the second shuffle.
    """
    versions = (
        tx.filter(F.col("transaction_nr").isNotNull())
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("transaction_nr")
        .agg(
            F.sum("_copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("lodge_ref").alias("lodge_refs"),
            F.sum(F.col("amount") * F.col("_copies")).cast(MONEY).alias("amount_total"),
        )
        .filter(F.col("copies") >= 2)
    )
