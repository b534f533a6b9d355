"""Which merchant a transaction belongs to.

Terminals map to merchants; both are dimension tables. No broadcast is
forced: Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
real size at run time) and otherwise falls back to a sort-merge join, so the
plan stays valid when the dimensions grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settlement_owners(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Terminal to merchant pairs as settlement sees them.

    Every terminals row whose merchant is in ``merchants``, joined to every
    merchants row of that id: a terminal or merchant listed twice counts
    twice, exactly as the settlement totals count it.
    """
    return terminals.join(merchants, "merchant_id").select(
        "terminal_id",
        "merchant_id",
        F.col("last_name").alias("merchant_name"),
        "account_title",
    )


def distinct_owners(terminals: DataFrame) -> DataFrame:
    """Distinct non-NULL (terminal, merchant) pairs: a row counts once per merchant."""
    return (
        terminals.filter(F.col("merchant_id").isNotNull() & F.col("terminal_id").isNotNull())
        .select("terminal_id", "merchant_id")
        .distinct()
    )


def attribute_to_merchant(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Each transaction with the merchant of its terminal (inner join, repeats kept)."""
    owners = settlement_owners(terminals, merchants).drop("account_title")
    return tx.join(owners, "terminal_id").select(
        "transaction_nr",
        "terminal_id",
        "card_id",
        "transaction_ts",
        "amount",
        "lodge_ref",
        "merchant_id",
        "merchant_name",
    )


def merchant_transactions(
    tx: DataFrame, terminals: DataFrame, merchants: DataFrame, merchant_ids: list[int]
) -> DataFrame:
    """Transactions taken on any terminal of the given merchants, each once.

    A semi join: however many terminal or merchant rows match, a transaction
    appears once, and repeated transaction rows each appear.
    """
    ids = [int(m) for m in merchant_ids]
    their_terminals = (
        terminals.filter(F.col("merchant_id").isin(ids))
        .join(merchants.filter(F.col("merchant_id").isin(ids)).select("merchant_id"), "merchant_id", "left_semi")
        .select("terminal_id")
    )
    return tx.join(their_terminals, "terminal_id", "left_semi").select(*tx.columns)


def with_owner_merchants(tx: DataFrame, terminals: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Each transaction once per distinct merchant id of its terminal.

    With ``keep_unknown`` a transaction whose terminal leads to no merchant
    stays, with ``merchant_id`` NULL.
    """
    how = "left" if keep_unknown else "inner"
    return tx.join(distinct_owners(terminals), "terminal_id", how)
