"""Orderings of a card's history and of the audit listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def card_history_order() -> list[Column]:
    """Order of one card's transactions.

    By tap time, then transaction number, then the higher old and new balance
    first (a same-second tap with the higher balance came first), then
    amount; NULLs last in each. Rows equal in all five are interchangeable;
    terminal and download time break such ties so that results are stable.
    """
    return [
        F.col("transaction_ts").asc_nulls_last(),
        F.col("transaction_nr").asc_nulls_last(),
        F.col("card_old_value").desc_nulls_last(),
        F.col("card_new_value").desc_nulls_last(),
        F.col("amount").asc_nulls_last(),
        F.col("terminal_id").asc_nulls_last(),
        F.col("download_ts").asc_nulls_last(),
    ]


#: Columns the card history order reads.
HISTORY_ORDER_COLUMNS = [
    "transaction_ts",
    "transaction_nr",
    "card_old_value",
    "card_new_value",
    "amount",
    "terminal_id",
    "download_ts",
]


def by_card_order() -> list[Column]:
    """Whole-table listing order: card id (NULL last), then the card history order."""
    return [F.col("card_id").asc_nulls_last()] + card_history_order()
