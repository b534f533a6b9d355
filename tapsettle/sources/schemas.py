"""Fixed schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a file that
drifts from the layout fails at the scan instead of half-way through a run.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: Money is exact: balances are compared with ``!=`` in the audit.
MONEY = DecimalType(18, 2)

FEED_COLUMNS = [
    "transaction_nr",
    "download_ts",
    "terminal_id",
    "card_id",
    "transaction_ts",
    "card_old_value",
    "amount",
    "card_new_value",
    "status",
    "error_code",
]

TRANSACTION_COLUMNS = FEED_COLUMNS + ["lodge_ref"]

TXN_FEED = StructType(
    [
        StructField("transaction_nr", LongType()),
        StructField("download_ts", TimestampNTZType()),
        StructField("terminal_id", StringType()),
        StructField("card_id", StringType()),
        StructField("transaction_ts", TimestampNTZType()),
        StructField("card_old_value", MONEY),
        StructField("amount", MONEY),
        StructField("card_new_value", MONEY),
        StructField("status", StringType()),
        StructField("error_code", StringType()),
    ]
)

TRANSACTIONS = StructType(TXN_FEED.fields + [StructField("lodge_ref", StringType())])

TERMINALS = StructType(
    [StructField("terminal_id", StringType()), StructField("merchant_id", LongType())]
)

MERCHANTS = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("last_name", StringType()),
        StructField("account_title", StringType()),
        StructField("bank_bsb", StringType()),
        StructField("bank_account", StringType()),
    ]
)

SETTLE_PARAMS = StructType(
    [StructField("parameter_id", StringType()), StructField("value", MONEY)]
)

PAYER_ORG = StructType(
    [
        StructField("account_title", StringType()),
        StructField("bank_bsb", StringType()),
        StructField("bank_account", StringType()),
    ]
)

RUN_LEDGER = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("run_start", TimestampNTZType(), False),
        StructField("run_end", TimestampNTZType()),
        StructField("outcome", StringType()),
        StructField("remarks", StringType()),
    ]
)

SETTLEMENTS = StructType(
    [
        StructField("settle_date", DateType()),
        StructField("merchant_id", LongType()),
        StructField("merchant_name", StringType()),
        StructField("lodge_ref", StringType()),
        StructField("total_amount", MONEY),
    ]
)

#: Commit record of one published attempt in a :class:`~tapsettle.sources.store.SettlementStore`.
COMMITS = StructType(
    [
        StructField("commit_seq", LongType(), False),
        StructField("attempt_id", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("writes_open", BooleanType(), False),
        StructField("run_id", LongType()),
        StructField("run_start", TimestampNTZType()),
        StructField("run_end", TimestampNTZType()),
        StructField("outcome", StringType()),
        StructField("remarks", StringType()),
        # Set where a commit replaces earlier ones: the first commit it covers.
        StructField("covers_from", LongType()),
    ]
)

#: The schema of each input table, by the name it is stored under.
TABLES: dict[str, StructType] = {
    "txn_feed": TXN_FEED,
    "loaded_txns": TRANSACTIONS,
    "terminals": TERMINALS,
    "merchants": MERCHANTS,
    "settle_params": SETTLE_PARAMS,
    "payer_org": PAYER_ORG,
    "run_ledger": RUN_LEDGER,
    "settlement_history": SETTLEMENTS,
}
