"""A small hand-worked settlement scenario (all rows made up for the tests).

Four merchants, five terminals and seven card payments over two download
days in 2018, with a daily minimum of 7.75. The expected runs, files and
audit findings were worked out by hand from the settlement rules.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from tapsettle.sources.schemas import TABLES

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


MERCHANTS = [
    (1, "Adams", "ADAMS CAFE", "062001", "123456789"),
    (2, "Baker", "BAKER BOOKS", "032102", "987654321"),
    (3, "Chen", "CHEN DELI", "733000", "111222333"),
    (4, "Diaz", "DIAZ NEWS", "012345", "444555666"),
]
TERMINALS = [("T1", 1), ("T2", 1), ("T3", 2), ("T4", 3), ("T5", 4)]
PARAMS = [("DMIN", D("7.75"))]
PAYER = [("SMARTCARD ORG", "032797", "001005")]

# (nr, download, terminal, card, tapped, old, amount, new, status, error)
FEED_DAY1 = [
    (1, ts("2018-04-04 02:00:00"), "T1", "A", ts("2018-04-03 09:00:00"), D("50.00"), D("5.00"), D("45.00"), "C", None),
    (2, ts("2018-04-04 02:00:00"), "T2", "A", ts("2018-04-03 10:00:00"), D("45.00"), D("7.50"), D("37.50"), "C", None),
    (3, ts("2018-04-04 02:00:00"), "T3", "A", ts("2018-04-03 11:00:00"), D("40.00"), D("7.75"), D("32.25"), "C", None),
    (4, ts("2018-04-04 02:00:00"), "T4", "B", ts("2018-04-03 09:00:00"), D("20.00"), D("0.50"), D("19.00"), "C", None),
    (5, ts("2018-04-04 02:00:00"), "T9", "B", ts("2018-04-03 12:00:00"), D("19.00"), D("9.00"), D("11.00"), "C", None),
]
FEED_DAY2 = [
    (6, ts("2018-04-05 02:00:00"), "T3", "C", ts("2018-03-31 18:00:00"), D("10.00"), D("1.00"), D("-1.00"), "C", None),
    (7, ts("2018-04-05 02:00:00"), "T1", "C", ts("2018-04-04 08:00:00"), D("9.00"), D("2.00"), D("6.00"), "E", "E01"),
]


def write_inputs(spark: SparkSession, root: str, feed_rows: list) -> None:
    """Write the scenario's input tables under ``root``; the feed as a folder."""
    tables = {
        "merchants": MERCHANTS,
        "terminals": TERMINALS,
        "settle_params": PARAMS,
        "payer_org": PAYER,
        "loaded_txns": [],
        "run_ledger": [],
        "settlement_history": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    append_feed(spark, root, feed_rows)


def append_feed(spark: SparkSession, root: str, rows: list) -> None:
    """A new download lands in the feed folder."""
    spark.createDataFrame(rows, TABLES["txn_feed"]).coalesce(1).write.mode("append").parquet(
        os.path.join(root, "txn_feed.parquet")
    )


BANK_FILE_0404 = (
    "0                 01WBC       S/CARD BUS PAYMENTS       038759INVOICES    040418\n"
    "1062-200123456789 130000001250ADAMS CAFE                      F  040420180000001032-797   001005SMARTCARD TRANS   00000000\n"
    "7999-999            000000000000000012.500000012.5                        000001\n"
)

REPORT_0404 = (
    "                          SMARTCARD SETTLEMENT SYSTEM                          \n"
    "                             DAILY DESKBANK SUMMARY                             \n"
    "Date 04-Apr-2018\n"
    "Merchant ID   Merchant Name                  Account Number          Debit    Credit\n"
    "------------- ------------------------------ ----------------- ---------- ----------\n"
    "1             Adams                           062-200123456789                 12.5\n"
    "              SMARTCARD ORG                   032-279001005          12.5          \n"
    "                                                              ----------  ---------\n"
    "BALANCE TOTAL                                                        12.5      12.5\n"
    "Deskbank file name : 13029285_DSREP_04042018.rpt\n"
    "Dispatch Date      : 04 Apr 2018\n"
    "\n"
    "                          *****  End of Report  *****                          \n"
)
