"""Records kept for good: the register of fraud cases and the archive of paid transactions.

As in :mod:`tapsettle.plans.jobs`, the DuckDB SQL of a result follows its query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tapsettle.functions.dates import ntz
from tapsettle.operators import audit
from tapsettle.plans import pipelines
from tapsettle.plans.jobs import FEED_INGEST_SQL, FRAUD_REPORT_SQL
from tapsettle.session import configure, new_work_folder
from tapsettle.sources.numbered import NumberedTable
from tapsettle.sources.once import write_batch_once
from tapsettle.sources.schemas import MONEY
from tapsettle.sources.store import SettlementStore
from tapsettle.sources.tables import Tables


class CaseRegister:
    """Fraud cases under lasting numbers, and which audits reported them, in ``folder``.

    A case is a distinct finding. An audit that stopped part way is simply run
    again: what it had recorded already is neither repeated nor renumbered.
    """

    def __init__(self, spark: SparkSession, folder: str, findings: StructType):
        self.spark = spark
        self._findings = findings.names
        columns = StructType([StructField("first_audit", IntegerType()), *findings.fields])
        self.cases = NumberedTable(spark, f"{folder}/cases", columns, "case_id")
        self._reports = f"{folder}/reports"

    def record(self, audit_nr: int, findings: DataFrame) -> None:
        """Open a case for every finding that has none yet, numbered in the order of its columns."""
        write_batch_once(findings.select(*self._findings).distinct(), self._reports, audit_nr)
        reported = self.spark.read.parquet(self._reports).where(F.col("batch") == audit_nr).select(*self._findings)
        new = reported.subtract(self.cases.read().select(*self._findings))
        order = [F.col(c).asc_nulls_last() for c in self._findings]
        self.cases.append(new.withColumn("first_audit", F.lit(audit_nr)), order)

    def read(self) -> DataFrame:
        """Every case with the first and the last audit that reported it."""
        last = self.spark.read.parquet(self._reports).groupBy(*self._findings).agg(F.max("batch").cast("int").alias("last_audit"))
        cases = self.cases.read()
        same = [cases[c].eqNullSafe(last[c]) for c in self._findings]
        return cases.join(last, same).select("case_id", "first_audit", "last_audit", *[cases[c] for c in self._findings])


def fraud_case_register(
    spark: SparkSession,
    root: str,
    audits: tuple[dt.datetime | None, ...] = (dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), None),
    folder: str | None = None,
) -> DataFrame:
    """Cases of repeated card audits, each audit covering what was downloaded before its time (None: everything)."""
    configure(spark)
    tx = Tables(spark, root).loaded_txns
    register = None
    folder = folder or new_work_folder(spark, "cases")
    for number, before in enumerate(audits, 1):
        found = audit.fraud_report(tx if before is None else tx.where(F.col("download_ts") < ntz(before)))
        register = register or CaseRegister(spark, folder, found.schema)
        register.record(number, found)
    return register.read()


def _audited(condition: str) -> str:
    return FRAUD_REPORT_SQL.replace("FROM loaded_txns", f"FROM (SELECT * FROM loaded_txns WHERE {condition})")


_FINDING = "finding, transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value"
FRAUD_CASE_REGISTER_SQL = f"""
SELECT row_number() OVER (
         ORDER BY min(nr), {', '.join(f'{c} NULLS LAST' for c in _FINDING.split(', '))}) AS case_id,
       min(nr)::INT AS first_audit, max(nr)::INT AS last_audit, {_FINDING}
FROM (SELECT 1 AS nr, * FROM ({_audited("download_ts < TIMESTAMP '2025-03-01'")})
      UNION ALL SELECT 2, * FROM ({_audited("download_ts < TIMESTAMP '2025-04-01'")})
      UNION ALL SELECT 3, * FROM ({FRAUD_REPORT_SQL}))
GROUP BY {_FINDING}
"""


def archive_paid_transactions(spark: SparkSession, root: str, before: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Archive transactions paid before a day, take in the feed, and count both tables by month of the tap."""
    configure(spark)
    store = SettlementStore.fresh(spark, root)
    store.archive_paid(before)
    pipelines.feed_ingest(store)
    rows = store.archived().withColumn("place", F.lit("archive")).unionByName(store.transactions().withColumn("place", F.lit("working")))
    return rows.groupBy("place", F.trunc("transaction_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lodge_ref").isNull()).alias("unsettled_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount_total"),
    )


ARCHIVE_PAID_TRANSACTIONS_SQL = f"""
WITH old AS (
  SELECT lodge_ref FROM settlement_history WHERE lodge_ref IS NOT NULL AND settle_date IS NOT NULL
  GROUP BY lodge_ref HAVING max(settle_date) < DATE '2025-03-01'),
r AS (
  SELECT CASE WHEN lodge_ref IN (SELECT lodge_ref FROM old) THEN 'archive' ELSE 'working' END AS place, * FROM loaded_txns
  UNION ALL BY NAME
  SELECT 'working' AS place, * FROM ({FEED_INGEST_SQL}))
SELECT place, date_trunc('month', transaction_ts)::DATE AS month, count(*) AS rows,
       count(*) FILTER (lodge_ref IS NULL) AS unsettled_rows, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_total
FROM r GROUP BY 1, 2
"""
