"""What becomes of payments once made: advices for the merchants, and payments the bank rejected.

As in :mod:`tapsettle.plans.jobs`, the DuckDB SQL of a result follows its query.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tapsettle.operators import reconcile
from tapsettle.operators.settle import SettlementConfigError
from tapsettle.plans import pipelines
from tapsettle.plans.jobs import _DMIN, _HIGHEST, _OWNERS, _RUN_TX, RUN_CLOCK
from tapsettle.session import configure, new_work_folder
from tapsettle.sources.schemas import MONEY, SETTLEMENTS
from tapsettle.sources.store import SettlementStore
from tapsettle.sources.tables import Tables

log = logging.getLogger(__name__)


def remittance_advices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write what every payment covers, one folder for each merchant, and return all lines.

    ``out_dir`` must not exist yet.
    """
    configure(spark)
    t = Tables(spark, root)
    folder = out_dir or new_work_folder(spark, "advices")
    advices = reconcile.remittance_advices(t.settlement_history, t.loaded_txns, t.terminals)
    # Ranges keep a merchant's lines together and still split those of a very busy one.
    spread = advices.repartitionByRange("merchant_id", "lodge_ref", "terminal_id", "tx_date")
    spread.write.mode("errorifexists").partitionBy("merchant_id").parquet(folder)
    return spark.read.schema(advices.schema).parquet(folder).select(*advices.columns)


REMITTANCE_ADVICES_SQL = """
WITH p AS (
  SELECT merchant_id, lodge_ref, coalesce(sum(total_amount), 0) AS paid
  FROM settlement_history WHERE lodge_ref IS NOT NULL GROUP BY ALL),
t AS (
  SELECT p.merchant_id, p.lodge_ref, x.terminal_id, x.transaction_ts::DATE AS tx_date,
         count(*) AS rows, coalesce(sum(x.amount), 0) AS amount
  FROM loaded_txns x
  JOIN (SELECT DISTINCT terminal_id, merchant_id FROM terminals) o ON x.terminal_id = o.terminal_id
  JOIN p ON p.lodge_ref = x.lodge_ref AND p.merchant_id = o.merchant_id
  GROUP BY ALL),
s AS (SELECT merchant_id, lodge_ref, sum(amount) AS explained FROM t GROUP BY ALL)
SELECT merchant_id, lodge_ref, 'takings' AS line, terminal_id, tx_date, rows, amount::DECIMAL(18,2) AS amount FROM t
UNION ALL
SELECT p.merchant_id, p.lodge_ref, 'difference', NULL, NULL, 0, (paid - coalesce(explained, 0))::DECIMAL(18,2)
FROM p LEFT JOIN s ON p.merchant_id = s.merchant_id AND p.lodge_ref = s.lodge_ref
WHERE paid <> coalesce(explained, 0)
"""


def resettle_rejected_payments(
    spark: SparkSession, root: str, rejected: dt.date = dt.date(2025, 3, 31), now: dt.datetime = RUN_CLOCK
) -> DataFrame:
    """Pay again what the bank rejected of one day: the payments of today's run, and how much of each is a repeat."""
    configure(spark)
    try:
        return pipelines.resettle_rejected(SettlementStore.fresh(spark, root), rejected, now)
    except SettlementConfigError as error:
        log.error("nobody was paid: %s", error)
        return spark.createDataFrame([], StructType([*SETTLEMENTS.fields, StructField("repaid_amount", MONEY)]))


RESETTLE_REJECTED_PAYMENTS_SQL = f"""
WITH x AS (
  SELECT terminal_id, amount, false AS freed FROM {_RUN_TX} WHERE lodge_ref IS NULL
  UNION ALL
  SELECT terminal_id, amount, true FROM loaded_txns
  WHERE lodge_ref IN (SELECT lodge_ref FROM settlement_history WHERE settle_date = DATE '2025-03-31' AND lodge_ref IS NOT NULL)),
due AS (
  SELECT o.merchant_id, o.last_name, sum(x.amount) AS total, coalesce(sum(x.amount) FILTER (x.freed), 0) AS repaid
  FROM x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
  GROUP BY o.merchant_id, o.last_name
  HAVING sum(x.amount) > {_DMIN})
SELECT DATE '2025-04-08' AS settle_date, merchant_id, last_name AS merchant_name,
       '04082025' || lpad(({_HIGHEST} + row_number() OVER (ORDER BY merchant_id NULLS LAST, last_name NULLS LAST))::VARCHAR, 7, '0')
         AS lodge_ref,
       total::DECIMAL(18,2) AS total_amount, repaid::DECIMAL(18,2) AS repaid_amount
FROM due
WHERE NOT EXISTS (SELECT 1 FROM run_ledger WHERE outcome = 'SUCCESS' AND run_end::DATE = DATE '2025-04-08')
"""
