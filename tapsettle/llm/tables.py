"""Reading the text tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapsettle.session import shared_work_dir
from tapsettle.sources.tables import table_path


def read_columns(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a whole table; other columns are never read."""
    return spark.read.parquet(table_path(root, table)).select(*columns)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executors
    that did it.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
