"""Tables that only grow, each row under an id that it keeps for good."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapsettle.functions.numbering import with_sequence
from tapsettle.sources.once import claim, claimed, exists

_APPENDS = "append_nr long, part string, last_id long"


class ConcurrentAppend(RuntimeError):
    """Another append finished after this one began; this one's rows stay invisible."""


class NumberedTable:
    """The table in ``folder``: ids 1, 2, ... without gaps, in the order of appending.

    An append writes its rows first and then one record that makes them visible
    and says which id was its last. An append that stops before that leaves
    nothing behind that readers see, so the next one continues from the same id.
    Two appends at once would use the same ids; the second to finish fails.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: StructType, id_name: str):
        self.spark, self.folder, self.id_name = spark, folder, id_name
        self.schema = StructType([StructField(id_name, LongType()), *columns.fields])
        self._records = os.path.join(folder, "appends")

    def _appends(self) -> list:
        if not exists(self.spark, self._records):
            return []
        return self.spark.read.schema(_APPENDS).parquet(self._records).collect()

    def read(self) -> DataFrame:
        """All rows of completed appends."""
        parts = [os.path.join(self.folder, a["part"]) for a in self._appends()]
        return self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, order: list[Column]) -> int:
        """Append ``rows``, numbered on from the highest id in ``order``; returns the highest id now."""
        done = self._appends()
        last = max((a["last_id"] for a in done), default=0)
        number = max([a["append_nr"] for a in done] + claimed(self.spark, f"{self.folder}/claims"), default=0) + 1
        part = f"part-{uuid.uuid4().hex}"
        path = os.path.join(self.folder, part)
        with_sequence(rows, order, name=self.id_name, start=last + 1).select(*self.schema.names).write.parquet(path)
        added = self.spark.read.schema(self.schema).parquet(path).count()
        if not claim(self.spark, f"{self.folder}/claims", number):
            raise ConcurrentAppend(f"another append to {self.folder} has finished")
        record = self.spark.createDataFrame([(number, part, last + added)], _APPENDS)
        record.coalesce(1).write.mode("append").parquet(self._records)
        return last + added
