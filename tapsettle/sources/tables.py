"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapsettle.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its fixed schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def _same_layout(found: StructType, expected: StructType) -> bool:
    return [(f.name, f.dataType) for f in found.fields] == [
        (f.name, f.dataType) for f in expected.fields
    ]


def read_table(
    spark: SparkSession, root: str, name: str, *, strict: bool = False
) -> DataFrame:
    """Read a whole table with its fixed schema.

    With ``strict`` the stored schema (the parquet footers, no data) is
    compared first and a mismatch raises :class:`SchemaMismatch`, so that a
    changed extract stops the job instead of reading as NULLs.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    if strict:
        stored = spark.read.parquet(path).schema
        if not _same_layout(stored, schema):
            raise SchemaMismatch(
                f"{name}: stored schema {stored.simpleString()} "
                f"differs from {schema.simpleString()}"
            )
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the input tables under one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def strict(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, strict=True)
