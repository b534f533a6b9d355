"""Write-once outputs for jobs that may be replayed after a failure.

Nothing is ever overwritten: a replayed micro-batch whose output was already
written completely is skipped, and otherwise written into a new, uniquely
named folder. A write that failed part-way leaves only Spark's hidden
``_temporary`` folder, which readers ignore.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the JVM to make its paths with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = file_system(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def completed(spark: SparkSession, folder: str) -> bool:
    """True when a completed Spark write exists anywhere directly under ``folder``."""
    fs, jvm = file_system(spark, folder)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "_SUCCESS")))
    return found is not None and len(found) > 0


def write_batch_once(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch under ``folder/batch=<id>`` unless it is already there."""
    target = os.path.join(folder, f"batch={batch_id:012d}")
    if completed(batch.sparkSession, target):
        return
    batch.write.mode("errorifexists").parquet(os.path.join(target, f"attempt={uuid.uuid4().hex}"))


def claim(spark: SparkSession, folder: str, number: int) -> bool:
    """Create the claim file of ``number``; False when another run already has."""
    fs, jvm = file_system(spark, folder)
    return bool(fs.createNewFile(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{number:012d}"))))


def claimed(spark: SparkSession, folder: str) -> list[int]:
    """Numbers with a claim file."""
    fs, jvm = file_system(spark, folder)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "[0-9]*")))
    return [int(f.getPath().getName()) for f in found or []]


def publish(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the new content of the table in ``folder``; earlier versions stay beside it."""
    spark = df.sparkSession
    number = max(claimed(spark, os.path.join(folder, "_versions")), default=0) + 1
    while not claim(spark, os.path.join(folder, "_versions"), number):
        number += 1
    df.write.mode("errorifexists").parquet(os.path.join(folder, f"version={number:012d}"))


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete version of the table in ``folder``."""
    fs, jvm = file_system(spark, folder)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "version=*", "_SUCCESS")))
    return spark.read.parquet(max(str(f.getPath().getParent()) for f in done))
