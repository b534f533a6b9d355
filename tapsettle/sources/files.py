"""Writing ordered lines to named text files.

A file is first written completely beside its place and then renamed into it,
so whoever picks it up never sees half a file. An earlier file of the same
name is not deleted: it moves into the folder ``superseded`` beside it.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.sources.once import file_system

#: Folder beside the files that keeps what later runs replaced.
SUPERSEDED = "superseded"


def _move(fs, source, target) -> None:
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def _put(fs, jvm, staged, path: str) -> None:
    """Give the finished file ``staged`` the name ``path``; an earlier file moves aside, and back if that fails."""
    target = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(target):
        _move(fs, staged, target)
        return
    folder, name = os.path.split(path)
    written = fs.getFileStatus(target).getModificationTime()
    aside = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, SUPERSEDED, f"{name}.{written}-{uuid.uuid4().hex[:8]}"))
    _move(fs, target, aside)
    try:
        _move(fs, staged, target)
    except BaseException:
        _move(fs, aside, target)
        raise


def write_text_files(lines: DataFrame, folder: str, order: list[Column | str]) -> list[str]:
    """Write ``(file_name, line)`` rows as one text file per name, replacing files of the same names.

    All files are written in one job, each by one task, its lines in the given
    ``order`` and ended by LF. Nothing in ``folder`` changes before all of them
    are complete. A file replaced in place is missing for the moment between two
    renames; if the run stops right there, both files are still whole, the old one
    under ``superseded``. Returns the paths written, sorted.
    """
    spark = lines.sparkSession
    staging = os.path.join(folder, f".staging-{uuid.uuid4().hex}")
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", *order)
        .select("file_name", "line")
        .write.partitionBy("file_name").option("lineSep", "\n").text(staging)
    )
    fs, jvm = file_system(spark, folder)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    paths = []
    for part in fs.globStatus(jvm.org.apache.hadoop.fs.Path(staging, "file_name=*/part-*")):
        name = unquote(part.getPath().getParent().getName().removeprefix("file_name="))
        paths.append(os.path.join(folder, name))
        if paths[-1] in paths[:-1]:
            raise OSError(f"the lines of {name} were written by several tasks")
        _put(fs, jvm, part.getPath(), paths[-1])
    fs.delete(staged, True)
    return sorted(paths)


def write_text_file(lines: DataFrame, path: str) -> str:
    """Write ``(line_no, line)`` rows, in ``line_no`` order, as the file ``path``, replacing an earlier one.

    Without rows the file is empty.
    """
    folder, name = os.path.split(path)
    if not write_text_files(lines.withColumn("file_name", F.lit(name)), folder, ["line_no"]):
        fs, jvm = file_system(lines.sparkSession, folder)
        empty = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f".staging-{uuid.uuid4().hex}"))
        fs.create(empty).close()
        _put(fs, jvm, empty, path)
    return path


def read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_name``, ``line_no`` from 1 and ``line`` of everything that the named files hold."""
    whole = spark.read.text(paths, wholetext=True)
    text = F.regexp_replace("value", r"\n\z", "")
    return (
        whole.select(F.col("_metadata.file_name").alias("file_name"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .select("file_name", (F.col("at") + 1).cast("long").alias("line_no"), "line")
    )
