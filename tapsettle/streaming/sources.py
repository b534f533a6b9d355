"""Streaming reads of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tapsettle.sources.schemas import TABLES
from tapsettle.sources.tables import table_path


def stream_pattern(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    The file stream source lists a folder; a glob lets a single stored file
    be streamed too, and new files landing beside it are not picked up.
    """
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")


#: Most stored bytes a micro-batch takes in.
BATCH_BYTES = 64 << 30


def read_stream(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` under ``root`` with its fixed schema, at most ``batch_bytes`` per micro-batch.

    A batch holds one file at least. How rows fall into batches depends on the
    stored files, so no result may depend on it.
    """
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(stream_pattern(table_path(root, name)))
    )


def run_to_end(writer, checkpoint: str):
    """Start a stream over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
