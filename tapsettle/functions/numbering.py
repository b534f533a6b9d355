"""Dense, gap-free numbering of a DataFrame in a global order, without one task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned on the order, sorted inside each
partition and materialised once with ``checkpoint()``; the position of each
row inside its partition (from ``monotonically_increasing_id``, which encodes
partition index and position) plus the number of rows in all earlier
partitions gives its global rank. Those numbers form a table of one row per
partition, which is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsettle.session import shared_work_dir

_PARTITION_BITS = 33


def with_sequence(
    df: DataFrame,
    order: list[Column],
    name: str = "seq",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` in ``order``.

    Rows equal in every ordering column take their numbers in an arbitrary
    but fixed order. ``start`` may be a column of a one-row-per-row value
    (such as a broadcast high-water mark). Without ``partitions`` adaptive
    execution sizes the range partitions to the data (merging neighbours
    keeps them in order).
    """
    shared_work_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    )
    ranged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_row_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Rows before each partition, from one count per partition.
    part = F.shiftright(F.col("_row_mid"), _PARTITION_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    position = F.col("_row_mid") - F.shiftleft(part, _PARTITION_BITS)
    base = start if isinstance(start, Column) else F.lit(start).cast("long")
    placed = ranged.join(F.broadcast(before), part == F.col("_part"))
    return placed.select(*df.columns, (base + F.col("_before") + position).cast("long").alias(name))
