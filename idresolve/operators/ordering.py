"""Dense 1-based positions in a global order, without pulling rows into one task.

``row_number`` over an unpartitioned window moves every row to one task. Instead the
rows are dealt into ranges of the full order and stored, the few row counts of those
ranges give each range its offset, and a row's position is its range's offset plus its
row number inside the range. Storing the ranges keeps them fixed when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idresolve.session import ensure_checkpoint_dir


def with_position(df: DataFrame, *order: str | Column, name: str = "pos") -> DataFrame:
    """``df`` plus a gap-free 1-based ``name`` in the given order, which should have no ties."""
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # one row per range, and there are as many ranges as shuffle partitions
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        dealt.withColumn("_row", inside)
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_before") + F.col("_row")).cast("bigint"))
        .drop("_range", "_row", "_before")
    )
