"""Joins in which one key may hold a large part of all rows, such as a very prolific author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is split. There are fewer such keys than this.
SHARES = 1000


def heavy_keys(rows: DataFrame, key: str) -> DataFrame:
    """``(key, _parts)``: the keys that hold more than their share of ``rows``, and how many parts to deal each into."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    parts = F.least(F.ceil(F.col("_n") * SHARES / total), F.col("_n"))
    return counts.where(F.col("_n") * SHARES > total).select(key, parts.cast("int").alias("_parts"))


def join_split(many: DataFrame, few: DataFrame, key: str, counted: DataFrame | None = None) -> DataFrame:
    """Inner join on ``key`` in which no task gets more than about a ``SHARES``-th of ``many`` for one key.

    The rows of a heavy key in ``many`` are dealt into parts, and its rows in ``few`` are repeated
    for every part; ``many`` needs a column besides the key to deal by. The heavy keys are found first; being fewer than ``SHARES`` they are broadcast.
    ``counted`` may hold the same keys about as often as ``many`` and be cheaper to count.
    """
    heavy = F.broadcast(heavy_keys(many if counted is None else counted, key))
    part = F.coalesce(F.pmod(F.xxhash64(*[c for c in many.columns if c != key]), F.col("_parts")), F.lit(0)).cast("int")
    dealt = many.join(heavy, key, "left").withColumn("_part", part).drop("_parts")
    last = F.coalesce(F.col("_parts"), F.lit(1)) - 1
    every = few.join(heavy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), last))).drop("_parts")
    return dealt.join(every, [key, "_part"]).drop("_part")
