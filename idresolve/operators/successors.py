"""Following taken-over guids to the add-on that holds them today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import tombstone_target
from idresolve.functions.patterns import TOMBSTONE_PREFIX
from idresolve.session import ensure_checkpoint_dir


def tombstones(addons: DataFrame) -> DataFrame:
    """Add-ons whose guid went to another add-on."""
    return addons.where(F.col("guid").startswith(TOMBSTONE_PREFIX))


def takeover_ends(addons: DataFrame) -> DataFrame:
    """``(old_id, id, hops)``: where the takeovers of each tombstone lead, and over how many steps.

    Every round joins the table of steps to itself, which doubles the steps taken, so a
    chain of ``n`` takeovers needs ``log2(n)`` rounds. A chain longer than the number of
    tombstones runs in a circle; its ``id`` stays a tombstone, as does that of a chain
    that stops at a tombstone naming no usable id. A tombstone naming none has no row.
    """
    ensure_checkpoint_dir(addons.sparkSession)
    first = tombstones(addons).select(F.col("id").alias("old_id"), tombstone_target("guid").alias("id"), F.lit(1).cast("bigint").alias("hops"))
    steps = first.where("id is not null").checkpoint()
    longest, reached = steps.count(), 1
    while reached <= longest:
        onward = steps.select(F.col("old_id").alias("id"), F.col("id").alias("_id"), F.col("hops").alias("_hops"))
        joined = steps.join(onward, "id", "left")
        moved = joined.select(
            "old_id", F.coalesce("_id", "id").alias("id"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"), F.col("_id").isNotNull().alias("_moved")
        ).checkpoint()
        steps, reached = moved.drop("_moved"), reached * 2
        if moved.where("_moved").isEmpty():
            break
    return steps
