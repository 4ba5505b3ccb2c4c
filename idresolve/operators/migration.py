"""How far the live catalog has moved to WebExtensions, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live, utc_day
from idresolve.sources.tables import Catalog


def webext_migration(cat: Catalog) -> DataFrame:
    """``(month, published, webext, current, moved)``, from the month of the first file to that of the last.

    Up to each month's end: live add-ons with a file, with a WebExtension file, and with one in
    their newest version; and the add-ons that moved in the month. Every add-on is reduced to the
    months in which something changes for it, so the totals are running sums over a few changes.
    """
    month = lambda time: F.trunc(utc_day(time), "month")
    versions = cat.versions.select(F.col("id").alias("version_id"), "addon_id", F.col("created").alias("uploaded"))
    live = cat.addons.where(is_live("guid")).select(F.col("id").alias("addon_id"))
    time = F.greatest("created", "uploaded")
    is_webext = F.coalesce(F.col("is_webextension") == 1, F.lit(False))
    by_version = (
        cat.files.join(versions, "version_id")
        .join(live, "addon_id", "left_semi")
        .groupBy("addon_id", "version_id", "uploaded", is_webext.alias("flag"))
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    firsts = by_version.groupBy("addon_id").agg(
        F.min("first").alias("any"), F.min(F.when(F.col("flag"), F.col("first"))).alias("webext"), F.min(F.when(~F.col("flag"), F.col("first"))).alias("other")
    )
    no = F.lit(0)
    has_moved = F.coalesce(F.col("other") < F.col("webext"), F.lit(False)).cast("int")
    starts = firsts.select(F.inline(F.array(
        F.struct(month("any").alias("month"), F.lit(1).alias("published"), no.alias("webext"), no.alias("moved")),
        F.struct(month("webext").alias("month"), no.alias("published"), F.lit(1).alias("webext"), has_moved.alias("moved")),
    ))).withColumn("current", no)

    # the newest version so far, and whether its WebExtension file is there yet
    newest = F.max(F.struct("uploaded", "version_id", "flag"))
    seen = Window.partitionBy("addon_id").orderBy("month")
    states = by_version.withColumn("month", month("first")).select("addon_id", "month", newest.over(seen)["flag"].cast("int").alias("now")).distinct()
    change = F.col("now") - F.coalesce(F.lag("now").over(seen), no)
    turns = states.select("month", no.alias("published"), no.alias("webext"), no.alias("moved"), change.alias("current"))

    changes = starts.unionByName(turns).where("month is not null").groupBy("month").agg(*[F.sum(c).alias(c) for c in ("published", "webext", "current", "moved")])
    span = by_version.agg(month(F.min("first")).alias("low"), month(F.max("last")).alias("high")).where("low is not null")
    months = span.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    # one row a month from here on
    so_far = Window.orderBy("month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), no).cast("bigint").alias(c)
    return months.join(changes, "month", "left").select("month", total("published"), total("webext"), total("current"), F.coalesce("moved", no).cast("bigint").alias("moved"))
