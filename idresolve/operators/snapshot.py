"""One wide row per add-on, and the catalog rows that belong to none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.operators.integrity import dangling_references
from idresolve.sources.tables import Catalog


def wide_addons(cat: Catalog) -> DataFrame:
    """Every add-on with its authors, version count, WebExtension flag and latest version.

    Authorships and versions are folded to one row per add-on before they meet the
    add-ons, so repeated rows change nothing and no join fans out. An add-on without
    authors has an empty array, one without versions NULL in the ``latest_*`` columns.
    """
    authors = cat.addons_users.groupBy(F.col("addon_id").alias("id")).agg(
        F.min(F.when(F.col("position") == 0, F.col("user_id"))).alias("user_id"),
        F.array_sort(F.collect_set("user_id")).alias("authors"),
    )
    flagged = cat.files.where("is_webextension = 1").select("version_id").distinct().withColumn("wx", F.lit(True))
    versions = cat.versions.join(flagged, F.col("id") == F.col("version_id"), "left")
    latest = F.max(F.struct("created", "id", "version", F.col("wx").isNotNull().alias("wx")))
    releases = versions.groupBy("addon_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.count("wx").alias("n_wx"), latest.alias("latest")
    )
    return (
        cat.addons.select("id", "guid", "slug")
        .join(authors, "id", "left")
        .join(releases.withColumnRenamed("addon_id", "id"), "id", "left")
        .select(
            "id",
            "guid",
            "slug",
            is_live("guid").alias("live"),
            "user_id",
            F.coalesce("authors", F.array().cast("array<bigint>")).alias("authors"),
            F.coalesce("n_versions", F.lit(0).cast("bigint")).alias("n_versions"),
            (F.coalesce("n_wx", F.lit(0)) > 0).alias("webext"),
            F.col("latest.version").alias("latest_version"),
            F.col("latest.created").alias("latest_at"),
            F.col("latest.wx").alias("latest_webext"),
        )
    )


def broken_references(cat: Catalog) -> DataFrame:
    """``(source, id, ref_id, reason)``: authorships and versions of missing add-ons, files of missing versions.

    For an authorship ``id`` is the user.
    """
    known = cat.addons.select(F.col("id").alias("addon_id"))
    authorships = cat.addons_users.join(known, "addon_id", "left_anti").select(
        F.lit("addons_users").alias("source"), F.col("user_id").alias("id"), F.col("addon_id").alias("ref_id")
    )
    reason = F.when(F.col("source") == "files", F.lit("missing_version")).otherwise(F.lit("missing_addon"))
    return authorships.distinct().unionByName(dangling_references(cat)).withColumn("reason", reason)
