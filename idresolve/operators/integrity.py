"""Catalog health checks: the dirty rows that make lookups return surprises.

Each check counts on the narrow key columns first (map-side partial
aggregation) and only then gathers details for the few keys that fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live, tombstone_target
from idresolve.functions.patterns import TOMBSTONE_PREFIX
from idresolve.sources.tables import Catalog


def primary_authors(cat: Catalog) -> DataFrame:
    """``(id, user_id, n_primary)`` for every add-on: smallest position-0 author and how many there are."""
    prim = (
        cat.addons_users.where(F.col("position") == 0)
        .select(F.col("addon_id").alias("id"), "user_id")
        .distinct()
        .groupBy("id")
        .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n_primary"))
    )
    return (
        cat.addons.select("id")
        .join(prim, "id", "left")
        .select("id", "user_id", F.coalesce("n_primary", F.lit(0)).alias("n_primary"))
    )


def tied_primary_authors(cat: Catalog) -> DataFrame:
    """``(id, users, chosen)`` for add-ons with two or more distinct position-0 authors."""
    prim = (
        cat.addons_users.where(F.col("position") == 0)
        .select(F.col("addon_id").alias("id"), "user_id")
        .distinct()
    )
    tied = prim.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("id")
    detail = (
        prim.join(tied, "id", "left_semi")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("user_id")).alias("users"), F.min("user_id").alias("chosen"))
    )
    return detail.join(cat.addons.select("id"), "id", "left_semi")


def addons_without_primary_author(cat: Catalog) -> DataFrame:
    """``(id, n_authors)`` for live add-ons with no author at position 0."""
    live = cat.addons.where(is_live("guid")).select("id")
    au = cat.addons_users.select(F.col("addon_id").alias("id"), "user_id", "position")
    has_primary = au.where(F.col("position") == 0).select("id")
    lacking = live.join(has_primary, "id", "left_anti")
    n_auth = au.join(lacking, "id", "left_semi").groupBy("id").agg(F.count_distinct("user_id").alias("n_authors"))
    return lacking.join(n_auth, "id", "left").select("id", F.coalesce("n_authors", F.lit(0)).alias("n_authors"))


def orphan_authorships(cat: Catalog) -> DataFrame:
    """``(addon_id, user_id, position)`` rows pointing to no add-on; repeats kept."""
    existing = cat.addons.select(F.col("id").alias("addon_id"))
    return cat.addons_users.select("addon_id", "user_id", "position").join(existing, "addon_id", "left_anti")


def _collisions(addons: DataFrame, column: str) -> DataFrame:
    values = addons.where(F.col(column).isNotNull()).select(column, "id")
    repeated = values.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    ids = (
        values.join(repeated.select(column), column, "left_semi")
        .groupBy(column)
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    return repeated.join(ids, column).select(column, "n", "ids")


def guid_collisions(cat: Catalog) -> DataFrame:
    """``(guid, n, ids)`` for guid values held by two or more add-ons, tombstones included."""
    return _collisions(cat.addons, "guid")


def slug_collisions(cat: Catalog) -> DataFrame:
    """``(slug, n, ids)`` for slug values held by two or more add-ons."""
    return _collisions(cat.addons, "slug")


def guid_roundtrip_failures(cat: Catalog) -> DataFrame:
    """``(id, guid, n_ids)`` for live add-ons whose guid leads back to more than one live add-on."""
    live = cat.addons.where(is_live("guid")).select("id", "guid")
    shared = live.groupBy("guid").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") >= 2)
    return live.join(shared, "guid").select("id", "guid", "n_ids")


def tombstone_links(cat: Catalog) -> DataFrame:
    """``(id, target_id, target_exists, target_live)`` for every tombstoned add-on."""
    stones = cat.addons.where(F.col("guid").startswith(TOMBSTONE_PREFIX)).select(
        "id", tombstone_target("guid").alias("target_id")
    )
    targets = cat.addons.select(
        F.col("id").alias("target_id"), is_live("guid").alias("_live")
    ).groupBy("target_id").agg(F.max(F.col("_live").cast("int")).alias("_live"))
    return stones.join(targets, "target_id", "left").select(
        "id",
        "target_id",
        F.col("_live").isNotNull().alias("target_exists"),
        F.coalesce(F.col("_live") == 1, F.lit(False)).alias("target_live"),
    )


def dangling_references(cat: Catalog) -> DataFrame:
    """``(source, id, ref_id)``: versions of missing add-ons and files of missing versions."""
    addon_ids = cat.addons.select(F.col("id").alias("addon_id"))
    versions = (
        cat.versions.select("id", "addon_id")
        .join(addon_ids, "addon_id", "left_anti")
        .select(F.lit("versions").alias("source"), "id", F.col("addon_id").alias("ref_id"))
    )
    version_ids = cat.versions.select(F.col("id").alias("version_id"))
    files = (
        cat.files.select("id", "version_id")
        .join(version_ids, "version_id", "left_anti")
        .distinct()
        .select(F.lit("files").alias("source"), "id", F.col("version_id").alias("ref_id"))
    )
    return versions.unionByName(files)


def duplicate_file_rows(cat: Catalog) -> DataFrame:
    """``(id, copies)`` for file ids delivered in more than one row."""
    return (
        cat.files.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
