"""Derived views of the catalog that every lookup builds on.

Each function returns a lazy DataFrame; nothing here collects or caches.
Deduplication happens on the narrow key columns before any join, so that
repeated authorship or file rows never fan out a later join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.sources.tables import Catalog


def primary_author(addons_users: DataFrame) -> DataFrame:
    """``(addon_id, user_id)``: the smallest user at position 0 of each add-on that has one."""
    return (
        addons_users.where(F.col("position") == 0)
        .groupBy("addon_id")
        .agg(F.min("user_id").alias("user_id"))
    )


def live_addons(cat: Catalog) -> DataFrame:
    """Add-ons a lookup can return (not tombstoned, guid present), with their primary author."""
    live = cat.addons.where(is_live("guid")).select("id", "guid", "slug")
    prim = primary_author(cat.addons_users).withColumnRenamed("addon_id", "id")
    return live.join(prim, "id", "left").select("id", "guid", "slug", "user_id")


def links(cat: Catalog) -> DataFrame:
    """``(addon_id, user_id)`` authorship pairs of add-ons that exist, repeats and positions folded."""
    existing = cat.addons.select(F.col("id").alias("addon_id"))
    return (
        cat.addons_users.select("addon_id", "user_id")
        .join(existing, "addon_id", "left_semi")
        .distinct()
    )


def webext_addon_ids(cat: Catalog) -> DataFrame:
    """``id`` of every existing add-on with at least one WebExtension file in any version.

    Written as two semi-joins, so repeated file rows or many files per version
    never multiply rows.
    """
    wx_versions = cat.files.where(F.col("is_webextension") == 1).select(F.col("version_id").alias("id"))
    addon_ids = (
        cat.versions.select("id", "addon_id")
        .join(wx_versions, "id", "left_semi")
        .select(F.col("addon_id").alias("id"))
    )
    return cat.addons.select("id").join(addon_ids, "id", "left_semi")


def addon_keys(
    addons: DataFrame, kinds: Iterable[str] = ("id", "guid", "slug"), carry: Sequence[str] = ()
) -> DataFrame:
    """``(kind, key, id, *carry)``: every value an add-on can be looked up by, as text.

    The id is rendered in canonical decimal so that it meets the canonical form of
    a numeric line. A single kind is a plain projection; several are unpivoted in
    one pass over the table. ``carry`` keeps more add-on columns on each row, so
    a lookup needs no second scan of the table.
    """
    kinds = list(kinds)
    exprs = {
        "id": F.col("id").cast("string"),
        "guid": F.col("guid"),
        "slug": F.col("slug"),
    }
    if len(kinds) == 1:
        (k,) = kinds
        out = addons.select(F.lit(k).alias("kind"), exprs[k].alias("key"), "id", *carry)
    else:
        entries = F.array(
            *[F.struct(F.lit(k).alias("kind"), exprs[k].alias("key")) for k in kinds]
        )
        out = addons.select("id", *carry, F.inline(entries)).select("kind", "key", "id", *carry)
    return out.where(F.col("key").isNotNull())
