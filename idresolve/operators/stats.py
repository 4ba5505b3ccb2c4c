"""Author-level summaries: portfolios, co-author pairs and expansion sizes.

Distinct counts over groups that can be huge (a prolific author's add-ons) are
computed as a distinct on the full key followed by a plain count per group, so
the heavy step is spread by the full key and the per-group step is a
map-side partial count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.operators.catalog import webext_addon_ids
from idresolve.sources.tables import Catalog


def existing_links(cat: Catalog) -> DataFrame:
    """``(addon_id, user_id, position)`` rows of add-ons that exist, repeats kept."""
    existing = cat.addons.select(F.col("id").alias("addon_id"))
    return cat.addons_users.select("addon_id", "user_id", "position").join(existing, "addon_id", "left_semi")


def author_portfolio(cat: Catalog) -> DataFrame:
    """``(user_id, n_addons, n_live, n_primary, n_webext)`` per author of an existing add-on."""
    pairs = existing_links(cat).groupBy("user_id", "addon_id").agg(
        F.max((F.col("position") == 0).cast("int")).alias("_primary")
    )
    wx = webext_addon_ids(cat).select(F.col("id").alias("addon_id"), F.lit(1).alias("_wx"))
    flags = cat.addons.select(F.col("id").alias("addon_id"), is_live("guid").cast("int").alias("_live")).join(
        wx, "addon_id", "left"
    )
    rows = pairs.join(flags, "addon_id")
    live = F.col("_live") == 1
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_addons"),
        F.count_if(live).alias("n_live"),
        F.count_if(live & (F.col("_primary") == 1)).alias("n_primary"),
        F.count_if(live & F.col("_wx").isNotNull()).alias("n_webext"),
    )


def coauthor_pairs(cat: Catalog) -> DataFrame:
    """``(user_a, user_b, n_shared)`` for every pair of distinct users with a common add-on.

    The result is the pair set itself; pairs are counted with a map-side
    partial aggregation right after the join on add-on.
    """
    links = existing_links(cat).select("addon_id", "user_id").distinct()
    a = links.select("addon_id", F.col("user_id").alias("user_a"))
    b = links.select("addon_id", F.col("user_id").alias("user_b"))
    return (
        a.join(b, "addon_id")
        .where(F.col("user_a") < F.col("user_b"))
        .groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )


def live_links(cat: Catalog) -> DataFrame:
    """``(user_id, addon_id)`` distinct links to live add-ons."""
    live = cat.addons.where(is_live("guid")).select(F.col("id").alias("addon_id"))
    return cat.addons_users.select("user_id", "addon_id").join(live, "addon_id", "left_semi").distinct()


def seed_authors(seeds: DataFrame, cat: Catalog) -> DataFrame:
    """``(id, user_id)``: each seed with each of its distinct authors (none if it has no author)."""
    links = existing_links(cat).select(F.col("addon_id").alias("id"), "user_id").distinct()
    return links.join(seeds.select("id").distinct(), "id", "left_semi")


def expansion_size(seeds: DataFrame, cat: Catalog) -> DataFrame:
    """``(id, reach)``: live add-ons an author expansion from each seed alone returns.

    Exact, without expanding a seed through its most prolific author: each
    seed's anchor is its author with the most live add-ons, whose count is
    added as a number. Only the other authors' add-ons are expanded, and those
    the anchor also authors are removed by a join on (anchor, add-on) before a
    distinct count. A seed with one author costs no expansion at all, and no
    seed's author list is ever gathered into one row.
    """
    links = live_links(cat)
    degree = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    authored = seed_authors(seeds, cat).join(degree, "user_id", "left").fillna(0, ["_deg"])
    anchors = authored.groupBy("id").agg(F.max(F.struct("_deg", "user_id")).alias("_a")).select(
        "id", F.col("_a._deg").alias("_anchor_deg"), F.col("_a.user_id").alias("_anchor")
    )
    others = authored.join(anchors, "id").where(F.col("user_id") != F.col("_anchor")).select("id", "user_id", "_anchor")
    reached = others.join(links, "user_id").select("id", "addon_id", "_anchor")
    anchor_links = links.select(F.col("user_id").alias("_anchor"), "addon_id")
    extra = (
        reached.join(anchor_links, ["_anchor", "addon_id"], "left_anti")
        .select("id", "addon_id")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_extra"))
    )
    return (
        seeds.select("id")
        .distinct()
        .join(anchors, "id", "left")
        .join(extra, "id", "left")
        .select("id", (F.coalesce("_anchor_deg", F.lit(0)) + F.coalesce("_extra", F.lit(0))).cast("bigint").alias("reach"))
    )


def approx_expansion_size(seeds: DataFrame, cat: Catalog, lg_k: int = 14) -> DataFrame:
    """``(id, est_reach)``: like ``expansion_size`` but from mergeable sketches.

    Each author gets one HyperLogLog sketch of their live add-ons; a seed's reach
    is the estimate of the union of its authors' sketches. Sketches have a fixed
    size bound (``2**lg_k`` registers), so no seed ever expands to add-on rows.
    """
    sets = seed_authors(seeds, cat)
    sketches = live_links(cat).groupBy("user_id").agg(F.hll_sketch_agg("addon_id", lg_k).alias("_sk"))
    merged = sets.join(sketches, "user_id").groupBy("id").agg(F.hll_union_agg("_sk").alias("_sk"))
    return (
        seeds.select("id")
        .distinct()
        .join(merged, "id", "left")
        .select("id", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("double").alias("est_reach"))
    )
