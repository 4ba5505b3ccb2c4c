"""Reports on authorship: traversals of the author graph and per-author summaries.

Each function takes a session and the folder holding the tables and returns a
DataFrame. The traversals run one checkpointed round per step (see
``operators.graph``), so they start Spark jobs while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.operators import catalog, graph, resolve, stats
from idresolve.operators.lines import distinct_values, line_keys
from idresolve.sources.tables import Catalog, load_catalog, load_lines


def _guid_seeds(spark: SparkSession, folder: str, cat: Catalog) -> DataFrame:
    keys = line_keys(distinct_values(load_lines(spark, folder)), "guid")
    return resolve.named_addons(keys, cat.addons, kinds=["guid"])


def _live_hops(hops: DataFrame, cat: Catalog) -> DataFrame:
    live = cat.addons.where(is_live("guid")).select("id")
    return hops.join(live, "id", "left_semi").select("id", F.col("hops").cast("int").alias("hops"))


def author_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons connected to the guid-named add-ons through chains of shared authors, with distance."""
    cat = load_catalog(spark, folder)
    hops = graph.hops_from(_guid_seeds(spark, folder, cat), catalog.links(cat))
    return _live_hops(hops, cat)


def expand_two_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons at most two shared-author steps from the guid-named add-ons."""
    cat = load_catalog(spark, folder)
    hops = graph.hops_from(_guid_seeds(spark, folder, cat), catalog.links(cat), max_hops=2)
    return _live_hops(hops, cat)


def author_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every authored add-on's cluster of add-ons joined by chains of shared authors."""
    cat = load_catalog(spark, folder)
    comp = graph.components(catalog.links(cat))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")


def author_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: add-ons, live ones, ones where primary, and live WebExtension ones."""
    return stats.author_portfolio(load_catalog(spark, folder))


def coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of users sharing an add-on, with how many they share."""
    return stats.coauthor_pairs(load_catalog(spark, folder))


def expansion_size_per_seed(spark: SparkSession, folder: str) -> DataFrame:
    """For each guid-named add-on, how many live add-ons an expansion from it alone returns."""
    cat = load_catalog(spark, folder)
    return stats.expansion_size(_guid_seeds(spark, folder, cat), cat)


def approx_reach_per_seed(spark: SparkSession, folder: str) -> DataFrame:
    """``expansion_size_per_seed`` estimated from per-author sketches."""
    cat = load_catalog(spark, folder)
    return stats.approx_expansion_size(_guid_seeds(spark, folder, cat), cat)
