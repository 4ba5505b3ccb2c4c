"""Lookups over every submitted line taken as one list.

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame. List settings are ignored here; the per-list jobs in
``idresolve.plans.jobs`` honour them. A lookup of the whole input only depends
on which non-empty values occur, so the lines are reduced to distinct values
(folded map-side) before they meet the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.operators import audit, classify, resolve
from idresolve.operators.catalog import live_addons, primary_author
from idresolve.operators.lines import distinct_values, line_keys, nonblank_lines
from idresolve.sources.tables import load_catalog, load_lines


def _keys(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return line_keys(distinct_values(load_lines(spark, folder)), kind)


def _convert(spark: SparkSession, folder: str, kind: str, webext_only: bool = False) -> DataFrame:
    cat = load_catalog(spark, folder)
    return resolve.convert(_keys(spark, folder, kind), cat, kinds=[kind], webext_only=webext_only)


def _authors(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    cat = load_catalog(spark, folder)
    return resolve.authors(_keys(spark, folder, kind), cat, kinds=[kind])


def _expand(spark: SparkSession, folder: str, kind: str, webext_only: bool = False) -> DataFrame:
    cat = load_catalog(spark, folder)
    return resolve.expand(_keys(spark, folder, kind), cat, kinds=[kind], webext_only=webext_only)


def convert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons whose id a line names, with guid, slug and primary author."""
    return _convert(spark, folder, "id")


def convert_by_guid(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons whose guid equals a line, with id, slug and primary author."""
    return _convert(spark, folder, "guid")


def convert_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons whose slug equals a line, with id, guid and primary author."""
    return _convert(spark, folder, "slug")


def convert_by_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons one of whose position-0 authors a line names."""
    return _convert(spark, folder, "user_id")


def convert_webext_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """``convert_by_id`` keeping add-ons with a WebExtension file."""
    return _convert(spark, folder, "id", webext_only=True)


def convert_webext_by_guid(spark: SparkSession, folder: str) -> DataFrame:
    """``convert_by_guid`` keeping add-ons with a WebExtension file."""
    return _convert(spark, folder, "guid", webext_only=True)


def convert_webext_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """``convert_by_slug`` keeping add-ons with a WebExtension file."""
    return _convert(spark, folder, "slug", webext_only=True)


def convert_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Detect one kind for the whole input, then convert every line with it.

    The detected kind is a one-row scalar subquery, so the whole lookup stays
    one lazy plan.
    """
    cat = load_catalog(spark, folder)
    lines = load_lines(spark, folder)
    kind = classify.detect_kind(nonblank_lines(lines)).scalar()
    keys = line_keys(distinct_values(lines).withColumn("kind", kind), None).where("key is not null").select("key").distinct()
    # only the detected kind's column is a key, so every add-on meets the lines once
    own_key = F.when(kind == "id", F.col("id").cast("string")).when(kind == "guid", F.col("guid")).otherwise(F.col("slug"))
    named = cat.addons.where(is_live("guid")).select("id", "guid", "slug", own_key.alias("key")).join(keys, "key")
    primary = primary_author(cat.addons_users).withColumnRenamed("addon_id", "id")
    return named.join(primary, "id", "left").select(*resolve.RESULT_COLUMNS, kind.alias("kind"))


def list_authors_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every authorship row of the add-ons named by id."""
    return _authors(spark, folder, "id")


def list_authors_by_guid(spark: SparkSession, folder: str) -> DataFrame:
    """Every authorship row of the add-ons named by guid."""
    return _authors(spark, folder, "guid")


def list_authors_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Every authorship row of the add-ons named by slug."""
    return _authors(spark, folder, "slug")


def list_authors_by_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every authorship row of the users the lines name."""
    return _authors(spark, folder, "user_id")


def expand_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons sharing an author with the add-ons named by id, one hop."""
    return _expand(spark, folder, "id")


def expand_by_guid(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons sharing an author with the add-ons named by guid, one hop."""
    return _expand(spark, folder, "guid")


def expand_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons sharing an author with the add-ons named by slug, one hop."""
    return _expand(spark, folder, "slug")


def expand_by_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons authored by the users the lines name, with the linking user."""
    return _expand(spark, folder, "user_id")


def expand_webext_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """``expand_by_id`` keeping returned add-ons with a WebExtension file."""
    return _expand(spark, folder, "id", webext_only=True)


def expand_webext_by_guid(spark: SparkSession, folder: str) -> DataFrame:
    """``expand_by_guid`` keeping returned add-ons with a WebExtension file."""
    return _expand(spark, folder, "guid", webext_only=True)


def expand_webext_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """``expand_by_slug`` keeping returned add-ons with a WebExtension file."""
    return _expand(spark, folder, "slug", webext_only=True)


def distinct_seed_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors of the add-ons named by guid: where an expansion starts."""
    cat = load_catalog(spark, folder)
    return resolve.seed_users(_keys(spark, folder, "guid"), cat, kinds=["guid"])


def unmatched_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line values that name no live add-on's id."""
    return audit.unmatched_values(distinct_values(load_lines(spark, folder)), load_catalog(spark, folder).addons, "id")


def unmatched_by_guid(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line values equal to no live add-on's guid."""
    return audit.unmatched_values(distinct_values(load_lines(spark, folder)), load_catalog(spark, folder).addons, "guid")


def unmatched_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line values equal to no live add-on's slug."""
    return audit.unmatched_values(distinct_values(load_lines(spark, folder)), load_catalog(spark, folder).addons, "slug")


def shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """How far the guid lookup's row count falls short of the non-empty input lines."""
    nonblank = nonblank_lines(load_lines(spark, folder))
    return audit.shortfall(nonblank, convert_by_guid(spark, folder))


def resolve_mixed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line resolved by its own class, one row per line and live add-on it names."""
    cat = load_catalog(spark, folder)
    lines = nonblank_lines(load_lines(spark, folder)).select("list_id", "line_no", "line")
    named = audit.name_by_own_kind(lines, cat.addons).select("list_id", "line_no", "kind", "id")
    return named.join(live_addons(cat), "id").select("list_id", "line_no", "kind", "id", "guid", "slug", "user_id")


def case_insensitive_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Guid and slug lines that match a live add-on only when case is ignored."""
    lines = nonblank_lines(load_lines(spark, folder)).select("list_id", "line_no", "line")
    return audit.case_insensitive_near_misses(lines, load_catalog(spark, folder).addons)


def whitespace_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that match a live add-on only after removing surrounding white space."""
    lines = nonblank_lines(load_lines(spark, folder)).select("list_id", "line_no", "line")
    return audit.whitespace_near_misses(lines, load_catalog(spark, folder).addons)
