"""Reports on the catalog itself: the base views lookups filter from and its dirty rows.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idresolve.operators import catalog, integrity
from idresolve.sources.tables import load_catalog


def live_addons(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons with their primary author: the base every lookup filters from."""
    return catalog.live_addons(load_catalog(spark, folder))


def webext_addon_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of add-ons with at least one WebExtension file in any version."""
    return catalog.webext_addon_ids(load_catalog(spark, folder))


def primary_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Every add-on's primary author and how many position-0 authors it has."""
    return integrity.primary_authors(load_catalog(spark, folder))


def tied_primary_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Add-ons with several position-0 authors, and the one a lookup picks."""
    return integrity.tied_primary_authors(load_catalog(spark, folder))


def addons_without_primary_author(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons a lookup returns with no primary author."""
    return integrity.addons_without_primary_author(load_catalog(spark, folder))


def orphan_authorships(spark: SparkSession, folder: str) -> DataFrame:
    """Authorship rows whose add-on is missing; lookups drop them."""
    return integrity.orphan_authorships(load_catalog(spark, folder))


def guid_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Guid values shared by several add-ons."""
    return integrity.guid_collisions(load_catalog(spark, folder))


def slug_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Slug values shared by several add-ons."""
    return integrity.slug_collisions(load_catalog(spark, folder))


def guid_roundtrip_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Live add-ons whose id-to-guid-to-id round trip returns more than themselves."""
    return integrity.guid_roundtrip_failures(load_catalog(spark, folder))


def tombstone_links(spark: SparkSession, folder: str) -> DataFrame:
    """Which add-on took over each tombstoned guid, and whether it exists and is live."""
    return integrity.tombstone_links(load_catalog(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of missing add-ons and files of missing versions."""
    return integrity.dangling_references(load_catalog(spark, folder))


def duplicate_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """File ids delivered in more than one row."""
    return integrity.duplicate_file_rows(load_catalog(spark, folder))
