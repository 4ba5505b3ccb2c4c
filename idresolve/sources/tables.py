"""Reading the catalog and the submitted lists.

The catalog is four tables that every job only reads. They can come from any
DataFrame source (Parquet, a metastore table, JDBC); ``load_catalog`` covers the
common case of one Parquet dataset per table in a folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from idresolve.sources import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The add-on catalog: add-ons, their authors, versions and files."""

    addons: DataFrame
    addons_users: DataFrame
    versions: DataFrame
    files: DataFrame


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Catalog tables stored as ``addons.parquet``, ``addons_users.parquet`` and so on."""
    return Catalog(
        addons=read_table(spark, folder, "addons"),
        addons_users=read_table(spark, folder, "addons_users"),
        versions=read_table(spark, folder, "versions"),
        files=read_table(spark, folder, "files"),
    )


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted identifier lines, one row per delivered line."""
    return read_table(spark, folder, "id_lines")


def load_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted lists with their settings, one row per list."""
    return read_table(spark, folder, "id_lists")
