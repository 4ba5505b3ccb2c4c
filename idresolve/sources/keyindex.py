"""A stored index of everything a live add-on can be looked up by.

Looking up a small list in a huge catalog otherwise scans and shuffles all add-ons, authors,
versions and files each time. The index is written once per state of the catalog, in buckets
by lookup key and sorted within them, with the columns of the result on every row. A lookup
then moves only the list: its keys go to the buckets, and the index stays where it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.operators.catalog import addon_keys, live_addons, webext_addon_ids
from idresolve.operators.resolve import ADDON_KINDS, RESULT_COLUMNS
from idresolve.sources.tables import Catalog


def _entry(kind: str = "kind", key: str = "key") -> Column:
    """Kind and key in one text. Joined on both, a list of one kind would leave only the key to join
    on, which doesn't fit buckets by both."""
    return F.concat_ws(":", kind, key)


#: Entries that the add-ons of one author are dealt over, so that no bucket gets all of a prolific one's.
AUTHOR_PARTS = 16


def _author_entry(part: Column) -> Column:
    return F.concat_ws(":", _entry(), part)


def key_index_rows(cat: Catalog) -> DataFrame:
    """``(entry, id, guid, slug, user_id, webext, first)``: one row per key that names a live add-on.

    Under kind ``user_id`` an add-on is filed by each of its authors at position 0; ``first`` is
    the smallest of them, and null under the other kinds.
    """
    live = live_addons(cat).join(webext_addon_ids(cat).withColumn("webext", F.lit(True)), "id", "left")
    live = live.withColumn("webext", F.coalesce("webext", F.lit(False)))
    by_value = addon_keys(live, ADDON_KINDS, ["guid", "slug", "user_id", "webext"])
    firsts = cat.addons_users.where(F.col("position") == 0).select(F.col("addon_id").alias("id"), "user_id").distinct()
    by_author = live.where(is_live("guid")).distinct().withColumnRenamed("user_id", "first").join(firsts, "id")
    by_author = by_author.withColumns({"kind": F.lit("user_id"), "key": F.col("user_id").cast("string")})
    part = F.pmod(F.xxhash64("id"), F.lit(AUTHOR_PARTS)).cast("string")
    columns = [*RESULT_COLUMNS, "webext"]
    rows = by_value.select(_entry().alias("entry"), *columns, F.lit(None).cast("bigint").alias("first"))
    return rows.unionByName(by_author.select(_author_entry(part).alias("entry"), *columns, "first"))


def write_key_index(cat: Catalog, table: str, path: str, buckets: int = 200) -> DataFrame:
    """Store the index of ``cat`` as the new ``table`` with its files under ``path``, and read it back.

    ``buckets`` should give files of some 100 MB; lookups run with as many tasks.
    """
    rows = key_index_rows(cat).repartition(buckets, "entry")
    rows.write.bucketBy(buckets, "entry").sortBy("entry").option("path", path).saveAsTable(table)
    return read_key_index(cat.addons.sparkSession, table)


def read_key_index(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def convert_by_index(keys: DataFrame, index: DataFrame, group: Sequence[str] = (), webext: str | None = None) -> DataFrame:
    """The rows of ``operators.resolve.convert`` for ``keys``, from the stored index alone.

    ``webext`` may name a boolean column of ``keys``, constant within a group: where it is
    true, only WebExtension add-ons count.
    """
    flag = F.coalesce(F.col(webext), F.lit(False)) if webext else F.lit(False)
    wanted = keys.where(F.col("key").isNotNull()).select(*group, "kind", "key", flag.alias("_only")).distinct()
    parts = F.transform(F.sequence(F.lit(0), F.lit(AUTHOR_PARTS - 1)), lambda part: _author_entry(part.cast("string")))
    entries = F.when(F.col("kind") == "user_id", parts).otherwise(F.array(_entry()))
    asked = wanted.select(*group, "_only", F.explode(entries).alias("entry"))
    matches = asked.join(index, "entry").where(~F.col("_only") | F.col("webext"))
    # what an add-on's first author leads to is right as it is; only later authors' add-ons are folded
    at_once = matches.where("first is null or first = user_id")
    later = matches.where("first < user_id").groupBy(*group, "id", "guid", "slug", "first").agg(F.min("user_id").alias("user_id"))
    named = wanted.where(F.col("kind") == "user_id").select(*group, F.col("key").cast("bigint").alias("first"))
    later = later.join(named, [*group, "first"], "left_anti")
    columns = [*group, *RESULT_COLUMNS]
    return at_once.select(columns).unionByName(later.select(columns))
