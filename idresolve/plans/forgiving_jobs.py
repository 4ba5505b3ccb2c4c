"""Jobs for lists whose values miss the catalog by little: forgiving lookups, and why a value was missed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live, lookup_key
from idresolve.functions.patterns import TOMBSTONE_PREFIX
from idresolve.operators.catalog import addon_keys
from idresolve.operators.forgiving import forgiving_authors, forgiving_matches, smallest_matches
from idresolve.operators.resolve import ADDON_KINDS, RESULT_COLUMNS
from idresolve.plans.jobs import GROUP, ListInputs, convert_rows, flagged_keys, unmatched_lines, webext_filter, write_keyed

#: Why a value gives no row, first reason first. The last one holds when no other does.
REASONS = ("webextension", "taken_over", "no_guid", "co_author", "other_kind", "spelling", "unknown")


def forgiving_convert(inp: ListInputs) -> DataFrame:
    """``(list_id, id, guid, slug, user_id, exact)`` for every convert list; ``exact`` rows are the plain lookup's."""
    lines = inp.keyed_lines("convert").select("list_id", "kind", "line").distinct()
    by_value = lines.where(F.col("kind") != "user_id")
    # several lines of a list may fold to one key
    matches = webext_filter(forgiving_matches(by_value, inp.cat), inp.convert_lists(), inp.cat)
    rows = matches.select("list_id", *RESULT_COLUMNS).distinct()
    exact = convert_rows(inp, ADDON_KINDS).select("list_id", "id", F.lit(True).alias("exact"))
    found = rows.join(exact, ["list_id", "id"], "left").withColumn("exact", F.coalesce("exact", F.lit(False)))
    by_user = forgiving_authors(flagged_keys(lines, inp.convert_lists()), inp.cat)
    return found.unionByName(by_user.drop("webext")).select("list_id", *RESULT_COLUMNS, "exact")


def forgiving_convert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every convert list resolved without regard to case, stray white space and the form of accents."""
    return forgiving_convert(ListInputs.load(spark, folder))


def _reason(name: str):
    return F.lit(REASONS.index(name))


def explain_misses(inp: ListInputs) -> DataFrame:
    """``(list_id, value, reason, id)``: why each value that gives its list no row was missed.

    Every missed value is read as all four kinds at once and meets one index of all add-ons,
    live or not. ``id`` is the smallest add-on that the reason speaks of.
    """
    missed = unmatched_lines(inp, ["list_id", "kind", "line"])
    state = (
        F.when(is_live("guid"), _reason("webextension"))
        .when(F.col("guid").startswith(TOMBSTONE_PREFIX), _reason("taken_over"))
        .otherwise(_reason("no_guid"))
    )
    addons = inp.cat.addons.select("id", "slug", "guid", state.alias("state"))
    links = inp.cat.addons_users.join(addons.select(F.col("id").alias("addon_id"), "state"), "addon_id")
    by_user = links.select(
        F.when(F.col("position") == 0, "user_id").otherwise("co_author").alias("as"), F.col("user_id").cast("string").alias("key"), F.col("addon_id").alias("id"), "state"
    ).distinct()
    index = addon_keys(addons, carry=["state"]).withColumnRenamed("kind", "as").unionByName(by_user)
    # only the smallest add-on of a reason is named, so a prolific author's add-ons don't meet every list
    index = index.groupBy("as", "key", "state").agg(F.min("id").alias("id"))
    read = missed.withColumn("as", F.explode(F.array(*map(F.lit, ("id", "guid", "slug", "user_id", "co_author")))))
    read = read.withColumn("key", lookup_key(F.when(F.col("as") == "co_author", "user_id").otherwise(F.col("as")), "line"))
    live = F.col("state") == _reason("webextension")
    reason = (
        F.when(F.col("as") == F.col("kind"), F.col("state"))
        .when((F.col("as") == "co_author") & (F.col("kind") == "user_id") & live, _reason("co_author"))
        .when((F.col("as") != "co_author") & live, _reason("other_kind"))
    )
    met = read.join(index, ["as", "key"]).select("list_id", "line", reason.alias("reason"), "id").where("reason is not null")
    alike = smallest_matches(missed, inp.cat).select("list_id", "line", _reason("spelling").alias("reason"), "id")
    none = missed.select("list_id", "line", _reason("unknown").alias("reason"), F.lit(None).cast("bigint").alias("id"))
    first = met.unionByName(alike).unionByName(none).groupBy("list_id", "line").agg(F.min(F.struct("reason", "id")).alias("first"))
    name = F.element_at(F.array(*map(F.lit, REASONS)), F.col("first.reason") + 1)
    return first.select("list_id", F.col("line").alias("value"), name.alias("reason"), F.col("first.id").alias("id"))


def explain_misses_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every submitted value without a result: the reason, and the add-on it probably meant."""
    return explain_misses(ListInputs.load(spark, folder))


def run_forgiving_convert_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the forgiving lookup's rows into the new folder ``out``, clustered by list."""
    path = os.path.join(out, "rows")
    write_keyed(forgiving_convert_job(spark, folder), path, ["list_id", "id"])
    return path


def run_explain_misses_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write every missed value with its reason, clustered by list, and each list's misses per reason."""
    paths = {name: os.path.join(out, name) for name in ("misses", "reasons")}
    write_keyed(explain_misses_job(spark, folder), paths["misses"], ["list_id", "value"])
    written = spark.read.parquet(paths["misses"])
    written.groupBy("list_id", "reason").agg(F.count(F.lit(1)).alias("n")).write.parquet(paths["reasons"])
    return paths
