"""What a lookup did not find, and lists whose settings no lookup accepts.

The not-found report of a lookup is a subtraction of row counts; the misses
themselves are an anti-join of the distinct input values against the live
catalog keys, computed before any projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import (
    is_digits,
    is_live,
    line_kind,
    lookup_key,
    named_number,
    strip_surrounding_space,
)
from idresolve.functions.patterns import INPUT_KINDS, KINDS, OUTPUT_COLUMNS
from idresolve.operators.catalog import addon_keys
from idresolve.operators.lines import with_settings


def shortfall(nonblank: DataFrame, rows: DataFrame) -> DataFrame:
    """One row ``(nonblank, rows, shortfall)``: input lines minus output rows, floored at 0."""
    n_in = nonblank.agg(F.count(F.lit(1)).alias("n")).scalar()
    n_out = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    return nonblank.sparkSession.range(1).select(
        n_in.alias("nonblank"),
        n_out.alias("rows"),
        F.greatest(n_in - n_out, F.lit(0)).alias("shortfall"),
    )


def unmatched_values(values: DataFrame, addons: DataFrame, kind: str) -> DataFrame:
    """``value``: distinct input values that name no live add-on when read as ``kind``."""
    keyed = values.select(F.col("line").alias("value"), lookup_key(F.lit(kind), "line").alias("key"))
    live_keys = addon_keys(addons.where(is_live("guid")), [kind]).select("key")
    return keyed.join(live_keys, "key", "left_anti").select("value").distinct()


def live_key_index(addons: DataFrame) -> DataFrame:
    """``(kind, key, id)`` of live add-ons for all three kinds."""
    return addon_keys(addons.where(is_live("guid")), KINDS)


def name_by_own_kind(lines: DataFrame, addons: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines joined to the live add-ons they name by their own class.

    Adds ``kind`` (the class of ``line_col``) and ``id``; a line naming nothing
    is dropped, a value shared by several add-ons gives several rows.
    """
    kind = line_kind(line_col)
    keyed = lines.withColumn("kind", kind).withColumn("key", lookup_key(F.col("kind"), line_col))
    return keyed.join(live_key_index(addons), ["kind", "key"]).drop("key")


def case_insensitive_near_misses(lines: DataFrame, addons: DataFrame) -> DataFrame:
    """``(list_id, line_no, line, id)`` for guid and slug lines matching only after lower-casing both sides."""
    live = addons.where(is_live("guid"))
    classified = lines.withColumn("kind", line_kind("line")).where(F.col("kind").isin("guid", "slug"))
    exact = addon_keys(live, ["guid", "slug"]).select("kind", F.col("key").alias("line"))
    missed = classified.join(exact, ["kind", "line"], "left_anti")
    folded = addon_keys(live, ["guid", "slug"]).select("kind", F.lower("key").alias("lkey"), "id")
    return (
        missed.withColumn("lkey", F.lower("line"))
        .join(folded, ["kind", "lkey"])
        .select("list_id", "line_no", "line", "id")
        .distinct()
    )


def whitespace_near_misses(lines: DataFrame, addons: DataFrame) -> DataFrame:
    """``(list_id, line_no, line, id)`` for lines naming nothing as stored but an add-on once stripped."""
    index = live_key_index(addons)
    as_stored = lines.withColumn("kind", line_kind("line")).withColumn("key", lookup_key(F.col("kind"), "line"))
    missed = as_stored.join(index.select("kind", "key"), ["kind", "key"], "left_anti").drop("kind", "key")
    stripped = missed.withColumn("_s", strip_surrounding_space("line")).where(F.col("_s") != F.col("line"))
    rekeyed = stripped.withColumn("kind", line_kind("_s")).withColumn("key", lookup_key(F.col("kind"), "_s"))
    return rekeyed.join(index, ["kind", "key"]).select("list_id", "line_no", "line", "id").distinct()


def invalid_numeric_lines(lines: DataFrame) -> DataFrame:
    """``(list_id, line_no, line, reason)`` for numeric-list lines that can name no id."""
    reason = F.when(~is_digits("line"), F.lit("not_digits")).when(named_number("line").isNull(), F.lit("overflow"))
    return lines.select("list_id", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def list_problems(lists: DataFrame) -> DataFrame:
    """``lists`` plus ``reason``: why the list would be refused, NULL when it is valid.

    Convert lists need a known kind and a non-empty list of known, unrepeated
    output columns. Partition lists may leave columns NULL (all kinds) or name
    known kinds; a repeated kind is kept once.
    """
    cols = F.col("columns")
    n_distinct = F.size(F.array_distinct(cols))
    known_out = F.forall(cols, lambda c: c.isin(*OUTPUT_COLUMNS))
    known_kind = F.forall(cols, lambda c: c.isin(*KINDS))
    kind_ok = F.coalesce(F.col("kind").isin(*INPUT_KINDS), F.lit(False))
    convert_cols_ok = F.coalesce(
        cols.isNotNull() & (F.size(cols) > 0) & known_out & (n_distinct == F.size(cols)), F.lit(False)
    )
    partition_cols_ok = cols.isNull() | F.coalesce(known_kind, F.lit(False))
    reason = (
        F.when(F.col("command") == "convert", F.when(~kind_ok, F.lit("bad_kind")).when(~convert_cols_ok, F.lit("bad_columns")))
        .when(F.col("command") == "partition", F.when(~partition_cols_ok, F.lit("bad_columns")))
        .otherwise(F.lit("bad_command"))
    )
    return lists.withColumn("reason", reason)


def validate_lists(lists: DataFrame) -> DataFrame:
    """``(list_id, reason)`` for every list whose settings are refused or, for repeated kinds, need mending."""
    repeats = F.size(F.array_distinct("columns")) < F.size("columns")
    reason = F.coalesce("reason", F.when(repeats, F.lit("bad_columns")))
    return list_problems(lists).select("list_id", reason.alias("reason")).where("reason is not null")


def late_lines(lists: DataFrame, lines: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """``(list_id, lines, late, max_delay_s)``: lines arriving long after their list was submitted.

    ``max_delay_s`` is the largest delay in whole seconds, truncated toward zero.
    """
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("submitted_at")
    joined = with_settings(lines, lists.select("list_id", "submitted_at"))
    return joined.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay_us > F.lit(late_after_s * 1_000_000)).alias("late"),
        F.expr("max(unix_micros(loaded_at) - unix_micros(submitted_at)) div 1000000").alias("max_delay_s"),
    )
