"""Preparing submitted lines for a lookup.

Lines are never trimmed or case-folded: a lookup compares them exactly as
stored. A repeated delivery of a ``(list_id, line_no)`` is an exact copy, so
any one copy can stand for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_nonblank, lookup_key

LINE_KEY = ["list_id", "line_no"]
#: Parts that ``with_settings`` deals the lines of each list into.
PARTS = 16


def unique_lines(id_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(list_id, line_no)``, blank lines included, with ``columns`` (default: all).

    Repeated deliveries are exact copies, so a plain ``distinct`` over the key
    and any other columns removes them; it aggregates on keys alone, with no
    per-group buffer, which keeps it a hash aggregation with map-side combine.
    """
    cols = list(id_lines.columns) if columns is None else [*LINE_KEY, *[c for c in columns if c not in LINE_KEY]]
    return id_lines.select(*cols).distinct()


def nonblank_lines(id_lines: DataFrame, columns: Sequence[str] = ("line",)) -> DataFrame:
    """One row per ``(list_id, line_no)`` whose line is not the empty string.

    Whitespace-only lines and ``0`` are kept. The filter runs before the
    deduplication so that it reaches the Parquet scan.
    """
    return unique_lines(id_lines.where(is_nonblank("line")), columns)


def with_settings(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Lines joined to their list's row of ``settings``, with each list dealt into ``PARTS`` parts.

    A plain join on ``list_id`` followed by a grouping on it keeps all lines of a
    list in one task, however long the list is. ``settings`` has one row a list, so it is
    what a task holds in memory, and the lines pass by without being sorted.
    """
    # never NULL for Spark, which would else filter the lines by it and no longer share their shuffle with other uses
    every = settings.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = lines.withColumn("_part", F.coalesce(F.pmod(F.xxhash64("line_no"), F.lit(PARTS)), F.lit(0)))
    return dealt.join(every.hint("shuffle_hash"), ["list_id", "_part"]).drop("_part")


def distinct_values(id_lines: DataFrame) -> DataFrame:
    """Distinct non-empty line values over every list, as ``line``.

    A lookup of the whole input only depends on which values occur, so repeated
    deliveries and repeated values are folded map-side before any shuffle.
    """
    return id_lines.where(is_nonblank("line")).select("line").distinct()


def line_keys(lines: DataFrame, kind: str | None, group: Sequence[str] = ()) -> DataFrame:
    """``group + (kind, line, key)``: the catalog key each line stands for.

    ``kind`` fixes one kind for every line; ``None`` takes it from a ``kind``
    column. Lines that can name nothing (a non-numeric line read as an id) get a
    NULL key.
    """
    k = F.lit(kind) if kind is not None else F.col("kind")
    return lines.select(*group, k.alias("kind"), "line", lookup_key(k, "line").alias("key"))
