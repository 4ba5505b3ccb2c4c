"""One call per submitted list: the lookup its settings ask for, as a DataFrame.

``lookup`` takes a DataFrame of lines (column ``line``) and the list's
settings, and picks the lookup the settings ask for: expansion if asked for,
the author listing if the only output column is ``user_id``, else a convert.
Settings are checked before any plan is built; a bad kind or column list
raises ``ValueError``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_nonblank
from idresolve.functions.patterns import GUID_PATTERN, INPUT_KINDS, KINDS, OUTPUT_COLUMNS
from idresolve.operators import classify, export, resolve
from idresolve.operators.catalog import webext_addon_ids
from idresolve.operators.forgiving import forgiving_matches
from idresolve.operators.lines import line_keys
from idresolve.sources.tables import Catalog


def check_settings(kind: str, columns: Sequence[str]) -> list[str]:
    """The output columns as a list, after checking the kind and the columns."""
    if kind not in INPUT_KINDS:
        raise ValueError(f"unknown input kind {kind!r}; expected one of {', '.join(INPUT_KINDS)}")
    columns = list(columns)
    if not columns:
        raise ValueError("at least one output column is needed")
    unknown = [c for c in columns if c not in OUTPUT_COLUMNS]
    if unknown:
        raise ValueError(f"unknown output columns {unknown}; expected some of {', '.join(OUTPUT_COLUMNS)}")
    if len(set(columns)) != len(columns):
        raise ValueError(f"output columns repeat: {columns}")
    return columns


def identifier_list(spark: SparkSession, values: Sequence[str]) -> DataFrame:
    """``(line_no, line)`` from identifiers given in code, numbered from 1 in order."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(values, start=1)], "line_no long, line string")


def _keys(lines: DataFrame, kind: str) -> tuple[DataFrame, list[str]]:
    nonblank = lines.where(is_nonblank("line"))
    values = nonblank.select("line").distinct()
    if kind != "auto":
        return line_keys(values, kind), [kind]
    detected = classify.detect_kind(nonblank.select("line")).scalar()
    return line_keys(values.withColumn("kind", detected), None), list(KINDS)


def output_columns(columns: Sequence[str], expand: bool) -> list[str]:
    """Columns a lookup returns: an expansion adds the linking ``user_id`` once, when several are asked for."""
    columns = list(columns)
    if expand and len(columns) > 1 and "user_id" not in columns:
        columns.append("user_id")
    return columns


def lookup(
    lines: DataFrame,
    cat: Catalog,
    kind: str = "auto",
    columns: Sequence[str] = OUTPUT_COLUMNS,
    expand: bool = False,
    webext: bool = False,
    forgiving: bool = False,
) -> DataFrame:
    """Resolve the lines of one list and return the requested columns.

    * ``expand``: live add-ons sharing an author with the named add-ons, one
      hop; ``webext`` filters the returned add-ons;
    * ``columns == ["user_id"]`` without ``expand``: every author of the named
      add-ons, one row per authorship (``webext`` has no effect);
    * otherwise: the named live add-ons with their primary author; with ``forgiving``,
      case, surrounding white space and the form of accents don't count.

    Repeated and blank lines change nothing; no lines give an empty result.
    """
    columns = check_settings(kind, columns)
    if forgiving and (expand or columns == ["user_id"]):
        raise ValueError("only a plain lookup can be forgiving")
    keys, kinds = _keys(lines, kind)
    if forgiving:
        rows = resolve.rows_from_matches(forgiving_matches(keys.select("kind", "line"), cat, ()).drop("line").distinct())
        rows = rows.join(webext_addon_ids(cat), "id", "left_semi") if webext else rows
        return rows.select(*columns)
    if expand:
        rows = resolve.expand(keys, cat, kinds=kinds, webext_only=webext)
        return rows.select(*output_columns(columns, True))
    if columns == ["user_id"]:
        return resolve.authors(keys, cat, kinds=kinds)
    return resolve.convert(keys, cat, kinds=kinds, webext_only=webext).select(*columns)


def lookup_text(rows: DataFrame) -> DataFrame:
    """``(is_header, text)``: a lookup's rows as printed, fields in the DataFrame's column order."""
    return export.text_lines(rows, rows.columns)


def partition_list(lines: DataFrame, keep: Sequence[str] | None = None, guid_pattern: str = GUID_PATTERN) -> DataFrame:
    """Non-empty lines with their kind, optionally only the kinds in ``keep``.

    ``guid_pattern`` is the regular expression that a whole guid matches.
    """
    if keep is not None:
        bad = [k for k in keep if k not in KINDS]
        if bad:
            raise ValueError(f"unknown kinds {bad}; expected some of {', '.join(KINDS)}")
    return classify.partition(lines.where(is_nonblank("line")), keep, guid_pattern)


def sections(parts: DataFrame) -> DataFrame:
    """Partitioned lines in printing order: ids, then guids, then slugs, each by ``line_no``."""
    return parts.orderBy(classify.kind_rank("kind"), F.col("line_no"))
