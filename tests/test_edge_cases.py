"""Lookup semantics on a nine-add-on catalog built here, with answers worked out by hand.

The catalog holds the awkward cases: id 0, a tombstone, a NULL guid, a slug
with a comma, a numeric slug, add-ons with no author, with no author at
position 0 and with two, an authorship row of a missing add-on, and repeated
file rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from idresolve.operators import audit, classify, resolve
from idresolve.operators.lines import line_keys


def keys(spark, values, kind):
    lines = spark.createDataFrame([(v,) for v in values], "line string").where(F.col("line") != "")
    return line_keys(lines.distinct(), kind)


def pairs(df):
    return sorted((r.id, r.user_id) for r in df.collect())


@pytest.mark.parametrize(
    "kind, values, want",
    [
        ("id", ["1", "2"], [(1, 20), (2, 30)]),
        ("guid", ["one@example.org", "@five"], [(1, 20), (5, None)]),
        ("id", ["3", "4"], []),
        ("id", ["5", "6"], [(5, None), (6, None)]),
        ("id", ["8"], [(8, 60)]),
        ("id", ["1", "1", "", "999"], [(1, 20)]),
        ("id", ["007", "2abc", " 1", "9" * 20], [(7, 30)]),
        ("id", [], []),
        ("slug", ["ALPHA"], []),
        ("slug", ["123"], [(8, 60)]),
        ("user_id", ["10", "30"], [(2, 30), (7, 30)]),
    ],
)
def test_convert(spark, cat, kind, values, want):
    assert pairs(resolve.convert(keys(spark, values, kind), cat, kinds=[kind])) == sorted(want, key=lambda p: (p[0], p[1] or 0))


def test_convert_webext_filters_without_fan_out(spark, cat):
    got = resolve.convert(keys(spark, list("1235678"), "id"), cat, kinds=["id"], webext_only=True)
    assert pairs(got) == [(1, 20), (7, 30)]


def test_authors_keep_repeats_and_tombstones(spark, cat):
    got = sorted(r.user_id for r in resolve.authors(keys(spark, ["1", "2", "3", "4"], "id"), cat, kinds=["id"]).collect())
    assert got == [10, 10, 20, 20, 30, 40]


@pytest.mark.parametrize(
    "kind, values, webext, want",
    [
        ("id", ["1"], False, [(1, 10), (2, 10)]),
        ("id", ["3"], False, [(6, 40)]),
        ("id", ["5"], False, []),
        ("id", ["2"], True, [(1, 10), (7, 30)]),
        ("user_id", ["10"], False, [(1, 10), (2, 10)]),
    ],
)
def test_expand(spark, cat, kind, values, webext, want):
    got = resolve.expand(keys(spark, values, kind), cat, kinds=[kind], webext_only=webext)
    assert pairs(got) == want


def test_shortfall_and_unmatched(spark, cat):
    lines = spark.createDataFrame([(v,) for v in ["1", "1", "", "999"]], "line string").where(F.col("line") != "")
    rows = resolve.convert(line_keys(lines.distinct(), "id"), cat, kinds=["id"])
    (row,) = audit.shortfall(lines, rows).collect()
    assert (row.nonblank, row.rows, row.shortfall) == (3, 1, 2)
    missed = [r.value for r in audit.unmatched_values(lines.distinct(), cat.addons, "id").collect()]
    assert missed == ["999"]


def test_partition(spark):
    values = ["123", "@guid", "slug", "", "slug", "{oops}", "a@", "{A0B1C2D3-E4F5-4617-8293-A4B5C6D7E8F9}", "12\n"]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, line string")
    got = classify.partition(lines.where(F.col("line") != "")).orderBy("line_no").select("kind").collect()
    assert [r.kind for r in got] == ["id", "guid", "slug", "slug", "slug", "slug", "guid", "slug"]


@pytest.mark.parametrize(
    "values, want",
    [
        (["1", "", "2"], "id"),
        (["@a", "@b", "guid-reused-by-pk-1"], "guid"),
        (["1", "@a"], "guid"),
        ([], "guid"),
        (["x", "y", "1"], "slug"),
    ],
)
def test_detect_kind(spark, values, want):
    lines = spark.createDataFrame([(v,) for v in values], "line string").where(F.col("line") != "")
    assert classify.detect_kind(lines).first().kind == want
