"""Properties that must hold for any input, checked on the test tables and on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idresolve.functions.expressions import line_kind, named_number, strip_surrounding_space
from idresolve.operators import classify, resolve
from idresolve.operators.lines import line_keys
from idresolve.plans import list_reports, lookups
from idresolve.sources.tables import load_catalog, load_lines

ID_RE = re.compile(r"[0-9]+")
GUID_RE = re.compile(r"\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+")


def python_kind(line: str) -> str:
    if ID_RE.fullmatch(line):
        return "id"
    if GUID_RE.fullmatch(line):
        return "guid"
    return "slug"


def python_number(line: str):
    if not ID_RE.fullmatch(line):
        return None
    n = int(line)
    return n if n <= 2**63 - 1 else None


pieces = st.sampled_from(
    [
        "0", "7", "007", "9" * 20, "a", "Z", "@", "{", "}", "-", ".", "_", " ", "\t", "\r", "\n",
        "\u00e9", "e\u0301", "\u00a0", "\u200b", "\uff11",
        "{3f2a9c1e-7b4d-4e8a-9c21-0d5e6f7a8b90}", "abcdef12", "x@y.z",
    ]
)
lines_strategy = st.lists(st.lists(pieces, min_size=1, max_size=6).map("".join), min_size=50, max_size=200)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=lines_strategy)
def test_classification_matches_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, line string")
    got = df.select("i", line_kind("line").alias("k"), named_number("line").alias("n")).collect()
    for r in got:
        assert r.k == python_kind(values[r.i])
        assert r.n == python_number(values[r.i])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=lines_strategy)
def test_strip_removes_only_surrounding_space(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, line string")
    space = " \t\r\n\u00a0\u200b"
    for r in df.select("i", strip_surrounding_space("line").alias("s")).collect():
        assert r.s == values[r.i].strip(space)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeating_and_reordering_lines_changes_nothing(spark, sf001):
    cat = load_catalog(spark, sf001)
    lines = load_lines(spark, sf001).where(F.col("line") != "")
    shuffled = lines.unionByName(lines).orderBy(F.rand(7))
    for kind in ("id", "guid", "slug", "user_id"):
        once = resolve.convert(line_keys(lines.select("line").distinct(), kind), cat, kinds=[kind])
        twice = resolve.convert(line_keys(shuffled.select("line"), kind), cat, kinds=[kind])
        assert _rows(once) == _rows(twice)


def test_id_to_guid_round_trip(spark, sf001):
    live = lookups.convert_by_id(spark, sf001)
    cat = load_catalog(spark, sf001)
    guids = live.select(F.col("guid").alias("line"))
    back = resolve.convert(line_keys(guids, "guid"), cat, kinds=["guid"]).select("id")
    shared = live.groupBy("guid").count().where("count > 1").count()
    ids = {r.id for r in live.collect()}
    back_ids = {r.id for r in back.collect()}
    assert ids <= back_ids
    if shared == 0:
        assert ids == back_ids


def test_webext_results_are_a_subset(spark, sf001):
    for plain, wx in (
        (lookups.convert_by_guid, lookups.convert_webext_by_guid),
        (lookups.convert_by_id, lookups.convert_webext_by_id),
        (lookups.expand_by_guid, lookups.expand_webext_by_guid),
    ):
        assert set(_rows(wx(spark, sf001))) <= set(_rows(plain(spark, sf001)))


def test_expansion_contains_every_live_authored_seed(spark, sf001):
    cat = load_catalog(spark, sf001)
    seeds = lookups.convert_by_guid(spark, sf001).select("id")
    authored = seeds.join(cat.addons_users.select(F.col("addon_id").alias("id")), "id", "left_semi")
    expanded = lookups.expand_by_guid(spark, sf001).select("id")
    assert authored.join(expanded, "id", "left_anti").count() == 0


def test_kinds_add_up_to_the_nonblank_lines(spark, sf001):
    (row,) = list_reports.kind_counts(spark, sf001).collect()
    assert row.n_id + row.n_guid + row.n_slug == list_reports.drop_blank_lines(spark, sf001).count()
    per_list = classify.kind_counts(list_reports.drop_blank_lines(spark, sf001), ["list_id"])
    (tot,) = per_list.agg(F.sum(F.col("n_id") + F.col("n_guid") + F.col("n_slug")).alias("t")).collect()
    assert tot.t == row.n_id + row.n_guid + row.n_slug
