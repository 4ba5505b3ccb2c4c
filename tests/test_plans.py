"""Physical plans: no Python UDFs, filters reach the scan, unneeded tables stay unread."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from idresolve.operators.lines import with_settings
from idresolve.plans import catalog_reports, jobs, list_reports, lookups


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


LAZY = [
    (m, name)
    for m in (lookups, list_reports, catalog_reports, jobs)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__
    and not name.startswith(("_", "run_", "write"))
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and name != "learned_kind_classifier"
]


@pytest.mark.parametrize("module, name", LAZY, ids=[n for _, n in LAZY])
def test_no_python_udf(spark, sf0001, capsys, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_convert_reads_only_what_it_needs(spark, sf0001, capsys):
    text = plan_text(lookups.convert_by_guid(spark, sf0001), capsys)
    assert "versions.parquet" not in text and "files.parquet" not in text
    assert "ReadSchema: struct<line:string>" in text
    assert "Not(StringStartsWith(guid,guid-reused-by-pk-))" in text
    assert "EqualTo(position,0)" in text


def test_webext_adds_versions_and_files(spark, sf0001, capsys):
    text = plan_text(lookups.convert_webext_by_guid(spark, sf0001), capsys)
    assert "versions.parquet" in text and "files.parquet" in text
    assert "EqualTo(is_webextension,1)" in text


def test_blank_lines_dropped_at_the_scan(spark, sf0001, capsys):
    text = plan_text(list_reports.partition_lines(spark, sf0001), capsys)
    assert "Not(EqualTo(line,))" in text


def test_learned_kinds_of_auto_lists(spark, sf001):
    """Values that have the shape of one kind get that kind; equal lines get equal kinds."""
    rows = list_reports.learned_auto_kinds(spark, sf001).collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.line, set()).add(r.kind)
    assert rows and all(len(k) == 1 and k <= {"id", "guid", "slug"} for k in kinds.values())
    guids = [v for v in kinds if v.startswith("{") and len(v) == 38]
    ids = [v for v in kinds if v.isascii() and v.isdigit() and len(v) < 8]
    assert sum(kinds[v] == {"guid"} for v in guids) >= 0.95 * len(guids) > 0
    assert sum(kinds[v] == {"id"} for v in ids) >= 0.95 * len(ids) > 0


def test_long_list_is_spread_over_tasks(spark):
    """Made-up lines, nearly all of one list: the join to the settings keeps every line and splits that list."""
    lines = spark.range(5000).selectExpr("if(id < 4900, 1L, id) as list_id", "id as line_no", "string(id) as line")
    settings = lines.select("list_id").distinct().withColumn("kind", F.lit("id"))
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        joined = with_settings(lines, settings)
        per_task = joined.where("list_id = 1").groupBy(F.spark_partition_id()).count().collect()
        assert joined.columns == ["list_id", "line_no", "line", "kind"]
        assert sum(r["count"] for r in per_task) == 4900 and joined.count() == 5000
        assert max(r["count"] for r in per_task) < 2450
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_export_headers_need_no_result_rows(spark, sf0001):
    inp = jobs.ListInputs.load(spark, sf0001)
    rows = jobs.convert_rows(inp)
    headers = lambda printed: sorted(printed.where("is_header").collect())
    want = headers(jobs.printed_rows(inp, rows))
    assert want and headers(jobs.printed_rows(inp, rows.limit(0), jobs.convert_counts(inp))) == want


def test_report_splits_up_lines_once(spark, sf0001, capsys):
    """Every use of the submitted lines filters them alike, so that their shuffle is made once."""
    jobs.list_report_job(spark, sf0001).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert "xxhash64(line_no" in plan and "isnotnull(pmod" not in plan


def test_flags_come_with_the_kind(spark, sf0001, capsys):
    """The flag costs no further join, which would bring all lines of a long list into one task."""
    inp = jobs.ListInputs.load(spark, sf0001)
    joins = []
    for lines in (inp.keyed_lines("convert"), inp.flagged_lines("convert")):
        lines.explain("extended")
        joins.append(capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("Join "))
    assert joins[0] == joins[1] > 0
    flags = {r.list_id: bool(r.webext) for r in inp.convert_lists().collect()}
    got = {(r.list_id, r.webext) for r in inp.flagged_lines("convert").select("list_id", "webext").distinct().collect()}
    assert {f for _, f in got} == {True, False} and all(flags[i] == f for i, f in got)


def test_missed_values_carry_their_kind(spark, sf0001):
    inp = jobs.ListInputs.load(spark, sf0001)
    kinds = {r.list_id: r.kind_used for r in inp.kind_used().collect()}
    got = sorted(tuple(r) for r in jobs.unmatched_lines(inp, ["list_id", "kind", "line"]).collect())
    want = sorted((r.list_id, kinds[r.list_id], r.line) for r in jobs.unmatched_lines(inp).collect())
    assert got == want != []
