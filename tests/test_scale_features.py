"""Splitting heavy authors, the stored key index, forgiving lookups and saved classifiers on small rows made up here."""

from __future__ import annotations

import re

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from idresolve.functions.expressions import line_kind
from idresolve.operators import learn, resolve
from idresolve.operators.heavy import join_split
from idresolve.operators.lines import line_keys, with_settings
from idresolve.operators.lookup import identifier_list, lookup, partition_list
from idresolve.plans import jobs, list_reports
from idresolve.sources.keyindex import convert_by_index, write_key_index
from tests.conftest import rows_of


@pytest.fixture
def plain_shuffles(spark):
    """No broadcasts by size and no adaptive plans, so that tasks get what the plan itself gives them."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    for k, v in zip(before, ("false", "-1", "16"), strict=True):
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_no_task_gets_a_heavy_author_alone(spark, plain_shuffles):
    links = spark.range(40_000).select(F.col("id").alias("addon_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("user_id"))
    seeds = spark.createDataFrame([(1, 7), (2, 7), (2, 11), (3, 12)], "list_id long, user_id long")
    joined = join_split(links, seeds, "user_id")
    assert joined.count() == 2 * 20_001 + 1
    per_task = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 2 * joined.count() / 16


def test_a_split_join_keeps_repeats_and_drops_nulls(spark):
    many = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    few = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (3, "w")], "k long, w string")
    assert rows_of(join_split(many, few, "k")) == rows_of(many.join(few, "k"))
    assert join_split(many.limit(0), few, "k").isEmpty()


def test_the_key_index_is_not_moved(spark, cat, plain_shuffles, tmp_path):
    index = write_key_index(cat, "key_index_of_test", str(tmp_path / "index"), buckets=4)
    try:
        lines = spark.createDataFrame([("1",), ("007",), ("one@example.org",), ("a,b",), ("20",), ("10",), ("guid-reused-by-pk-1",), ("x",)], "line string")
        for kind in ("id", "guid", "slug", "user_id"):
            for webext in (False, True):
                keys = line_keys(lines, kind).withColumn("webext", F.lit(webext))
                found = convert_by_index(keys, index, webext="webext")
                assert rows_of(found) == rows_of(resolve.convert(keys, cat, kinds=[kind], webext_only=webext))
        plan = convert_by_index(keys, index)._jdf.queryExecution().executedPlan().toString().splitlines()
        at = next(i for i, line in enumerate(plan) if "key_index_of_test" in line and "Scan" in line)
        depth = lambda line: len(re.match(r"[\s:+]*-? ?", line)[0])
        above, low = [], depth(plan[at])
        for line in reversed(plan[:at]):
            if depth(line) < low:
                low = depth(line)
                above.append(line)
                if "Join" in line:
                    break
        assert "Join" in above[-1] and not any("Exchange" in line for line in above)
    finally:
        spark.sql("DROP TABLE key_index_of_test")


def test_forgiving_lookup(spark, cat):
    odd = spark.createDataFrame([(20, "Straße@x.org", "ΟΔΟΣ"), (21, "b@x.org", "Café"), (22, "GUID-reused-by-pk-1", "İx")], "id long, guid string, slug string")
    catalog = type(cat)(cat.addons.unionByName(odd), cat.addons_users, cat.versions, cat.files)
    found = lambda kind, *values, **more: [r[0] for r in rows_of(lookup(identifier_list(spark, values), catalog, kind, ["id"], **more))]
    assert found("slug", "οδος", "\u200bCAFÉ ", "ALPHA", "alpha ", "cafe", forgiving=True) == [1, 20, 21]
    assert found("slug", "οδος", "CAFÉ", "ALPHA") == []
    assert found("guid", "STRASSE@x.org", "STRAßE@X.ORG", "One@Example.Org", "GUID-REUSED-BY-PK-1", forgiving=True) == [1, 20, 22]
    assert found("id", " 007\r", "2 ", forgiving=True) == [2, 7]
    assert found("guid", "ONE@example.org", "SEVEN@example.org", "TWO", forgiving=True, webext=True) == [1, 7]
    with pytest.raises(ValueError):
        lookup(identifier_list(spark, ["x"]), catalog, "slug", expand=True, forgiving=True)


def test_guid_pattern_is_a_parameter(spark):
    lines = identifier_list(spark, ["ext:abc", "a@b", "12"])
    assert [r.kind for r in partition_list(lines, guid_pattern="ext:[a-z]+").orderBy("line_no").collect()] == ["guid", "slug", "id"]
    assert lines.where(line_kind("line") == "guid").count() == 1


def test_saved_model_labels_later_lists(spark, sf001, tmp_path):
    paths = list_reports.run_learned_auto_kinds(spark, sf001, str(tmp_path))
    accuracy = {r.kind: r.learned_correct / r.n_test for r in spark.read.parquet(paths["accuracy"]).collect()}
    assert min(accuracy.values()) >= 0.9
    later = spark.createDataFrame([("guid-reused-by-pk-1072",), ("{3f2a9c1e-7b4d-4e8a-9c21-0d5e6f7a8b90}",), ("123456",)], "line string")
    assert [r.predicted for r in learn.predict(PipelineModel.load(paths["model"]), later).collect()] == ["guid", "guid", "id"]


def test_printed_text_comes_from_the_written_rows(spark, sf0001, tmp_path):
    for which in ("convert", "authors", "expand"):
        paths = jobs.run_lookup_job(spark, sf0001, str(tmp_path / which), which)
        lists = spark.read.parquet(paths["shortfall"]).select("list_id")
        want = jobs.export_job(spark, sf0001).join(lists, "list_id", "left_semi").select("text")
        written = spark.read.text(paths["text"]).select("value")
        assert written.count() == want.count() and rows_of(written) == rows_of(want)


def test_lines_are_not_sorted_to_find_their_settings(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "list_id long, line_no long, line string")
    settings = spark.createDataFrame([(1, "x"), (3, "y")], "list_id long, job string")
    joined = with_settings(lines, settings)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 1, "a", "x"), (1, 2, "b", "x")]
