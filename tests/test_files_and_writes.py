"""Reading identifier files and writing results: line numbers across file splits, header-first exports."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from idresolve.plans import jobs
from idresolve.sources.linefiles import read_line_files


def _expected(path):
    with open(path, "rb") as f:
        text = f.read().decode("utf-8")
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return lines


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="line-files-")
    # made-up identifier files: blank lines, padded values, CRLF and CR breaks, no final break
    contents = {
        "list-7.txt": "a\nb\n\n c \r\nd\r" + "\n".join(f"{i:05d}" for i in range(400)) + "\nlast",
        "42.txt": "".join(f"slug-{i}\n" for i in range(300)),
        "list-9.txt": "",
    }
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_line_files(spark, folder).collect()
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = set()
    for name in contents:
        list_id = int("".join(c for c in name if c.isdigit()))
        for i, line in enumerate(_expected(os.path.join(folder, name)), start=1):
            want.add((list_id, i, line))
    assert {(r.list_id, r.line_no, r.line) for r in got} == want
    assert len(got) == len(want)


def test_lines_of_a_long_file_are_not_brought_together(spark, tmp_path):
    (tmp_path / "1.txt").write_text("a\nb\n")
    lines = read_line_files(spark, str(tmp_path))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lookup_job_writes_every_step(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-")
    paths = jobs.run_lookup_job(spark, sf0001, os.path.join(out, "convert"), "convert")
    rows = spark.read.parquet(paths["rows"])
    assert rows.count() == jobs.convert_job(spark, sf0001).count()
    shortfall = spark.read.parquet(paths["shortfall"])
    assert shortfall.where(F.col("shortfall") < 0).count() == 0
    texts = spark.read.text(paths["text"])
    assert texts.count() == jobs.export_job(spark, sf0001).join(
        jobs.ListInputs.load(spark, sf0001).convert_lists().select("list_id"), "list_id", "left_semi"
    ).count()
    part = jobs.run_partition_job(spark, sf0001, os.path.join(out, "partition"))
    kinds = {os.path.basename(p) for p in glob.glob(os.path.join(part["rows"], "kind=*"))}
    assert kinds <= {"kind=id", "kind=guid", "kind=slug"} and kinds
    report = jobs.run_list_report_job(spark, sf0001, out)
    assert spark.read.parquet(report).count() == spark.read.parquet(os.path.join(sf0001, "id_lists.parquet")).count()


def test_export_by_kind_writes_one_folder_per_kind(spark, sf0001):
    from idresolve.plans import list_reports

    out = os.path.join(tempfile.mkdtemp(prefix="by-kind-"), "kinds")
    lines = list_reports.export_by_kind(spark, sf0001)
    list_reports.write_by_kind(lines, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "kind=*")))
    present = sorted(f"kind={r.kind}" for r in lines.select("kind").distinct().collect())
    assert folders == present
    back = spark.read.text(out)
    assert back.count() == lines.count()
