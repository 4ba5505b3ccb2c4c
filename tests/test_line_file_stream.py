"""Identifier files as a stream: line ends, marks, splits and restarts. The files are made up here."""

from __future__ import annotations

import re

from idresolve.streaming.linefiles import LineFiles, number_lines

FILES = {
    1: b"a\nb\r\nc\rd\n\n e \n",
    2: b"\xef\xbb\xbfmarked\r\n\r\n\rlast without end",
    3: "x y\u0085z\n\ufeffinner\n".encode(),
    4: b"\xef\xbb\xbf\n",
    5: b"one\r\r\n",
    6: b"",
}


def lines(data: bytes) -> list[str]:
    parts = re.split("\r\n|\r|\n", data.decode())
    return parts[:-1] if parts[-1] == "" else parts


def test_lines_are_landed_once_over_restarts(spark, tmp_path):
    source, job = tmp_path / "in", LineFiles(str(tmp_path / "out"))
    source.mkdir()
    assert job.result(spark).isEmpty()
    long = b"".join(b"%d%s" % (i, b"\r\n" if i % 7 else b"\n") for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for group in ({k: FILES[k] for k in (1, 2, 3)}, {4: FILES[4], 5: FILES[5], 6: FILES[6], 7: long}):
            for k, data in group.items():
                (source / f"list-{k}.txt").write_bytes(data)
            for _ in range(2):
                LineFiles(str(tmp_path / "out")).run(spark, str(source), max_files_per_trigger=2).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found: dict[int, list] = {}
    for r in job.result(spark).orderBy("list_id", "line_no").collect():
        found.setdefault(r.list_id, []).append((r.line_no, r.line))
    assert found == {k: list(enumerate(lines(data), 1)) for k, data in {**FILES, 7: long}.items() if data}


def test_lines_are_numbered_where_they_are_read(spark):
    pieces = spark.createDataFrame([("a", "1.txt", 0, 2)], "value string, file string, block long, size long")
    plan = number_lines(pieces)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
