"""List-driven jobs: every submitted list handled by the lookup its settings ask for.

A list is a row of ``id_lists``; its lines are the ``id_lines`` rows with its
``list_id``. All lists are handled together in one plan per job, grouped by
``list_id``, instead of one query per list:

* ``convert_job``: convert lists without expansion (except those asking only for
  ``user_id``), honouring kind and WebExtension flag;
* ``author_listing_job``: convert lists asking only for ``user_id``;
* ``expand_job``: convert lists with expansion;
* ``partition_job``: partition lists;
* ``list_report_job``: one status row per list;
* ``export_job``: the text each list's results print as.

Lists with settings no lookup accepts go to a quarantine with the reason (see
``operators.audit.list_problems``). ``run_*`` functions perform the write
steps of a job into a new output folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.functions.patterns import DEFAULT_KIND
from idresolve.operators import audit, classify, export, resolve
from idresolve.operators.catalog import webext_addon_ids
from idresolve.operators.lines import line_keys, nonblank_lines, with_settings
from idresolve.sources.tables import Catalog, load_catalog, load_lines, load_lists

GROUP = ["list_id"]
#: A list and whether it asks for WebExtension add-ons only.
FLAGGED = ["list_id", "webext"]


def _only_user_id():
    return F.array(F.lit("user_id"))


def _flag():
    return F.coalesce("webext", F.lit(False)).alias("webext")


class ListInputs:
    """The tables a list-driven job reads, with every list's settings resolved once.

    ``settings`` assigns each valid list the job that handles it, and
    ``keyed_lines`` reads every line of every lookup list once, as its list's
    kind. The jobs below take their share of these by the ``job`` column, so a
    plan that combines jobs (the report, the export) scans the lines once and
    Spark reuses the shared shuffles.
    """

    def __init__(self, cat: Catalog, lists: DataFrame, lines: DataFrame, kinds: DataFrame | None = None):
        """``kinds`` (``list_id, kind_used``) fixes each list's kind instead of detecting
        it from ``lines``, for callers that see only part of a list's lines."""
        self.cat = cat
        self.lists = audit.list_problems(lists)
        self.lines = nonblank_lines(lines).select("list_id", "line_no", "line")
        self._kinds = kinds
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        """The same DataFrame object each time, so every branch of a combined plan
        carries one copy of the shared subplan and Spark reuses its shuffles."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ListInputs":
        return cls(load_catalog(spark, folder), load_lists(spark, folder), load_lines(spark, folder))

    def kind_used(self) -> DataFrame:
        """``(list_id, kind_used)`` for valid convert lists: the declared kind, or the detected one for auto."""
        if self._kinds is not None:
            return self._kinds
        return self._once("kind_used", self._detect_kinds)

    def _detect_kinds(self) -> DataFrame:
        valid = self.lists.where((F.col("command") == "convert") & F.col("reason").isNull())
        # counted before any join, so a long list reaches its row as partial counts
        detected = classify.detect_kind(self.lines, GROUP).withColumnRenamed("kind", "_detected")
        return valid.join(detected, "list_id", "left").select(
            "list_id",
            F.when(F.col("kind") == "auto", F.coalesce("_detected", F.lit(DEFAULT_KIND)))
            .otherwise(F.col("kind"))
            .alias("kind_used"),
        )

    def settings(self) -> DataFrame:
        """``(list_id, job, columns, webext)`` for every valid list.

        ``job`` is ``convert``, ``authors`` (convert lists asking only for
        ``user_id``), ``expand`` (convert lists with expansion) or ``partition``.
        """
        return self._once("settings", self._settings)

    def _settings(self) -> DataFrame:
        only_user = F.col("columns") == _only_user_id()
        job = (
            F.when(F.col("command") == "partition", F.lit("partition"))
            .when(F.col("expand"), F.lit("expand"))
            .when(only_user, F.lit("authors"))
            .otherwise(F.lit("convert"))
        )
        return self.lists.where(F.col("reason").isNull()).select("list_id", job.alias("job"), "columns", "webext")

    def _job_lists(self, job: str) -> DataFrame:
        return self.settings().where(F.col("job") == job)

    def convert_lists(self) -> DataFrame:
        return self._job_lists("convert")

    def author_lists(self) -> DataFrame:
        return self._job_lists("authors")

    def expand_lists(self) -> DataFrame:
        return self._job_lists("expand")

    def partition_lists(self) -> DataFrame:
        return self._job_lists("partition")

    def all_keyed_lines(self) -> DataFrame:
        """``(list_id, job, webext, kind, line, key)`` for the lines of every valid lookup list."""
        return self._once("all_keyed_lines", self._all_keyed_lines)

    def _all_keyed_lines(self) -> DataFrame:
        lookups = self.settings().where(F.col("job") != "partition").select("list_id", "job", _flag())
        kinds = self.kind_used().withColumnRenamed("kind_used", "kind")
        return line_keys(with_settings(self.lines, lookups.join(kinds, "list_id")), None, [*FLAGGED, "job"])

    def keyed_lines(self, job: str) -> DataFrame:
        """``(list_id, kind, line, key)`` for the lines of the lists ``job`` handles."""
        return self.flagged_lines(job).drop("webext")

    def flagged_lines(self, job: str) -> DataFrame:
        """``keyed_lines`` with their list's WebExtension flag in ``webext``.

        The flag comes with the kind, where long lists are dealt over tasks; another join to
        the lists would bring all lines of a list together.
        """
        return self.all_keyed_lines().where(F.col("job") == job).drop("job")

    def quarantine(self) -> DataFrame:
        """``(list_id, command, reason)`` for lists refused before any lookup."""
        return self.lists.where(F.col("reason").isNotNull()).select("list_id", "command", "reason")


def webext_filter(rows: DataFrame, lists: DataFrame, cat: Catalog) -> DataFrame:
    """Keep rows of lists without the WebExtension flag, and WebExtension add-ons of lists with it."""
    wx = webext_addon_ids(cat).withColumn("_wx", F.lit(True))
    flags = lists.select("list_id", "webext")
    return (
        rows.join(flags, "list_id")
        .join(wx, "id", "left")
        .where(~F.coalesce(F.col("webext"), F.lit(False)) | F.col("_wx").isNotNull())
        .drop("webext", "_wx")
    )


def flagged_keys(keys: DataFrame, lists: DataFrame) -> DataFrame:
    """Keys of ``lists`` with their list's WebExtension flag in ``webext``."""
    return keys.join(lists.select("list_id", _flag()), "list_id")


def convert_rows(inp: ListInputs, kinds: Sequence[str] | None = None) -> DataFrame:
    """Rows of the convert lists read as one of ``kinds`` (default: all)."""
    rows = resolve.convert(inp.flagged_lines("convert"), inp.cat, FLAGGED, kinds, webext="webext")
    return rows.select("list_id", *resolve.RESULT_COLUMNS)


def convert_counts(inp: ListInputs) -> DataFrame:
    """``(list_id, n)``: how many rows ``convert_rows`` has for each list that has any."""
    keys, cat = inp.flagged_lines("convert"), inp.cat
    by_value = _count(convert_rows(inp, resolve.ADDON_KINDS), "n")
    addons = resolve.shown_addons(cat, webext="webext").distinct()
    by_user = resolve.linked_counts(resolve.named_users(keys, FLAGGED), resolve.primary_links(cat), addons, FLAGGED, "webext")
    return _total(by_value.unionByName(by_user.select("list_id", "n")))


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("list_id").agg(F.sum("n").alias("n")).where("n > 0")


def author_rows(inp: ListInputs) -> DataFrame:
    return resolve.authors(inp.keyed_lines("authors"), inp.cat, GROUP).select("list_id", "user_id")


def author_counts(inp: ListInputs) -> DataFrame:
    """``(list_id, n)``: how many rows ``author_rows`` has for each list that has any."""
    keys, cat = inp.keyed_lines("authors"), inp.cat
    size = F.count(F.lit(1)).alias("n")
    by_value = resolve.named_addons(keys, cat.addons, GROUP).join(resolve.authorships(cat).groupBy("id").agg(size), "id")
    by_user = resolve.named_users(keys, GROUP).join(cat.addons_users.groupBy("user_id").agg(size), "user_id")
    return _total(by_value.select("list_id", "n").unionByName(by_user.select("list_id", "n")))


def expand_rows(inp: ListInputs) -> DataFrame:
    rows = resolve.expand(inp.flagged_lines("expand"), inp.cat, FLAGGED, webext="webext")
    return rows.select("list_id", *resolve.RESULT_COLUMNS)


def expand_counts(inp: ListInputs) -> DataFrame:
    """``(list_id, n)``: how many rows ``expand_rows`` has for each list that has any."""
    users = resolve.seed_users(inp.flagged_lines("expand"), inp.cat, FLAGGED)
    addons = resolve.shown_addons(inp.cat, webext="webext")
    return _total(resolve.linked_counts(users, resolve.authorships(inp.cat), addons, FLAGGED, "webext").select("list_id", "n"))


def partition_rows(inp: ListInputs) -> DataFrame:
    lists = inp.partition_lists().select("list_id", "columns")
    parts = classify.partition(inp.lines.join(lists, "list_id"))
    keep = F.col("columns").isNull() | F.array_contains(F.col("columns"), F.col("kind"))
    return parts.where(keep).select("list_id", "line_no", F.col("line").alias("value"), "kind")


def unmatched_lines(inp: ListInputs, columns: Sequence[str] = ("list_id", "line")) -> DataFrame:
    """``(list_id, line)``: distinct non-empty values of convert lists that give no row; ``columns`` may add ``kind``.

    A value gives a row exactly when its key does, so this is an anti-join of the
    lines' keys against the keys with rows.
    """
    found = resolve.keys_with_rows(inp.flagged_lines("convert"), inp.cat, FLAGGED, "webext").drop("webext")
    keyed = inp.keyed_lines("convert").select("list_id", "line", "kind", "key").distinct()
    return keyed.join(found, ["list_id", "kind", "key"], "left_anti").select(*columns).distinct()


def convert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every valid convert list without expansion: list_id, id, guid, slug, user_id."""
    return convert_rows(ListInputs.load(spark, folder))


def author_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Authors of the named add-ons for every valid convert list asking only for user_id."""
    return author_rows(ListInputs.load(spark, folder))


def expand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every valid convert list with expansion: one hop through shared authors."""
    return expand_rows(ListInputs.load(spark, folder))


def partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines of every valid partition list, classified, keeping the kinds it asks for."""
    return partition_rows(ListInputs.load(spark, folder))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("list_id").agg(F.count(F.lit(1)).alias(name))


def list_report(inp: ListInputs) -> DataFrame:
    """One status row per list: validity, kind used, input lines, result rows, shortfall, misses."""
    results = (
        convert_counts(inp).withColumnRenamed("n", "_conv")
        .join(author_counts(inp).withColumnRenamed("n", "_auth"), "list_id", "full")
        .join(expand_counts(inp).withColumnRenamed("n", "_exp"), "list_id", "full")
        .join(_count(partition_rows(inp), "_part"), "list_id", "full")
    )
    misses = unmatched_lines(inp).groupBy("list_id").agg(F.count(F.lit(1)).alias("_miss"))
    nonblank = _count(inp.lines, "nonblank")
    lists = inp.lists.select("list_id", "command", "expand", "columns", "reason")
    conv_lists = inp.convert_lists().select("list_id", F.lit(True).alias("_is_conv"))
    rep = (
        lists.join(inp.kind_used(), "list_id", "left")
        .join(nonblank, "list_id", "left")
        .join(results, "list_id", "left")
        .join(misses, "list_id", "left")
        .join(conv_lists, "list_id", "left")
    )
    valid = F.col("reason").isNull()
    rows = F.coalesce("_conv", "_auth", "_exp", "_part", F.lit(0))
    n_in = F.coalesce("nonblank", F.lit(0))
    is_partition = F.col("command") == "partition"
    return rep.select(
        "list_id",
        F.when(valid, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        F.when(valid & ~is_partition, F.col("kind_used")).alias("kind_used"),
        n_in.alias("nonblank"),
        F.when(valid, rows).otherwise(F.lit(0)).alias("result_rows"),
        F.when(valid & ~is_partition, F.greatest(n_in - rows, F.lit(0))).alias("shortfall"),
        F.when(F.col("_is_conv").isNotNull(), F.coalesce("_miss", F.lit(0))).alias("unmatched"),
    )


def list_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per submitted list."""
    return list_report(ListInputs.load(spark, folder))


def export_fields(inp: ListInputs) -> DataFrame:
    """``(list_id, _fields)``: the fields each lookup list prints, in order.

    A list's own columns, except that an expansion asking for several columns
    without ``user_id`` gets the linking ``user_id`` appended once.
    """
    cols = F.col("columns")
    appended = F.when(
        (F.col("job") == "expand") & (F.size(cols) > 1) & ~F.array_contains(cols, "user_id"),
        F.concat(cols, _only_user_id()),
    ).otherwise(cols)
    return inp.settings().where(F.col("job") != "partition").select("list_id", appended.alias("_fields"))


def export_rows(inp: ListInputs) -> DataFrame:
    """``(list_id, is_header, text)``: each valid convert list's results as printed text."""
    rows = convert_rows(inp).unionByName(expand_rows(inp)).unionByName(author_rows(inp), allowMissingColumns=True)
    counts = convert_counts(inp).unionByName(expand_counts(inp)).unionByName(author_counts(inp))
    return printed_rows(inp, rows, counts)


def printed_rows(inp: ListInputs, rows: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """``(list_id, is_header, text)`` for the result ``rows`` of any lookup lists.

    ``lists`` may hold the lists that have rows, which saves making long results twice just for the headers.
    """
    lists = (rows if lists is None else lists).select("list_id").distinct()
    missing = {c: F.lit(None) for c in resolve.RESULT_COLUMNS if c not in rows.columns}
    rows = rows.withColumns(missing).join(export_fields(inp), "list_id")
    values = {c: F.col(c) for c in resolve.RESULT_COLUMNS}
    body = rows.select("list_id", F.lit(False).alias("is_header"), export.render_line_by_names(F.col("_fields"), values).alias("text"))
    headers = (
        lists.join(export_fields(inp), "list_id")
        .where(F.size("_fields") > 1)
        .select("list_id", F.lit(True).alias("is_header"), export.header_line(F.col("_fields")).alias("text"))
    )
    return headers.unionByName(body)


def export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid convert list's results as the text lines users read."""
    return export_rows(ListInputs.load(spark, folder))


def list_shortfall(inp: ListInputs, counts: DataFrame, lists: DataFrame) -> DataFrame:
    """``(list_id, nonblank, rows, shortfall)`` for each of ``lists``, given their ``(list_id, rows)``."""
    nonblank = _count(inp.lines, "nonblank")
    return (
        lists.select("list_id")
        .join(nonblank, "list_id", "left")
        .join(counts, "list_id", "left")
        .select(
            "list_id",
            F.coalesce("nonblank", F.lit(0)).alias("nonblank"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
        )
        .withColumn("shortfall", F.greatest(F.col("nonblank") - F.col("rows"), F.lit(0)))
    )


def write_keyed(df: DataFrame, path: str, key: list[str]) -> None:
    """Write ``df`` as Parquet clustered by ``key``: range-partitioned and sorted, so
    readers filtering on the key skip files by their min/max statistics and no
    single list lands in one task."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *key).sortWithinPartitions(*key).write.parquet(path)


def run_lookup_job(spark: SparkSession, folder: str, out: str, which: str = "convert") -> dict[str, str]:
    """Run one lookup job with all its write steps into the new folder ``out``.

    ``which`` is ``convert``, ``authors`` or ``expand``. Writes the quarantined
    lists, the result table clustered by list, one text folder per list (header
    first) and a per-list shortfall report. Returns the paths written.
    """
    inp = ListInputs.load(spark, folder)
    if which == "convert":
        rows, lists, key = convert_rows(inp), inp.convert_lists(), ["list_id", "id"]
    elif which == "authors":
        rows, lists, key = author_rows(inp), inp.author_lists(), ["list_id", "user_id"]
    elif which == "expand":
        rows, lists, key = expand_rows(inp), inp.expand_lists(), ["list_id", "id"]
    else:
        raise ValueError(f"unknown lookup job {which!r}")
    paths = {name: os.path.join(out, name) for name in ("quarantine", "rows", "text", "shortfall")}
    inp.quarantine().write.parquet(paths["quarantine"])
    write_keyed(rows, paths["rows"], key)
    written = spark.read.parquet(paths["rows"])
    export.write_text(printed_rows(inp, written), paths["text"], partition_by=["list_id"])
    list_shortfall(inp, _count(written, "rows"), lists).write.parquet(paths["shortfall"])
    return paths


def run_partition_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Run the partition job: quarantine, rows in one folder per kind, per-list counts, section-ordered text."""
    inp = ListInputs.load(spark, folder)
    rows = partition_rows(inp)
    paths = {name: os.path.join(out, name) for name in ("quarantine", "rows", "counts", "text")}
    inp.quarantine().where(F.col("command") == "partition").write.parquet(paths["quarantine"])
    rows.write.partitionBy("kind").parquet(paths["rows"])
    lists = inp.partition_lists().select("list_id")
    counts = classify.kind_counts(inp.lines.join(lists, "list_id", "left_semi"), GROUP)
    lists.join(counts, "list_id", "left").na.fill(0).write.parquet(paths["counts"])
    ordered = rows.select(
        "list_id", F.col("value").alias("text"), F.lit(False).alias("is_header"), classify.kind_rank("kind").alias("_rank"), "line_no"
    )
    export.write_text(ordered, paths["text"], partition_by=["list_id"], order=["_rank", "line_no"])
    return paths


def run_list_report_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the per-list status report as Parquet clustered by ``list_id``."""
    path = os.path.join(out, "list_report")
    write_keyed(list_report(ListInputs.load(spark, folder)), path, ["list_id"])
    return path


def unmatched_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """``(list_id, value)``: distinct non-empty values of each valid convert list that give no row."""
    inp = ListInputs.load(spark, folder)
    return unmatched_lines(inp).select("list_id", F.col("line").alias("value"))


def shortfall_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """``(list_id, nonblank, rows, shortfall)`` for every valid convert list: the warning each list's lookup prints."""
    inp = ListInputs.load(spark, folder)
    return list_shortfall(inp, convert_counts(inp).withColumnRenamed("n", "rows"), inp.convert_lists())
