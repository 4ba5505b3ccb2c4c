"""Reports over the submitted lines: classification, counts, validation and exports.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Classification needs no catalog and no shuffle beyond the
deduplication of repeated deliveries.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_nonblank, lookup_key, line_kind, utc_day
from idresolve.operators import approx, audit, classify, export, learn
from idresolve.operators.lines import nonblank_lines, unique_lines
from idresolve.operators.ordering import with_position
from idresolve.plans.lookups import convert_by_guid
from idresolve.sources.tables import load_catalog, load_lines, load_lists


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return nonblank_lines(load_lines(spark, folder)).select("list_id", "line_no", "line")


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not the empty string, one per list line; white space and '0' kept."""
    return _lines(spark, folder)


def partition_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty line with its kind: id, guid or slug."""
    return classify.partition(_lines(spark, folder)).select("list_id", "line_no", F.col("line").alias("value"), "kind")


def partition_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines classified as ids or guids; slugs left out."""
    return (
        classify.partition(_lines(spark, folder), keep=["id", "guid"])
        .select("list_id", "line_no", F.col("line").alias("value"), "kind")
    )


def ordered_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lines numbered in section order: ids, then guids, then slugs, each by list and line."""
    parts = classify.partition(_lines(spark, folder)).withColumn("_rank", classify.kind_rank("kind"))
    numbered = with_position(parts, "_rank", "list_id", "line_no")
    return numbered.select("list_id", "line_no", F.col("line").alias("value"), "kind", "pos")


def kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how many non-empty lines are ids, guids and potential slugs."""
    return classify.kind_counts(_lines(spark, folder))


def kind_counts_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per list present in the lines: ids, guids and potential slugs, zeros included."""
    return classify.kind_counts(unique_lines(load_lines(spark, folder), ["line"]), ["list_id"])


def detect_kind(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the kind the whole input most likely uses."""
    return classify.detect_kind(_lines(spark, folder))


def detect_kind_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per list present in the lines: the kind it most likely uses."""
    return classify.detect_kind(unique_lines(load_lines(spark, folder), ["line"]), ["list_id"])


def invalid_numeric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of id and user-id lists that can name no id, with the reason."""
    lists = load_lists(spark, folder).where(F.col("kind").isin("id", "user_id")).select("list_id")
    lines = _lines(spark, folder).join(lists, "list_id", "left_semi")
    return audit.invalid_numeric_lines(lines)


def validate_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Lists with settings no lookup accepts, with the reason."""
    return audit.validate_lists(load_lists(spark, folder))


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per list: lines, how many arrived over an hour after submission, and the largest delay."""
    lines = unique_lines(load_lines(spark, folder), ["loaded_at"])
    return audit.late_lines(load_lists(spark, folder), lines)


def lookups_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: lines, non-empty lines and lines naming a live add-on by their own kind.

    Lines are first counted per day and distinct value, so a value sent
    thousands of times meets the catalog once per day.
    """
    lines = unique_lines(load_lines(spark, folder), ["line", "loaded_at"])
    per_value = lines.groupBy(utc_day("loaded_at").alias("day"), "line").agg(F.count(F.lit(1)).alias("_n"))
    cat = load_catalog(spark, folder)
    index = audit.live_key_index(cat.addons).select("kind", "key").distinct().withColumn("_hit", F.lit(True))
    keyed = per_value.withColumn("kind", line_kind("line")).withColumn("key", lookup_key(F.col("kind"), "line"))
    hit = keyed.join(index, ["kind", "key"], "left")
    nonblank = is_nonblank("line")
    return hit.groupBy("day").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(nonblank, F.col("_n")).otherwise(0)).alias("nonblank"),
        F.sum(F.when(nonblank & F.col("_hit").isNotNull(), F.col("_n")).otherwise(0)).alias("matched"),
    )


def top_requested_addons(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` live add-ons named most often across all lines, ranked, ties to the smaller id.

    Lines are first counted per distinct value (map-side partial counts fold the
    popular ones), then the value counts are joined to the catalog keys.
    """
    cat = load_catalog(spark, folder)
    counts = _lines(spark, folder).groupBy("line").agg(F.count(F.lit(1)).alias("_n"))
    named = audit.name_by_own_kind(counts, cat.addons)
    requests = named.groupBy("id").agg(F.sum("_n").alias("requests"))
    live = cat.addons.select("id", "guid", "slug")
    # a top-k: each task keeps its own k best, then k of those are kept
    top = requests.orderBy(F.col("requests").desc(), F.col("id").asc()).limit(k)
    order = Window.orderBy(F.col("requests").desc(), F.col("id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.join(live, "id").select("id", "guid", "slug", "requests", "rank")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The guid lookup as comma-joined escaped text: a header, then one line per row."""
    return export.text_lines(convert_by_guid(spark, folder), ["id", "guid", "slug", "user_id"])


def export_single(spark: SparkSession, folder: str) -> DataFrame:
    """The slug column of the guid lookup as raw lines: no header, no escaping."""
    return export.text_lines(convert_by_guid(spark, folder), ["slug"]).select("text")


def export_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lines as ``(kind, value)``, to be written as one text folder per kind."""
    return classify.partition(_lines(spark, folder)).select("kind", F.col("line").alias("value"))


def write_by_kind(lines: DataFrame, path: str) -> None:
    """Write ``(kind, value)`` lines as one text folder per kind under ``path``."""
    lines.select("kind", F.col("value").alias("text")).write.partitionBy("kind").text(path)


def approx_distinct_values_per_list(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty values per list, from one sketch per list."""
    return approx.distinct_values_per_list(load_lines(spark, folder))


def approx_top_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Values making up at least 0.1% of non-empty lines, found without counting every value."""
    values = load_lines(spark, folder).where(is_nonblank("line")).select(F.col("line").alias("value"))
    return approx.heavy_values(values)


def list_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-empty lines per list, and the exact maximum."""
    return approx.list_size_quantiles(unique_lines(load_lines(spark, folder), ["line"]))


def learned_kind_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the kind classifier on lines of known kind; per kind, held-out hits of the model and of the rules.

    Lines of lists declaring id, guid or slug that name an add-on of that kind
    are the labelled set; a hash of the value holds a fifth of them out.
    With no labelled line there is nothing to learn and no row.
    """
    cat = load_catalog(spark, folder)
    labelled = learn.labelled_lines(load_lists(spark, folder), _lines(spark, folder), cat)
    train_rows, held_out = learn.split(labelled)
    if train_rows.isEmpty():
        return spark.createDataFrame([], "kind string, n_test bigint, learned_correct bigint, rules_correct bigint")
    model = learn.train(train_rows)
    return learn.evaluate(model, held_out)


def _auto_kind_model(spark: SparkSession, folder: str) -> tuple[PipelineModel | None, DataFrame, DataFrame]:
    """A classifier of four fifths of the example values, the other fifth, and the lines of the auto lists."""
    lists = audit.list_problems(load_lists(spark, folder)).where((F.col("command") == "convert") & F.col("reason").isNull())
    lines = _lines(spark, folder)
    examples = learn.labelled_lines(lists, lines, load_catalog(spark, folder), live_only=False).select("line", "kind").distinct()
    train_rows, held_out = learn.split(examples)
    auto = lines.join(lists.where("kind = 'auto'").select("list_id"), "list_id", "left_semi").select("list_id", "line_no", "line")
    return (None if train_rows.isEmpty() else learn.train(train_rows)), held_out, auto


def _with_kind(model: PipelineModel | None, lines: DataFrame) -> DataFrame:
    if model is None:
        return lines.withColumn("kind", line_kind("line"))
    return learn.predict(model, lines).withColumnRenamed("predicted", "kind")


def learned_auto_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the valid auto lists with the kind that the learned classifier reads it as.

    The classifier learns from the distinct values of valid lists that declare a
    kind and that name an add-on, taken over or not. With nothing to learn from,
    lines get their kind by the fixed rules.
    """
    model, _, auto = _auto_kind_model(spark, folder)
    return _with_kind(model, auto)


def run_learned_auto_kinds(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write the labelled lines, the model that labelled them and its accuracy on held-out values.

    Lists that arrive later can be labelled with the saved model: load it with
    ``PipelineModel.load`` and pass it to ``learn.predict``.
    """
    paths = {name: os.path.join(out, name) for name in ("lines", "model", "accuracy")}
    model, held_out, auto = _auto_kind_model(spark, folder)
    _with_kind(model, auto).write.parquet(paths["lines"])
    if model is not None:
        model.save(paths["model"])
        learn.evaluate(model, held_out).write.parquet(paths["accuracy"])
    return paths
