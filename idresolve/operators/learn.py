"""A learned identifier-kind classifier, trained on lines whose kind is known.

The fixed rules (``functions.expressions.line_kind``) read a line by its exact
shape. This model learns the same three kinds from character statistics of
lines whose kind is certain: lines of lists that declare ``id``, ``guid`` or
``slug`` and that actually name an add-on of that kind in the catalog. Its use
is to classify lines of ``auto`` lists that the rules get wrong, such as
slightly malformed guids.

Features are built-in column expressions; training is Spark ML's multinomial
logistic regression, which aggregates gradients across the cluster, so
neither the lines nor the model pass through one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live, line_kind, lookup_key
from idresolve.functions.patterns import KINDS, TOMBSTONE_PREFIX
from idresolve.operators.catalog import addon_keys
from idresolve.sources.tables import Catalog

FEATURES = [
    "f_len",
    "f_log_len",
    "f_digits",
    "f_hex",
    "f_alpha",
    "f_upper",
    "f_at",
    "f_brace_open",
    "f_brace_close",
    "f_dash",
    "f_dot",
    "f_underscore",
    "f_space",
    "f_common",
    "f_first_brace",
    "f_last_brace",
    "f_first_at",
    "f_taken_over",
]


def _count(line: Column, pattern: str) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, pattern, ""))


def with_features(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add the character statistics the model reads, as numeric columns."""
    line = F.col(column)
    n = F.greatest(F.length(line), F.lit(1)).cast("double")

    def frac(pattern: str) -> Column:
        return (_count(line, pattern) / n).cast("double")

    return lines.select(
        "*",
        F.length(line).cast("double").alias("f_len"),
        F.log1p(F.length(line).cast("double")).alias("f_log_len"),
        frac("[0-9]").alias("f_digits"),
        frac("[0-9A-Fa-f]").alias("f_hex"),
        frac("[A-Za-z]").alias("f_alpha"),
        frac("[A-Z]").alias("f_upper"),
        _count(line, "@").cast("double").alias("f_at"),
        _count(line, "\\{").cast("double").alias("f_brace_open"),
        _count(line, "\\}").cast("double").alias("f_brace_close"),
        _count(line, "-").cast("double").alias("f_dash"),
        _count(line, "\\.").cast("double").alias("f_dot"),
        _count(line, "_").cast("double").alias("f_underscore"),
        _count(line, "\\s").cast("double").alias("f_space"),
        frac("[0-9A-Za-z@{}\\-._\\s]").alias("f_common"),
        line.startswith("{").cast("double").alias("f_first_brace"),
        line.endswith("}").cast("double").alias("f_last_brace"),
        line.startswith("@").cast("double").alias("f_first_at"),
        line.startswith(TOMBSTONE_PREFIX).cast("double").alias("f_taken_over"),
    )


def labelled_lines(lists: DataFrame, lines: DataFrame, cat: Catalog, live_only: bool = True) -> DataFrame:
    """``(list_id, line_no, line, kind)`` for lines whose kind is certain.

    A line counts when its list declares ``id``, ``guid`` or ``slug`` and the
    line names an existing add-on when read as that kind, by default a live one.
    """
    declared = lists.where(F.col("kind").isin(*KINDS)).select("list_id", "kind")
    keyed = lines.join(declared, "list_id").withColumn("key", lookup_key(F.col("kind"), "line"))
    addons = cat.addons.where(is_live("guid")) if live_only else cat.addons
    index = addon_keys(addons, KINDS).select("kind", "key")
    return keyed.join(index, ["kind", "key"], "left_semi").select("list_id", "line_no", "line", "kind")


def split(labelled: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / held-out split by a hash of the value, so that the parts share none (``test_share`` percent held out)."""
    bucket = F.pmod(F.xxhash64("line"), F.lit(100))
    return labelled.where(bucket >= test_share), labelled.where(bucket < test_share)


def kind_label(kind: Column | str = "kind") -> Column:
    """Numeric label of a kind: 0 for id, 1 for guid, 2 for slug."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    return F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind).cast("double") - F.lit(1.0)


def train(labelled: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Fit the classifier on ``(line, kind)`` rows."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, family="multinomial", regParam=1e-4)
    data = with_features(labelled).withColumn("label", kind_label("kind"))
    return Pipeline(stages=[assembler, lr]).fit(data)


def predict(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """``lines`` plus ``predicted``: the kind the model reads each ``line`` as."""
    scored = model.transform(with_features(lines))
    label = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("prediction").cast("int") + 1)
    return scored.select(*lines.columns, label.alias("predicted"))


def evaluate(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """Per true kind on held-out lines: count, and how many the model and the fixed rules get right."""
    scored = predict(model, held_out).withColumn("rules", line_kind("line"))
    return scored.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted") == F.col("kind")).alias("learned_correct"),
        F.count_if(F.col("rules") == F.col("kind")).alias("rules_correct"),
    )
