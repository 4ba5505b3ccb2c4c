"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times it should enter the mix. Among all rates
that meet the token targets, entropy balancing takes those closest to leaving everything
as it is. Their form is ``exp`` of a sum of multipliers, one for each constraint, found by
Newton steps on the convex dual. Documents under the same constraints share a rate, so
the steps run over their totals. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and, stored
from idresolve.operators.ordering import with_position

MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
#: Documents whose rounding is settled together.
GROUP = 2000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame) -> DataFrame:
    """``target`` for each source (``source``, ``source_size``): shares by weight, capped at ``MOST_COPIES`` sizes.

    Sources in the order of their names, null last, weigh ``WEIGHTS`` in turn. What a
    capped source leaves over goes to the others by weight, which raises the common
    level of words for each unit of weight until no source is above its cap.
    """
    placed = with_position(sources, F.asc_nulls_last("source"), name="place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    placed = stored(placed.withColumn("weight", weight).withColumn("cap", MOST_COPIES * F.col("source_size")).drop("place"))
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        free = F.col("cap") > F.col("weight") * F.lit(level)
        fixed, weights = placed.agg(F.sum(F.when(~free, F.col("cap"))), F.sum(F.when(free, F.col("weight")))).first()
        before, level = level, (total - (fixed or 0)) / weights if weights else level
    return placed.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level))).drop("cap", "weight")


def balanced_rates(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-6) -> DataFrame:
    """``cells`` (one row for each combination of the constrained columns, and its ``size``) plus ``rate``.

    ``targets`` maps a column to its wanted sizes ``(value, target)``. Newton steps on one
    column's multipliers after another, each separable by value, until all are met.
    """
    now = cells.withColumn("log_rate", F.lit(0.0))
    for step in range(100):
        worst = 0.0
        for column, wanted in targets.items():
            mass = now.groupBy(F.col(column).alias("value")).agg(F.sum(F.col("size") * F.exp("log_rate")).alias("mass"))
            gap = stored(
                mass.join(wanted.select(F.col("value").alias("wanted"), "target"), F.col("value").eqNullSafe(F.col("wanted")))
                .where("mass > 0")
                .select("value", (F.col("target") / F.col("mass") - 1).alias("gap"))
            )
            worst = max(worst, gap.agg(F.max(F.abs("gap"))).first()[0] or 0.0)
            change = F.coalesce(F.least(F.col("gap"), F.lit(2.0)), F.lit(0.0))
            now = now.join(gap, F.col(column).eqNullSafe(F.col("value")), "left")
            now = stored(now.withColumn("log_rate", F.col("log_rate") + change).drop("value", "gap"))
        if worst < tolerance:
            return now.withColumn("rate", F.exp("log_rate")).drop("log_rate")
    raise ValueError(f"no rates meet these targets: still off by {worst:.2%} after {step + 1} steps")


def _round_rates(group: pa.Table) -> pa.Table:
    """Whole copies, longest documents first, so that the shorter ones make up for what is missing."""
    size, rate = group["size"].to_numpy(), group["rate"].to_numpy()
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i in np.lexsort((group["tie"].to_numpy(), -size)).tolist():
        owed += rate[i] * size[i]
        copies[i] = min(max(round(owed / size[i]), 0), MOST_COPIES) if size[i] else 1
        owed -= copies[i] * size[i]
    return group.select(["row", "size", "source_size", "target"]).append_column("copies", pa.array(copies))


def mix_sources(docs: DataFrame, size: Column | None = None, source: str = "source") -> DataFrame:
    """``row`` (a struct of all input columns), ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3).

    ``size`` is by default the number of words of the column ``text``. Where only keys and sizes
    are passed, no text is moved. Null texts have size 0; texts without words enter once and
    weigh nothing. A null source is a source of its own, after all others. The same input
    gives the same copies, whatever its order.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), (word_count(F.col("text")) if size is None else size).alias("size"))
    totals = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    targets = capped_targets(totals.select("source", "source_size"))
    rates = balanced_rates(
        totals.select("source", F.col("source_size").alias("size")), {"source": targets.select(F.col("source").alias("value"), "target")}
    )
    plan = targets.join(rates.select(F.col("source").alias("s"), "rate"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = plan.join(totals.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = stored(plan.withColumnRenamed("source", "of"))
    tied = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("tie", F.xxhash64("row"))
    grouped = tied.withColumn("part", F.pmod("tie", F.ceil(F.col("n") / GROUP)))
    schema = row_and(rows, "size long, source_size long, target double, copies long")
    return grouped.drop("of", "n").groupBy("source", "part").applyInArrow(_round_rates, schema)
