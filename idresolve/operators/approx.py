"""Approximate summaries of the submitted lines, for when exact counts cost too much.

All of them are single aggregations with mergeable state of a fixed size per
group (sketches, quantile summaries, frequent-item counters), so the bulk list
costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_nonblank


def distinct_values_per_list(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(list_id, est_distinct)`` from one HyperLogLog sketch of the non-empty values per list."""
    return (
        lines.where(is_nonblank("line"))
        .groupBy("list_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("line", lg_k)).cast("double").alias("est_distinct"))
    )


def list_size_quantiles(unique_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row ``(p50, p90, p99, max_size)`` over the non-empty line counts of the lists present.

    Quantiles come from ``percentile_approx``, whose rank error is at most
    ``1 / accuracy`` of the number of lists; the maximum is exact.
    """
    sizes = unique_lines.groupBy("list_id").agg(F.count_if(is_nonblank("line")).alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(q.alias("_q"), F.max("size").alias("max_size")).select(
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
        F.col("max_size").cast("bigint").alias("max_size"),
    )


def heavy_values(values: DataFrame, share: float = 0.001, floor_share: float = 0.0005) -> DataFrame:
    """``(value, est_count)`` for values making up at least ``share`` of all rows.

    A frequent-items pass with support ``floor_share`` yields at most
    ``1 / floor_share`` candidates, a superset of every value above that
    support. Only those candidates are counted, via a join against a table whose
    size that bound proves small. Values below ``floor_share`` never appear;
    values between the two shares may, as the cut sits halfway between them.
    """
    total = values.agg(F.count(F.lit(1)).alias("n")).scalar()
    candidates = values.stat.freqItems(["value"], floor_share).select(F.explode("value_freqItems").alias("value"))
    counted = values.join(F.broadcast(candidates), "value", "left_semi").groupBy("value").agg(
        F.count(F.lit(1)).cast("double").alias("est_count")
    )
    cut = (share + floor_share) / 2
    return counted.where(F.col("est_count") >= total * F.lit(cut))
