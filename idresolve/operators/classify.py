"""Classifying lines into ids, guids and potential slugs, and picking a list's kind.

Classification looks at one line at a time, so it is a projection with no
shuffle. Counting and detection are one aggregation with map-side partial
counts, one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_nonblank, line_kind
from idresolve.functions.patterns import DEFAULT_KIND, DETECT_PREFERENCE, GUID_PATTERN, KINDS


def partition(lines: DataFrame, keep: Sequence[str] | None = None, guid_pattern: str = GUID_PATTERN) -> DataFrame:
    """Lines with their ``kind``; ``keep`` limits the result to those kinds (``None`` keeps all)."""
    out = lines.withColumn("kind", line_kind("line", guid_pattern))
    if keep is not None:
        out = out.where(F.col("kind").isin(*keep))
    return out


def kind_counts(lines: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group + (n_id, n_guid, n_slug)`` over non-empty lines; zeros are reported.

    With no group the result is exactly one row, even for no input. With a
    group, every group present in ``lines`` gets a row, even if all its lines
    are empty.
    """
    kind = line_kind("line")
    nonblank = is_nonblank("line")
    aggs = [F.count_if(nonblank & (kind == F.lit(k))).alias(f"n_{k}") for k in KINDS]
    if group:
        return lines.groupBy(*group).agg(*aggs)
    return lines.agg(*aggs)


def detected_kind(n_id: Column | str = "n_id", n_guid: Column | str = "n_guid", n_slug: Column | str = "n_slug") -> Column:
    """The most frequent kind from three counts; ties go guid, then id, then slug.

    All counts zero gives guid, the default kind.
    """
    counts = {
        "id": F.col(n_id) if isinstance(n_id, str) else n_id,
        "guid": F.col(n_guid) if isinstance(n_guid, str) else n_guid,
        "slug": F.col(n_slug) if isinstance(n_slug, str) else n_slug,
    }
    order = list(DETECT_PREFERENCE)
    expr = None
    for i, k in enumerate(order):
        beats_rest = F.lit(True)
        for other in order[i + 1 :]:
            beats_rest = beats_rest & (counts[k] >= counts[other])
        expr = F.when(beats_rest, F.lit(k)) if expr is None else expr.when(beats_rest, F.lit(k))
    zero = (counts["id"] + counts["guid"] + counts["slug"]) == 0
    return F.when(zero, F.lit(DEFAULT_KIND)).otherwise(expr.otherwise(F.lit(order[-1])))


def detect_kind(lines: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group + (kind)``: the kind a list most likely uses."""
    return kind_counts(lines, group).select(*group, detected_kind().alias("kind"))


def kind_rank(kind: Column | str = "kind") -> Column:
    """0 for ids, 1 for guids, 2 for slugs: the order sections are printed in."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    expr = None
    for i, k in enumerate(KINDS):
        expr = F.when(kind == k, F.lit(i)) if expr is None else expr.when(kind == k, F.lit(i))
    return expr
