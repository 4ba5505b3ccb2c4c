"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A table key of ordinary banding takes its own minhashes. Here two small collections
of partial keys are computed, and every pair of one from each gives a table key:
``2 * m`` partial keys of ``r`` minhashes make ``m * m`` tables of ``2 * r``, at about
the square root of the minhash work. Two documents of similarity ``s`` share a key
with probability ``(1 - (1 - s**r)**m)**2``, 99.8% at 0.8 and over 99.98% from 0.87
with the defaults.

Documents with equal sets are one class and only its smallest id is compared. The first
comparison is with the most central document of all its table buckets, the one with the
most matches over all tables: in a family of edited copies that is the text closest to
the original. The second compares the members of a bucket with its ``LEADERS`` most
central ones, in other components only and no pair twice. So every pair of a bucket of up
to ``LEADERS`` members is settled.

Larger buckets that share members form a family, and its most central text is the origin.
What sets a member apart from the origin is the symmetric difference of their sets. Two
linked members, of which one is not linked to the origin, always share some of it, so a
join on these shingles finds every link left in the family. How many must be shared
follows from the sizes. With the shingles of all members in one order, rarest first, two
linked members meet in the first one they share; that many of the most common ones need no
lookup, and a meeting counts only if enough shingles follow on both sides. This leaves
out what nearly all members have in common, and few pairs are compared in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idresolve.llm.linked import linked_groups
from idresolve.llm.stored import stored
from idresolve.llm.textarrays import shingle_sets, texts

COLLECTION = 10
ROWS = 3
LEADERS = 20
_BLOCK = 1 << 14


def _minhashes(items: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(items), _BLOCK):
        np.minimum(lowest, (items[i : i + _BLOCK] * factors[:, None] + shifts[:, None]).min(axis=1), out=lowest)
    return lowest


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    draw = np.random.Generator(np.random.PCG64(7))
    n = 2 * COLLECTION * ROWS
    factors = draw.integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)
    shifts = draw.integers(0, 2**64, n, dtype=np.uint64)
    weights = draw.integers(0, 2**64, ROWS, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        for first, end, data, offsets in texts(batch.column(1)):
            sizes = np.zeros(end - first, np.int64)
            sets = np.zeros((end - first, 2), np.uint64)
            partial_keys = np.zeros((end - first, 2 * COLLECTION), np.uint64)
            for i, items in enumerate(shingle_sets(data, offsets, size)):
                if len(items):
                    sizes[i] = len(items)
                    sets[i] = items.sum(), np.bitwise_xor.reduce(items * weights[0])
                    partial_keys[i] = (_minhashes(items, factors, shifts).reshape(-1, ROWS) * weights).sum(axis=1)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(partial_keys.view(np.int64).ravel()), 2 * COLLECTION)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array(sizes),
                    pa.array(sets[:, 0].view(np.int64)),
                    pa.array(sets[:, 1].view(np.int64)),
                    keys.cast(pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_a", "set_b", "keys"],
            )


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets share `percent` of their union."""
    for batch in batches:
        sets: list[list[np.ndarray]] = [[], []]
        for side in (0, 1):
            for _, _, data, offsets in texts(batch.column(2 + side)):
                sets[side] += shingle_sets(data, offsets, size)
        shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets, strict=True)], np.int64)
        total = np.array([len(a) + len(b) for a, b in zip(*sets, strict=True)], np.int64) - shared
        keep = pa.array(100 * shared >= percent * total)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["u", "v"])


def _differences(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """What sets each member ``v`` apart from its origin ``u``, and whether the two are linked.

    A linked partner that is not linked to the origin shares more than ``spare`` of these shingles.
    """
    for batch in batches:
        sets: list[list[np.ndarray]] = [[], []]
        for side in (0, 1):
            for _, _, data, offsets in texts(batch.column(2 + side)):
                sets[side] += shingle_sets(data, offsets, size)
        items = [np.setxor1d(a, b, assume_unique=True) for a, b in zip(*sets, strict=True)]
        origin, own, apart = (np.array([len(x) for x in y], np.int64) for y in (*sets, items))
        linked = 2 * 100 * apart <= (100 - percent) * (origin + own + apart)
        spare = ((100 + percent) * apart + (100 - percent) * (origin - own)) // (2 * (100 + percent))
        values = np.concatenate([np.zeros(0, np.uint64), *items]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(apart)), pa.int32()), pa.array(values))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(linked), pa.array(own), pa.array(spare), lists],
            ["u", "v", "linked", "own", "spare", "items"],
        )


def _pairs_by_difference(differences: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """``(u, v)``: members of a family in different components that share enough of what sets them apart."""
    placed = differences.join(component.select(F.col("node").alias("v"), "component"), "v", "left").select(
        F.col("u").alias("origin"), F.col("v").alias("id"), F.coalesce("component", "v").alias("component"),
        "linked", "own", "spare", F.size("items").alias("apart"), F.explode("items").alias("item"),
    )
    # shingles that no other text has take up no place among the shared ones
    spread = placed.groupBy("origin", "item").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    member = Window.partitionBy("id")
    looked_up = stored(
        placed.join(spread, ["origin", "item"])
        .withColumn("rank", F.row_number().over(member.orderBy("n", "item")))
        .withColumn("following", F.count(F.lit(1)).over(member) - F.col("rank"))
        .where("following >= spare")
        .drop("n", "rank", "spare")
    )
    partner = looked_up.select("origin", "item", *[F.col(c).alias(f"{c}_2") for c in ("id", "component", "linked", "own", "apart", "following")])
    sizes, apart = F.col("own") + F.col("own_2"), F.col("apart") + F.col("apart_2")
    alike = (100 + percent) * F.abs(F.col("apart") - F.col("apart_2")) <= (100 - percent) * sizes
    most = 1 + F.least("following", "following_2")
    enough = 2 * (100 + percent) * most >= (100 + percent) * apart - (100 - percent) * sizes
    open_pair = (F.col("id") > F.col("id_2")) & (F.col("component") != F.col("component_2")) & ~(F.col("linked") & F.col("linked_2"))
    met = looked_up.join(partner, ["origin", "item"]).where(open_pair & alike & enough)
    return met.select(F.col("id").alias("u"), F.col("id_2").alias("v")).distinct()


def _table_rows(classes: DataFrame) -> DataFrame:
    """``(id, n_shingles, bucket)`` for every table: all pairs of a left and a right partial key."""
    left, right = F.slice("keys", 1, COLLECTION), F.slice("keys", COLLECTION + 1, COLLECTION)
    pairs = F.flatten(F.transform(left, lambda a, i: F.transform(right, lambda b, j: F.xxhash64(i, j, a, b))))
    return classes.select("id", F.col("n_shingles").cast("int").alias("n_shingles"), F.explode(pairs).alias("bucket"))


def _pairs_with_leaders(placed: DataFrame, percent: int) -> DataFrame:
    """``(u, v)``: members ``v`` with the leaders ``u`` of their buckets that they may still be linked to.

    The leaders are the ``LEADERS`` most central members of a bucket. They travel as one
    short array a bucket, so that two documents that share many buckets do not meet
    in a row for each. Sets of too different sizes cannot share enough of their union.
    """
    order = Window.partitionBy("bucket").orderBy(F.desc("weight"), F.desc("id"))
    first = placed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEADERS)
    leaders = stored(first.groupBy("bucket").agg(F.collect_list(F.struct("weight", "id", "component", "n_shingles")).alias("leaders")))
    size = F.col("n_shingles")

    def open_to(x: Column) -> Column:
        ahead = (x["weight"] > F.col("weight")) | (x["weight"] == F.col("weight")) & (x["id"] > F.col("id"))
        alike = 100 * F.least(x["n_shingles"], size) >= percent * F.greatest(x["n_shingles"], size)
        return ahead & alike & (x["component"] != F.col("component"))

    met = placed.join(leaders, "bucket").select("id", F.transform(F.filter("leaders", open_to), lambda x: x["id"]).alias("us"))
    of_member = met.where(F.size("us") > 0).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("us"))).alias("us"))
    return of_member.select(F.explode("us").alias("u"), F.col("id").alias("v"))


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    A set holds the distinct runs of ``size`` words, A-Z lower-cased; a shorter text
    is one run, and a null or empty text has none and stays alone. Two documents are
    linked when their sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest id reachable over links. Ids are integers. Rows
    that repeat an id count as one document; a null id is never linked to others and
    keeps a null component.
    """
    sign = partial(_signatures, size=size)
    schema = "id long, n_shingles long, set_a long, set_b long, keys array<long>"
    signed = stored(docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(sign, schema))
    same_set = ["n_shingles", "set_a", "set_b"]
    usable = signed.where("n_shingles > 0 and id is not null")
    classes = stored(usable.groupBy(*same_set).agg(F.min("id").alias("id"), F.first("keys").alias("keys")))

    rows = _table_rows(classes)
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_member = Window.partitionBy("id")
    members = stored(rows.join(shared, "bucket").withColumn("weight", F.sum("n").over(of_member)))
    bodies = stored(
        docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).join(members.select("id").distinct(), "id")
    )
    check = partial(_confirm, size=size, percent=percent)

    def with_texts(pairs: DataFrame) -> DataFrame:
        left = bodies.select(F.col("id").alias("u"), F.col("text").alias("a"))
        right = bodies.select(F.col("id").alias("v"), F.col("text").alias("b"))
        # many members share a centre: this order moves its text once, not with each of them
        return pairs.join(right, "v").join(left, "u").select("u", "v", "a", "b")

    def links(pairs: DataFrame) -> DataFrame:
        return stored(with_texts(pairs).mapInArrow(check, "u long, v long"))

    centre = stored(members.groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("centre")))
    central = members.join(centre, "bucket").groupBy("id").agg(F.max("centre").alias("centre"))
    with_centre = stored(central.where("id != centre.id").select(F.col("centre.id").alias("u"), F.col("id").alias("v")))
    confirmed = [links(with_centre)]
    component = linked_groups(confirmed[0])
    placed = members.join(component.select(F.col("node").alias("id"), "component"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    confirmed.append(links(_pairs_with_leaders(placed, percent).join(with_centre, ["u", "v"], "left_anti")))
    component = linked_groups(reduce(DataFrame.unionByName, confirmed))

    large = members.where(F.col("n") > LEADERS).select("bucket", "id").join(centre, "bucket")
    ties = stored(large.where("id != centre.id").select(F.col("centre.id").alias("u"), F.col("id").alias("v")).distinct())
    if not ties.isEmpty():
        family = linked_groups(ties).select(F.col("node").alias("id"), F.col("component").alias("family"))
        known = family.join(members.groupBy("id").agg(F.max("weight").alias("weight")), "id").join(component.select(F.col("node").alias("id"), "component"), "id", "left")
        own = F.coalesce("component", "id")
        origins = known.groupBy("family").agg(
            F.max(F.struct("weight", "id")).alias("origin"), F.min(own).alias("low"), F.max(own).alias("high")
        )
        to_origin = family.join(origins.where("low != high"), "family").where("id != origin.id")
        pairs = to_origin.select(F.col("origin.id").alias("u"), F.col("id").alias("v"))
        schema = "u long, v long, linked boolean, own long, spare long, items array<long>"
        differences = stored(with_texts(pairs).mapInArrow(partial(_differences, size=size, percent=percent), schema))
        confirmed.append(differences.where("linked").select("u", "v"))
        confirmed.append(links(_pairs_by_difference(differences, component, percent)))
        component = linked_groups(reduce(DataFrame.unionByName, confirmed))

    of_class = classes.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id")
    )
    return signed.join(of_class, same_set, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
