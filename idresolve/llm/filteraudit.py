"""What each document filter removes, whatever the order the filters are applied in.

One pass over the UTF-8 bytes of a text measures all that the filters need. A table gives
for every state (outside or inside a word) and byte what the byte does: begin a word, be a
capital, start a code point, be a symbol. The words it finds go into a hash table in which
a word only counts as seen if its bytes equal the stored ones, so distinct words are exact.

Filters are single letters. A document is then no more than the set of filters it fails, and
all orders are worked out on the counts of these sets, not on the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and
from idresolve.llm.textarrays import BYTE_VALUES, SPACE, prefix_sums, run_hashes, texts

BEGIN, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8
SYMBOLS = b"#$%&*|"


def _actions() -> np.ndarray:
    """What each byte does, first outside and then inside a word."""
    byte = np.arange(256)
    same = np.where((byte >= ord("A")) & (byte <= ord("Z")), CAPITAL, 0)
    same |= np.where(byte & 0xC0 != 0x80, POINT, 0) | np.where(np.isin(byte, list(SYMBOLS)), SYMBOL, 0)
    return np.concatenate([same | np.where(SPACE, 0, BEGIN), same]).astype(np.uint8)


ACTIONS = _actions()


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the runs of equal length that start at ``a`` and ``b`` hold the same bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    same = np.ones(len(a), bool)
    for i in np.flatnonzero(length > 64).tolist():
        same[i] = np.array_equal(data[a[i] : a[i] + length[i]], data[b[i] : b[i] + length[i]])
    left, at = np.flatnonzero(length <= 64), 0
    while len(left):
        unused = np.uint64(8) * np.maximum(at + 8 - length[left], 0).astype(np.uint64)
        equal = (eights[a[left] + at] ^ eights[b[left] + at]) << unused == 0
        same[left[~equal]] = False
        at += 8
        left = left[equal & (length[left] > at)]
    return same


def first_of_their_kind(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks one of each text's equal words, found by inserting all into a table with open addresses."""
    hashes = run_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    length = ends - starts
    size = 1 << max(int(2 * len(starts)).bit_length(), 4)
    table = np.full(size, -1)
    slot = (hashes >> np.uint64(8)).astype(np.int64) & (size - 1)
    first, pending = np.zeros(len(starts), bool), np.arange(len(starts))
    while len(pending):
        at = slot[pending]
        free = table[at] < 0
        table[at[free]] = pending[free]
        owner = table[at]
        done = owner == pending
        first[pending[done]] = True
        alike = np.flatnonzero(~done & (hashes[owner] == hashes[pending]) & (text[owner] == text[pending]) & (length[owner] == length[pending]))
        word, stored = pending[alike], owner[alike]
        done[alike] = _same_bytes(data, starts[word], starts[stored], length[word])
        pending = pending[~done]
        slot[pending] = (slot[pending] + 1) & (size - 1)
    return first


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in texts(batch.column(1)):
            inside = ~SPACE[data]
            state = np.append(False, inside[:-1])[: len(data)]
            state[offsets[:-1][offsets[:-1] < len(data)]] = False
            action = ACTIONS[state * np.int16(256) + data]
            starts = np.flatnonzero(action & BEGIN)
            following = np.append(inside[1:], False)[: len(data)]
            following[offsets[1:][offsets[1:] > 0] - 1] = False
            ends = np.flatnonzero(inside & ~following) + 1
            bounds = np.searchsorted(starts, offsets)
            text = np.repeat(np.arange(end - start), np.diff(bounds))
            distinct = np.bincount(text[first_of_their_kind(data, starts, ends, text)], minlength=end - start)

            def count(flag: int) -> np.ndarray:
                return np.diff(np.searchsorted(np.flatnonzero(action & flag), offsets))

            columns = [np.diff(bounds), distinct, count(CAPITAL), count(POINT), count(SYMBOL)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), *[pa.array(x, pa.int64()) for x in columns]],
                ["row", "words", "distinct_words", "capitals", "code_points", "symbols"],
            )


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row's ``words``, ``distinct_words``, ``capitals`` (A-Z), ``code_points``, ``symbols`` and ``digest``.

    ``row`` is a struct of the other input columns. Words are runs without ASCII white space and
    keep their case, ``symbols`` counts # $ % & * |, and ``digest`` is equal for equal texts only.
    A null text counts as an empty one, which has zeros throughout.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.struct(*others).alias("row"), F.unhex(F.sha2(body, 256)).alias("digest")).alias("row"), body.alias("text"))
    counts = "words long, distinct_words long, capitals long, code_points long, symbols long"
    measured = rows.mapInArrow(_measure, row_and(rows, counts))
    return measured.select("row.row", "row.digest", "words", "distinct_words", "capitals", "code_points", "symbols")


def failing(filters: dict[str, Column]) -> Column:
    """The letters of the filters whose condition holds, as one string."""
    return F.concat(*[F.when(condition, letter).otherwise("") for letter, condition in filters.items()])


def failing_sets(judged: DataFrame, copies: str) -> DataFrame:
    """``(part, fails, good, toxic, n)``: how many documents of a part fail just the filters ``fails``.

    ``judged`` holds ``part``, ``id``, ``digest``, ``fails`` and the flags ``good`` and ``toxic``.
    The filter ``copies`` is added here: it fails every document but one, that of the smallest id
    (null before all others), of those with the same digest. Of rows that repeat an id one counts as first.
    """
    cell = ["part", "fails", "good", "toxic"]
    first = judged.groupBy("digest").agg(F.min(F.struct("id", *cell)).alias("first")).select("first.*")
    as_copy = F.concat("fails", F.lit(copies)).alias("fails")

    def cells(rows: DataFrame, fails: Column, sign: int) -> DataFrame:
        return rows.groupBy(*cell).agg((sign * F.count(F.lit(1))).alias("n")).select("part", fails, "good", "toxic", "n")

    # all count as copies but for the first of each text
    parts = cells(judged, as_copy, 1).unionByName(cells(first, as_copy, -1)).unionByName(cells(first, F.col("fails"), 1))
    return parts.groupBy(*cell).agg(F.sum("n").alias("n"))


def audit_orders(sets: DataFrame, letters: str) -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``.

    One row for every part, order of the filters ``letters`` and step in it, whose filter is the
    order's letter there. ``sets`` comes from ``failing_sets``; parts without documents don't appear.
    ``shapley`` sums a filter's removals over all orders.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("fails", letter)
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    passed = F.expr("translate(earlier, fails, '') = earlier")
    removed = F.col("here") & F.col("passed")
    n_orders = F.size(orders)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        steps.select("*", letter.alias("letter"), fails.alias("here"), earlier.alias("earlier"))
        .withColumn("passed", passed)
        .groupBy("part", "filter_order", "step")
        .agg(
            total(F.col("passed") & ~F.col("here")).alias("kept"),
            total(removed).alias("removed"),
            total(F.col("here") & ~F.col("passed")).alias("redundant"),
            total(F.col("fails") == F.col("letter")).alias("unique_fails"),
            total(removed & F.col("good")).alias("good_lost"),
            total(removed & F.col("toxic")).alias("toxic_lost"),
            # each of the filters that a document fails removes it in an equal share of the orders
            F.sum(F.when(F.col("here"), (F.col("n") * n_orders / F.length("fails")).cast("long")).otherwise(0)).alias("shapley"),
        )
    )
