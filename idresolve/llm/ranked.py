"""Ranked search over all documents by reading impact-sorted lists without random access.

Every term of a query has a list of the documents that hold it, highest contribution to
the score first. The lists are read from the top, all to the same depth. A document's
lower bound is what has been read of it; its upper bound adds the next unread value of
each list that it hasn't been seen in. Documents whose upper bound falls below the k-th
best lower bound are out, unseen ones included. Reading goes on until the two bounds of
all the others meet, so that membership, ties and scores are exact.

Documents stay where they are: each task builds the lists of its own documents and returns
its best ones for every query, and the best of these are the result. Only the counts behind
the weights are taken over all documents first. Queries are handled in blocks, so what
travels to the tasks is bounded. A term is known by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idresolve.llm.textarrays import texts, word_hashes

#: Queries handled in one pass over the documents.
BLOCK = 1000
#: Documents and list entries that a task indexes at a time.
SHARD_DOCS = 1 << 17
SHARD_ENTRIES = 1 << 22
#: Entries read from each list before the bounds are first compared.
FIRST_DEPTH = 256

# Terms are runs of ASCII letters and digits and of all bytes above ASCII.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# Weight of a term: floor(1000 * ln((2N + 2) / (2df + 1))); of tf occurrences in a document of
# length factor m: 10^9 * tf div (1000 * tf + 12 * m), with m = 75 + 25 * length / mean length.
SCALE = 1_000_000_000


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, the sorted hashes of all their terms, and each one's terms with repeats."""

    ids: list[int | None]
    terms: np.ndarray
    wanted: list[dict[int, int]]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Queries:
        hashes = []
        for _, _, data, offsets in texts(pa.array([text for _, text in rows], pa.string())):
            found, bounds = word_hashes(data, offsets, BETWEEN)
            hashes += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        return cls([i for i, _ in rows], terms, [dict(Counter(np.searchsorted(terms, h).tolist())) for h in hashes])


def _occurrences(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: terms in each text, and (text, query term, times) of the query terms."""
    for first, _, data, offsets in texts(column):
        hashes, bounds = word_hashes(data, offsets, BETWEEN)
        at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        hit = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
        text = np.searchsorted(bounds, hit, side="right") - 1
        pairs, times = np.unique(text * len(terms) + at[hit], return_counts=True)
        yield np.diff(bounds), first + pairs // max(len(terms), 1), pairs % max(len(terms), 1), times


def _statistics(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents holding each term; after the last term, documents with a term and the terms of all documents."""
    counts = np.zeros(len(terms) + 2, np.int64)
    for batch in batches:
        for lengths, _, term, _ in _occurrences(batch.column(0), terms):
            counts[:-2] += np.bincount(term, minlength=len(terms))
            counts[-2:] += np.count_nonzero(lengths), lengths.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["term", "n"])


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All documents that may be among the ``k`` best of at least ``floor``, with their exact scores.

    ``lists`` holds documents and values, highest value first.
    """
    lower, alive = np.zeros(n_docs, np.int64), np.ones(n_docs, bool)
    read, depth = 0, FIRST_DEPTH
    while True:
        for docs, values in lists:
            block = docs[read:depth]
            keep = alive[block]
            lower[block[keep]] += values[read:depth][keep]
        unread = [int(values[depth]) if depth < len(values) else 0 for _, values in lists]
        if n_docs > k:
            floor = max(floor, int(np.partition(lower, n_docs - k)[n_docs - k]))
        upper = lower + sum(unread)
        for (docs, _), following in zip(lists, unread, strict=True):
            if following:
                upper[docs[:depth]] -= following
        alive &= upper >= floor
        if np.array_equal(upper[alive], lower[alive]):
            found = np.flatnonzero(alive)
            return found, lower[found]
        read, depth = depth, 4 * depth


def _search(
    batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, docs: int, length: int, k: int
) -> Iterator[pa.RecordBatch]:
    floors = [1] * len(queries.ids)

    def best(ids: list[pa.Array], lengths: list[np.ndarray], entries: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names = pa.concat_arrays(ids)
        order = pc.fill_null(names, np.iinfo(np.int64).max).to_numpy()
        doc, term, times = (np.concatenate(x) for x in zip(*entries, strict=True))
        factor = 75 + 25 * np.concatenate(lengths) * docs // length
        value = SCALE * times // (1000 * times + 12 * factor[doc])
        by_value = np.lexsort((-value, term))
        doc, value = doc[by_value], value[by_value]
        bounds = np.searchsorted(term[by_value], np.arange(len(weights) + 1))
        out: list[tuple[np.ndarray, ...]] = []
        for number, wanted in enumerate(queries.wanted):
            spans = [(slice(bounds[t], bounds[t + 1]), n * int(weights[t])) for t, n in wanted.items()]
            lists = [(doc[span], factor * value[span]) for span, factor in spans if factor and span.start < span.stop]
            found, score = resolve(lists, len(names), k, floors[number])
            first = np.lexsort((order[found], -score))[:k]
            if len(first) == k:
                floors[number] = int(score[first[-1]])
            out.append((np.full(len(first), number), found[first], score[first]))
        number, found, score = (np.concatenate(x) for x in zip(*out, strict=True))
        item = pa.array(queries.ids, pa.int64()).take(pa.array(number))
        return pa.RecordBatch.from_arrays(
            [pa.array(number), item, names.take(pa.array(found)), pa.array(score)], ["query", "item_id", "doc_id", "score"]
        )

    ids, lengths, entries, held, kept = [], [], [], 0, 0
    for batch in batches:
        start = 0
        for n, doc, term, times in _occurrences(batch.column(1), queries.terms):
            ids.append(batch.column(0).slice(start, len(n)))
            lengths.append(n)
            entries.append((doc - start + held, term, times))
            start, held, kept = start + len(n), held + len(n), kept + len(doc)
            if held >= SHARD_DOCS or kept >= SHARD_ENTRIES:
                yield best(ids, lengths, entries)
                ids, lengths, entries, held, kept = [], [], [], 0, 0
    if held:
        yield best(ids, lengths, entries)


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    counted = docs.select("text").mapInArrow(partial(_statistics, terms=queries.terms), "term long, n long")
    counts = dict(counted.groupBy("term").agg(F.sum("n").alias("n")).collect())
    holding, length = counts.get(len(queries.terms), 0), counts.get(len(queries.terms) + 1, 0)
    weights = [math.floor(1000 * math.log((2 * holding + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(queries.terms))]
    search = partial(_search, queries=queries, weights=np.array(weights, np.int64), docs=holding, length=max(length, 1), k=k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = docs.mapInArrow(search, "query long, item_id long, id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("query")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest scores for each item.

    Equal scores are ranked by id, a null id last. Only A-Z are lower-cased. Documents that
    share no term with an item are never returned, so an item without terms gives no row, nor
    do empty tables. Rows that repeat an item or a document id are ranked each by itself.
    """
    keyed = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    rows = items.select(F.col(f"`{item_id}`").cast("long"), F.col(f"`{text}`")).toLocalIterator()
    blocks = iter(lambda: [tuple(row) for row in islice(rows, BLOCK)], [])
    found = [_search_block(keyed, Queries.of(block), k) for block in blocks]
    none = docs.sparkSession.createDataFrame([], "item_id long, id long, score long, rank int")
    return reduce(DataFrame.unionByName, found, none).select("item_id", "rank", F.col("id").alias("doc_id"), "score")
