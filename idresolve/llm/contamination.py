"""Benchmark items inside documents, by size-partitioned MinHash containment.

An item is short and a document may be long, so their similarity says little; what
counts is the share of the item's five-word shingles that the document holds. Items are
partitioned by size. The sketch of an item is the lowest hashes of its shingles, one more
than the items of its partition may miss: a document that contains enough of the item
therefore holds at least one of them, and larger items of a partition need more hits.
Candidates are confirmed on all shingles. Only built-in expressions are used.

Words are runs of letters and digits in lower case. Items with fewer than five words have
no shingle and match nothing, as do null and empty texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import stored

SHINGLE = 5


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, repeats included."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    # the array goes through a one-element array to be computed once, not once per shingle
    runs = F.transform(
        F.array(hashed),
        lambda h: F.when(
            F.size(h) >= SHINGLE,
            F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)])),
        ),
    )
    return F.coalesce(F.get(runs, F.lit(0)), F.array().cast("array<long>"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc, doc_id, item_id, n_shingles, n_shared, containment)`` for items with ``percent`` of their shingles in a document.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``. ``doc`` is
    ``document_key`` of the row, which also tells rows with a null or repeated id apart;
    equal rows of either input are reported once.
    """
    sized = items.select("item_id", F.array_distinct(shingles(F.col("text"))).alias("own")).where(F.size("own") > 0)
    sized = sized.select("item_id", "own", F.size("own").alias("n"), F.xxhash64("item_id", "own").alias("item"))
    sized = stored(sized.dropDuplicates(["item"]))
    # partition p holds the sizes from 2**p to 2**(p+1) - 1
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    length = F.least("n", F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    needed = length - F.floor(F.col("n") * (100 - percent) / 100)
    sketches = stored(
        sized.select("item", needed.alias("needed"), F.explode(F.slice(F.array_sort("own"), F.lit(1), length)).alias("shingle"))
    )
    found = docs.select(document_key().alias("doc"), F.explode(shingles(F.col("text"))).alias("shingle")).join(sketches, "shingle")
    candidates = stored(
        found.groupBy("doc", "item").agg(F.count_distinct("shingle").alias("hits"), F.first("needed").alias("needed"))
        .where("hits >= needed")
        .select("doc", "item")
    )
    texts = docs.select(document_key().alias("doc"), "doc_id", "text").join(candidates.select("doc").distinct(), "doc")
    whole = texts.dropDuplicates(["doc"]).select("doc", "doc_id", F.array_distinct(shingles(F.col("text"))).alias("all"))
    shared = F.size(F.array_intersect("own", "all"))
    pairs = candidates.join(sized, "item").join(whole, "doc").withColumn("n_shared", shared)
    return pairs.where(100 * F.col("n_shared") >= percent * F.col("n")).select(
        "doc", "doc_id", "item_id", F.col("n").alias("n_shingles"), "n_shared", (F.col("n_shared") / F.col("n")).alias("containment")
    )


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")
