"""From raw documents to a training mix.

Each stage takes the documents that the stage before it kept and returns those that it
keeps; the last returns the mix. Tables other than the documents (labels, benchmark
items) are read from the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.llm.contamination import contained_items
from idresolve.llm.mixing import mix_sources, word_count
from idresolve.llm.neardups import near_duplicate_classes
from idresolve.llm.queries import table
from idresolve.llm.repeats import remove_repeats
from idresolve.llm.stored import stored
from idresolve.llm.toxicity import learn_toxicity, score_toxicity


def columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever they are named."""
    return [F.col(f"`{name}`") for name in docs.columns]


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.7 by a model of the folder's labels."""
    model = learn_toxicity(docs, table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("score < 0.7").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents with a null id stay; rows that repeat an id stay or go together.
    """
    classes = near_duplicate_classes(docs, size=5, percent=80)
    copies = classes.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(columns(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less every passage of 50 words that also stands elsewhere."""
    kept = remove_repeats(docs, threshold=50, unit="word")
    text = F.col("kept").cast("string")
    parts = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in parts:
        parts["n_chars"] = F.when(F.col("n_removed") > 0, F.length(text).cast("long")).otherwise(parts["n_chars"])
    return kept.select([parts[c].alias(c) for c in docs.columns])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = contained_items(docs, table(spark, folder, "benchmark")).select(F.col("doc").alias("_leak")).distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["_leak"], "left_anti")


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: every document as often as its source's weight asks for.

    A last column numbers the copies; it is named ``copy``, or ``_copy`` if there is one already.
    Rows equal in all columns are taken equally often.
    """
    number = "copy"
    while number in docs.columns:
        number = f"_{number}"
    key = F.xxhash64(*columns(docs))
    sizes = docs.select(key.alias("key"), "source", word_count(F.col("text")).alias("size"))
    taken = mix_sources(sizes, F.col("size")).groupBy("row.key").agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.struct(*columns(docs)).alias("row"), key.alias("key")).join(taken.where("copies > 0"), "key")
    each = keyed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("number"))
    return each.select([F.col(f"row.`{c}`").alias(c) for c in docs.columns] + [F.col("number").alias(number)])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("source_mix", mixed_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the folder's documents, each result written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
