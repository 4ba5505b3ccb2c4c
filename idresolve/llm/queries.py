"""The text-preparation operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idresolve.llm.contamination import contained_items
from idresolve.llm.filteraudit import audit_orders, failing, failing_sets, measure_texts
from idresolve.llm.languages import identify_languages, learn_languages
from idresolve.llm.maxent import score_texts
from idresolve.llm.mixing import mix_sources, word_count
from idresolve.llm.neardups import near_duplicate_classes
from idresolve.llm.neighbours import nearest
from idresolve.llm.ranked import rank_documents
from idresolve.llm.repeats import remove_repeats
from idresolve.llm.tokencounts import count_tokens
from idresolve.llm.toxicity import learn_toxicity, score_toxicity
from idresolve.llm.urlrules import judge_urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 400-byte passages that occur more than once are gone.

    ``kept_sha256`` is the digest of exactly the bytes left. ``text`` holds them to read on:
    a character that lost some of its bytes shows as U+FFFD; a null text stays null.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = F.coalesce("kept", F.lit("").cast("binary"))
    return remove_repeats(docs, threshold=400).select(
        "row.doc_id",
        (F.length(kept) + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2(kept, 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies over two-word shingles."""
    classes = near_duplicate_classes(table(spark, folder, "documents"), size=2)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out(doc_id: str, parts: int, rest: int) -> Column:
    """Documents kept out of training: a checksum of the id leaves ``rest``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == rest


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model of two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out("doc_id", 3, 1))
    scored = score_toxicity(docs, learn_toxicity(docs, labels)).select("row.doc_id", "score", "spans")
    return scored.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model of three quarters of the labelled documents."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out("doc_id", 4, 2)))
    found = identify_languages(docs.select("doc_id", "text"), *model)
    return found.select("row.doc_id", held_out("row.doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "languages")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(~held_out("doc_id", 7, 2)))
    return scored.select(
        "row.doc_id",
        held_out("row.doc_id", 7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sizes, F.col("size"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth id."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of its shingles found there."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return contained_items(docs, table(spark, folder, "benchmark")).drop("doc")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = [
        ("com", "/", "allow"),
        ("example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("net", "/es/", "block"),
        ("net", "/fr/", "block"),
    ]
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language, in every order.

    A: under 200 words; B: under half of the words distinct; C: over 3% capitals; D: holds a
    symbol; E: copy of an earlier document. Labels say how many good and toxic ones go.
    """
    labels = table(spark, folder, "labels").groupBy("doc_id")
    marks = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    measured = measure_texts(table(spark, folder, "documents").select("doc_id", "lang", "text"))
    filters = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 3 * F.col("code_points"),
        "D": F.col("symbols") > 0,
    }
    judged = measured.select(F.col("row.doc_id").alias("id"), F.coalesce("row.lang", F.lit("")).alias("part"), "digest", failing(filters).alias("fails"))
    marked = judged.join(marks.withColumnRenamed("doc_id", "id"), "id", "left")
    return audit_orders(failing_sets(marked.na.fill(False, ["good", "toxic"]), copies="E"), "ABCDE")


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096.

    ``model_file`` is a SentencePiece model, by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"), model_file)
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
