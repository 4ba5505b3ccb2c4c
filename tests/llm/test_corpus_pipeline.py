"""Every stage of the corpus pipeline takes effect and keeps all columns. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, `a.b` int"


def prose(rng, n):
    return " ".join("".join(rng.choice(("ab", "cde", "fi", "gho", "ka", "lum")) for _ in range(rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(rng, 120) for k in range(60)}
    for k in range(0, 20):
        texts[k] += " zorgilo" + rng.choice(["a", "um", "en"]) * 2 + " " + prose(rng, 5)
    texts[41] = texts[40] + " more"
    passage, item = prose(rng, 60), prose(rng, 40)
    texts[50], texts[51] = f"{texts[50]} {passage}", f"{passage} {texts[51]}"
    texts[55] = f"{texts[55]} {item} {texts[55][:50]}"
    docs = spark.createDataFrame([(k, t, "en", "ab"[k % 2], len(t), "c", k) for k, t in texts.items()], SCHEMA)
    spark.createDataFrame([(k, 1, int(k < 20)) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder, len(passage)


def test_stages(spark, tables):
    docs, folder, passage = tables
    stages = dict(pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    kept = {name: stages[name](spark, docs, folder) for name in stages}
    assert all(df.columns == docs.columns for name, df in kept.items() if name != "source_mix")
    assert ids(kept["toxicity"]) == set(range(20, 60))
    assert ids(kept["near_duplicates"]) == set(range(60)) - {41}
    assert ids(kept["benchmark_decontamination"]) == set(range(60)) - {55}
    cut = {r.doc_id: r for r in kept["repeated_passages"].collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert len(before[50].text) - len(cut[50].text) == passage and cut[50].n_chars == len(cut[50].text)
    assert cut[30] == before[30]
    mixed = kept["source_mix"]
    assert mixed.columns == [*docs.columns, "_copy"] and ids(mixed) <= set(range(60))
    assert mixed.where("source = 'a'").count() > mixed.where("source = 'b'").count()
