"""Ranked search, the filter audit and token counts against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from idresolve.llm import ranked
from idresolve.llm.filteraudit import audit_orders, failing, failing_sets, first_of_their_kind, measure_texts
from idresolve.llm.ranked import rank_documents
from idresolve.llm.tokencounts import count_tokens

DOCS = "doc_id long, text string, `a.b` string, score double"


def prose(rng, n, stems=("ab", "cde", "Fi", "gho", "ka", "lüm", "漢")):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [prose(rng, rng.choice([0, 1, 5, 40, 300])) for _ in range(150)]
    texts += [None, "", " \t\n", "x" * 5000, "word " * 30000, "a,b;c  d\n\ne ▁f", "<s>$#</s>", texts[3], texts[3]]
    return [(i, text, rng.choice(["p", None]), 0.5) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def ranking(rows, item, k):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))

    found = [(doc_id, terms(text)) for doc_id, text, *_ in rows]
    n = sum(1 for _, t in found if t)
    length = sum(t.total() for _, t in found)
    scores = []
    for doc_id, t in found:
        score = 0
        for term, times in terms(item).items():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in u for _, u in found) + 1)))
            score += times * weight * (10**9 * t[term] // (1000 * t[term] + 12 * (75 + 25 * t.total() * n // length)))
        scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
    return [(i, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]


@pytest.mark.parametrize("small", [False, True])
def test_ranking_matches_brute_force(spark, rows, docs, small, monkeypatch):
    if small:
        monkeypatch.setattr(ranked, "BLOCK", 7)
    rng = random.Random(2)
    items = [(i, prose(rng, 12)) for i in range(20)] + [(50, None), (51, "..."), (52, "word word ka"), (52, "ka")]
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=5).collect()
    got = defaultdict(list)
    for r in found:
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    want = defaultdict(list)
    for item_id, text in items:
        want[item_id] += ranking(rows, text, 5)
    assert {i: sorted(x) for i, x in got.items()} == {i: sorted(x) for i, x in want.items() if x}


def test_ranking_of_odd_rows(spark):
    rows = [(None, "red"), (4, "red"), (4, "red"), (9, "red blue"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(None, "RED!")], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()]
    assert found == [(None, 1, 4), (None, 2, 4), (None, 3, None), (None, 4, 9)]
    assert rank_documents(docs.limit(0), items).isEmpty() and rank_documents(docs, items.limit(0)).isEmpty()


def test_lists_are_not_read_to_the_end_when_bounds_meet(monkeypatch):
    monkeypatch.setattr(ranked, "FIRST_DEPTH", 4)
    rng = np.random.default_rng(3)
    lists = []
    for _ in range(4):
        docs = rng.permutation(500)[:300]
        lists.append((docs, np.sort(rng.integers(1, 60, 300))[::-1]))
    total = np.zeros(500, np.int64)
    for found, values in lists:
        total[found] += values
    docs, scores = ranked.resolve(lists, 500, 10)
    assert np.array_equal(scores, total[docs])
    best = np.lexsort((np.arange(500), -total))[:10]
    assert set(best) <= set(docs)


def test_equal_hashes_do_not_make_words_equal(monkeypatch):
    from idresolve.llm import filteraudit

    monkeypatch.setattr(filteraudit, "run_hashes", lambda sums, starts, ends: np.zeros(len(starts), np.uint64))
    words = [b"abcdefghij", b"abcdefghik", b"abcdefghij", b"x" * 70, b"x" * 69 + b"y", b"x" * 70, b"abcdefghij"]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    first = first_of_their_kind(data, ends - [len(w) for w in words], ends, np.array([0, 0, 0, 0, 0, 0, 1]))
    assert sum(first) == 5 and first[6]


def test_measures_match_brute_force(docs, rows):
    for r in measure_texts(docs).collect():
        text = rows[r.row.doc_id][1] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
        want = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))
        assert tuple(r)[2:] == want


def test_orders_match_filters_applied_one_by_one(docs, rows):
    filters = {"L": F.col("words") < 40, "S": F.col("symbols") > 0, "U": F.col("distinct_words") < 30}
    judged = measure_texts(docs).select(
        F.col("row.doc_id").alias("id"), F.coalesce("row.`a.b`", F.lit("")).alias("part"), "digest", failing(filters).alias("fails"),
        (F.col("row.doc_id") % 3 == 0).alias("good"), (F.col("row.doc_id") % 5 == 0).alias("toxic"),
    )
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(failing_sets(judged, "E"), "LSUE").collect()}
    fails, seen = {}, set()
    for doc_id, text, part, _ in rows:
        text = text or ""
        words = text.split()
        own = {"L": len(words) < 40, "S": bool(re.search("[#$%&*|]", text)), "U": len(set(words)) < 30, "E": text in seen}
        fails[doc_id] = part or "", {f for f, failed in own.items() if failed}
        seen.add(text)
    want, removals = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("LSUE")):
        for doc_id, (part, failed) in fails.items():
            gone_at = min((order.index(f) for f in failed), default=4)
            removals[part, order[gone_at : gone_at + 1]] += 1
            for step, letter in enumerate(order):
                row = want[part, order, step + 1]
                here = step == gone_at
                added = (step < gone_at, here, letter in failed and step > gone_at, failed == {letter}, here and doc_id % 3 == 0, here and doc_id % 5 == 0)
                want[part, order, step + 1] = [a + b for a, b in zip(row, added, strict=True)]
    assert found == {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_audit_of_an_empty_table(docs):
    measured = measure_texts(docs.limit(0)).withColumns({"id": F.lit(1), "part": F.lit(""), "fails": F.lit(""), "good": F.lit(True), "toxic": F.lit(True)})
    assert audit_orders(failing_sets(measured, "E"), "AE").isEmpty()


@pytest.mark.parametrize("known_length", [0, 300, 4_000_000])
def test_token_counts_match_the_library(docs, rows, known_length):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model, known_length=known_length).collect()}
    assert found == {i: (len((text or "").encode()), len(pieces.encode(text or ""))) for i, text, *_ in rows}


def test_token_counts_of_repeated_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    counted = count_tokens(docs, model, known_length=0)
    assert sorted((r.row.doc_id or 0, r.n_tokens) for r in counted.collect()) == [(0, 1), (1, 2), (1, 2)]
    assert count_tokens(docs.limit(0), model).isEmpty()
