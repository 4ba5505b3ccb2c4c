"""Text-preparation operators against brute force, hand-worked cases and held-out accuracy.

All texts, calls and urls here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from idresolve.llm import languages, maxent, mixing, neardups, neighbours, queries, repeats, toolcalls, toxicity, urlrules
from idresolve.llm.contamination import contained_items

DOCS = "doc_id long, text string, source string, score double"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0d]+", lowered) if w]


def prose(rng, n, stems=("ab", "cde", "fi", "gho", "ka", "lum")):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, repeated rows, a very long text, an extra column named like an output."""
    rows = [
        (1, "one two three four five six", "a", 0.5),
        (1, "one two three four five six", "a", 0.5),
        (2, None, None, None),
        (None, "one two three four five six", "b", None),
        (None, None, None, None),
        (3, "", "a", 1.0),
        (4, " \t\n", "b", 1.0),
        (5, "é ü 漢字", "b", 1.0),
        (6, "word " * 60000, None, 1.0),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    common = "".join(rng.choice("abcde fg") for _ in range(2000))
    texts = []
    for _ in range(120):
        a = rng.randint(0, 1900)
        texts.append(prose(rng, rng.randint(0, 20)) + common[a : a + rng.randint(10, 90)] + rng.choice(["x", "é", ""]))
    texts += ["a" * 500, "ab" * 100, "", texts[3]]
    texts += ["z" * 60, "only here: " + "ha " * 25 + "and on", "no " * 13 + "yes " * 30]
    threshold = 40
    raw = [t.encode() for t in texts]
    seen = Counter(t[i : i + threshold] for t in raw for i in range(len(t) - threshold + 1))
    want = {}
    for n, t in enumerate(raw):
        gone = set()
        for i in range(len(t) - threshold + 1):
            if seen[t[i : i + threshold]] > 1:
                gone.update(range(i, i + threshold))
        want[n] = bytes(b for i, b in enumerate(t) if i not in gone)
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), threshold)
    assert {r.row.doc_id: bytes(r.kept) for r in found.collect()} == want


def test_repeated_words_ignore_case_and_spacing(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"alone here {passage} end"), (2, "other " + passage.upper().replace(" ", "\n")), (3, "nothing shared")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 10, unit="word")
    assert {r.row.doc_id: bytes(r.kept).decode() for r in found.collect()} == {1: "alone here  end", 2: "other ", 3: "nothing shared"}


def test_documents_come_back_without_their_repeated_passages(spark, tmp_path):
    rng = random.Random(4)
    passage, other = prose(rng, 200)[:450], prose(rng, 200)[:399]
    # é and © end in the same byte, which is part of the repeated 400
    rows = [(1, f"alone {passage} here"), (2, passage), (3, None), (4, f"é{other}"), (5, f"©{other}!"), (6, "é stays")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.without_repeated_passages(spark, str(tmp_path)).collect()}
    assert {k: r.text for k, r in found.items()} == {1: "alone  here", 2: "", 3: None, 4: "\ufffd", 5: "\ufffd!", 6: "é stays"}
    assert found[1].kept_sha256 == hashlib.sha256(b"alone  here").hexdigest()
    assert [(found[k].n_bytes, found[k].n_removed) for k in (2, 3, 4)] == [(450, 450), (0, 0), (401, 400)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = prose(rng, rng.randint(20, 60)).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = prose(rng, 1) + "x"
            texts.append(" ".join(copy))
    texts += ["", None, "one", "ONE", "one two"]
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := words(t)) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    found = neardups.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)
    }


def test_few_links_in_a_large_family_are_found(spark):
    """600 texts over one template, any two at 0.78 and so not linked, but for 20 pairs at 0.82."""
    template = " ".join(f"t{k}" for k in range(175))
    rows = []
    for k in range(600):
        pair = k // 2 if k < 40 else k
        own = [f"p{pair}x{j}" if j < 5 else f"d{k}x{j}" for j in range(25)]
        rows.append((k, f"{template} {' '.join(own)}"))
    found = neardups.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), size=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 if k < 40 else k for k in range(600)}


def test_language_model_counts_and_beats_unigrams(spark):
    rng = random.Random(1)
    cycle = ["red", "green", "blue", "pink"]
    texts = [" ".join(cycle[(k + s) % 4] for k in range(40)) for s in (rng.randrange(4) for _ in range(60))] + [None, "unseen words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: r for r in maxent.score_texts(docs, docs.where("doc_id < 50")).collect()}
    counts = Counter(w for t in texts[:50] for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        own = [*words(t), None]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    assert sum(found[i].score - found[i].base_score for i in range(50, 60)) > 0


def test_language_of_held_out_and_mixed_texts(spark):
    rng = random.Random(2)
    stems = {"xx": ("schu", "ung", "kei"), "yy": ("cion", "ado", "lla")}
    rows = [(k, prose(rng, 30, stems[lang]), lang) for k, lang in enumerate(["xx", "yy"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 20"))
    mixed = (100, prose(rng, 40, stems["xx"]) + " " + prose(rng, 20, stems["yy"]))
    tested = docs.select("doc_id", "text").unionByName(spark.createDataFrame([mixed, (101, "123 !"), (102, None)], "doc_id long, text string"))
    found = {r.row.doc_id: r for r in languages.identify_languages(tested, *model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert found[100].languages == ["xx", "yy"] and found[100].score == pytest.approx(2 / 3, abs=0.05)
    assert [found[101].lang_pred, found[102].lang_pred] == ["und", "und"]


def test_toxic_words_are_found_with_their_places(spark):
    rng = random.Random(4)
    bad = lambda: "zorg" + rng.choice(["a", "ilo", "um", "en"])
    texts = []
    for k in range(240):
        own = prose(rng, 40).split()
        if k % 3 == 0:
            own[rng.randrange(40)] = bad()
        texts.append("é " + " ".join(own))
    model = toxicity.train(texts[:180], np.arange(180) % 3 == 0)
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for r in (r for r in found if r.row.doc_id >= 180):
        assert (r.score >= 0.7) == (r.row.doc_id % 3 == 0)
        assert all(r.row.text[s.start : s.end].startswith("zorg") for s in r.spans)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    emission, moves = rng.normal(size=5), rng.normal(size=(2, 2))
    weight = {}
    for k in range(32):
        y = [(k >> t) & 1 for t in range(5)]
        weight[tuple(y)] = math.exp(sum(e for e, s in zip(emission, y, strict=True) if s) + sum(moves[a, b] for a, b in zip(y, y[1:])))
    total = sum(weight.values())
    chance, used = toxicity.marginals(emission, np.array([0]), np.array([5]), moves)
    assert chance == pytest.approx([sum(w for y, w in weight.items() if y[t]) / total for t in range(5)])
    pairs = [[sum(w * sum(p == (a, b) for p in zip(y, y[1:])) for y, w in weight.items()) / total for b in (0, 1)] for a in (0, 1)]
    assert used == pytest.approx(np.array(pairs))


def test_contained_items(spark):
    rng = random.Random(6)
    items = [(k, prose(rng, n)) for k, n in enumerate((5, 9, 30, 80))] + [(8, "too short"), (9, None)]
    rows = [(k, f"{prose(rng, 200)}. {text.upper()}! {prose(rng, 200)}") for k, text in items[:4]]
    rows += [(50, items[3][1].rsplit(" ", 40)[0]), (51, prose(rng, 300)), (52, None), (53, "too short")]
    found = contained_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(4)}


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(7)
    rows = [(k, prose(rng, rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(400)]
    rows += [(k, prose(rng, 5), "0tiny") for k in range(400, 403)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, size = Counter(), {}, {}
    for r in found:
        taken[r.row.source] += r.copies * r.size
        target[r.row.source], size[r.row.source] = r.target, r.source_size
        assert 0 <= r.copies <= 3 and r.size == len(words(r.row.text))
    assert target["0tiny"] == 3 * size["0tiny"]
    rest = sum(size.values()) - target["0tiny"]
    assert [target[s] for s in ("a", "b", "c", None)] == pytest.approx([rest * w / 10 for w in (2, 1, 5, 2)], rel=1e-6)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 2 for s in target if target[s] < 3 * size[s])


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16))
    points = [(centres[k % 8] + 0.5 * rng.normal(size=16)).tolist() for k in range(900)]
    points[10:14] = [points[0]] * 4
    rows = [(k, p) for k, p in enumerate(points)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = neighbours.nearest(vectors, vectors.where("id % 100 = 0"), k=10).collect()
    x = np.array(points)
    hits = 0
    for q in range(0, 900, 100):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(score[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 90 and {r.query_id for r in found} == set(range(0, 900, 100))


def test_given_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("net", "/es/", "block")]
    urls = {
        "https://A.Example.com/en/x?q=/": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "http://notexample.com": ("notexample.com", "", None, "allow"),
        "ftp://b.net/es/1#x://y": ("b.net", "/es/1", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    found = urlrules.judge_urls(pages, rules).collect()
    assert {r.row.url: (r.host, r.path, r.rule) for r in found} == {u: w[:3] for u, w in urls.items()}
    assert all(r.verdict == urls[r.row.url][3] for r in found if r.rule)


def test_three_tokens_together_block_a_url(spark):
    known = [("bad", "red/green/blue"), ("good", "red/green"), ("good", "red/blue"), ("good", "green/blue")] * 10
    urls = [f"http://{host}.test/{path}" for host, path in known] + ["http://new.test/red/green/blue", "http://new.test/red/green"]
    rules = [("bad.test", "/", "block"), ("good.test", "/", "allow")]
    found = urlrules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).where("rule is null")
    assert {r.row.url: r.verdict for r in found.collect()} == {urls[-2]: "block", urls[-1]: "allow"}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 1, "c1", "search", '{"q": "x", "limit": 3}'),
        (1, 1, "c1", "search", '{"q": "x", "limit": 3}'),
        (1, 2, "c2", "search", '{"limit": "$c1", "q": "y"}'),
        (1, 3, "c3", "search", '{"limit": "many", "other": 1}'),
        (1, 4, "c4", "nothing", "{}"),
        (1, 5, "c5", "search", "not json"),
        (1, 6, "c6", "search", '{"q": "$c7"}'),
        (1, 7, "c7", "search", '{"q": "$c6"}'),
        (2, None, "c1", None, None),
        (None, 1, None, "search", "{}"),
    ]
    results = [(1, 9, "c1", "late"), (1, 2, "c1", "early")] + [(1, 9, f"c{k}", "r") for k in range(2, 8)]
    tools = [("search", "q", "string", True), ("search", "limit", "integer", False)]
    found = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, text string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    )
    got = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert {k: r.level for k, r in got.items()} == {
        (1, "c1"): 0, (1, "c2"): 1, (1, "c3"): 0, (1, "c4"): 0, (1, "c5"): 0, (1, "c6"): None, (1, "c7"): None, (2, "c1"): 0,
    }
    assert got[1, "c1"].json == '{"arguments":{"limit":3,"q":"x"},"id":"c1","name":"search","result":"early"}'
    assert got[1, "c1"].problems == got[1, "c2"].problems == []
    assert got[1, "c3"].problems == ["limit is not of type integer", "missing q", "unknown argument other"]
    assert got[1, "c4"].problems == ["unknown tool"] and got[1, "c5"].problems == ["arguments are not a JSON object"]
    assert got[2, "c1"].problems == ["unknown tool", "no result"]


def test_odd_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert repeats.remove_repeats(docs, 5, unit="word").count() == n
        assert neardups.near_duplicate_classes(docs).count() == n
        assert maxent.score_texts(docs, docs).count() == n
        assert mixing.mix_sources(docs).count() == n
        assert languages.identify_languages(docs, *languages.learn_languages(docs, lang="source")).count() == n
        assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).count() == n
        assert contained_items(docs, items).count() == (2 if n else 0)
        assert urlrules.judge_urls(docs, [("com", "/", "allow")], url="text").count() == n
    none = odd_docs.limit(0)
    assert contained_items(odd_docs, none.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")).count() == 0


def test_sentences_with_dollars_and_json_after_a_line_break(spark):
    calls = [
        (1, 0, "a", "note", '{"text": "costs $20 here"}'),
        (1, 1, "b", "note", '\n\t{"text": "x"}'),
        (1, 2, "c", "note", '{"text" : "$b", "$a": 1}'),
        (1, 3, "d", "note", '[{"text": "x"}]'),
    ]
    results = [(1, k + 4, c[2], "done") for k, c in enumerate(calls)]
    found = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, text string"),
        spark.createDataFrame([("note", "text", "string", True)], "name string, parameter string, type string, required boolean"),
    )
    assert {r.call_id: (r.level, r.problems) for r in found.collect()} == {
        "a": (0, []), "b": (0, []), "c": (1, ["unknown argument $a"]), "d": (0, ["arguments are not a JSON object"]),
    }


def test_urls_that_share_many_tokens_are_judged_in_time(spark):
    shared = "&".join(f"{a}{b}=on" for a in "klmno" for b in "wxyz")
    urls = [f"https://{'good' if k % 2 else 'bad'}.org/{'fine' if k % 2 else 'poor'}/p?{shared}" for k in range(101)]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*urls, f"https://new.net/poor?{shared}", "https://new.net/fine"])], "page_id long, url string")
    rules = [("good.org", "/", "allow"), ("bad.org", "/", "block")]
    found = {r.row.page_id: r.verdict for r in urlrules.judge_urls(pages, rules).collect()}
    assert (found[101], found[102]) == ("block", "allow")
