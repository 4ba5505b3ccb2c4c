"""Traversals checked against a brute-force walk, estimates against exact counts."""

from __future__ import annotations

import collections
import os

import pytest

from idresolve.operators import graph
from idresolve.plans import author_reports, list_reports
from tests.conftest import duck

TOMBSTONE = "guid-reused-by-pk-"


def _catalog(folder):
    con = duck(folder)
    addons = {r[0]: r[1] for r in con.execute("SELECT id, guid FROM addons").fetchall()}
    links = {(a, u) for a, u in con.execute("SELECT addon_id, user_id FROM addons_users").fetchall() if a in addons}
    lines = {r[0] for r in con.execute("SELECT DISTINCT line FROM id_lines WHERE line <> ''").fetchall()}
    con.close()
    return addons, links, lines


def _live(guid):
    return guid is not None and not guid.startswith(TOMBSTONE)


def _bfs(addons, links, lines, max_hops=None):
    by_addon, by_user = collections.defaultdict(set), collections.defaultdict(set)
    for a, u in links:
        by_addon[a].add(u)
        by_user[u].add(a)
    seeds = {i for i, g in addons.items() if g in lines}
    hops = {s: 0 for s in seeds}
    frontier, k = set(seeds), 0
    while frontier and (max_hops is None or k < max_hops):
        k += 1
        nxt = set()
        for a in frontier:
            for u in by_addon[a]:
                for b in by_user[u]:
                    if b not in hops:
                        hops[b] = k
                        nxt.add(b)
        frontier = nxt
    return {(i, h) for i, h in hops.items() if _live(addons[i])}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_author_closure_matches_walk(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    addons, links, lines = _catalog(folder)
    got = {(r.id, r.hops) for r in author_reports.author_closure(spark, folder).collect()}
    assert got == _bfs(addons, links, lines)


def test_two_hops_matches_walk(spark, sf001):
    addons, links, lines = _catalog(sf001)
    got = {(r.id, r.hops) for r in author_reports.expand_two_hops(spark, sf001).collect()}
    assert got == _bfs(addons, links, lines, max_hops=2)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_components_match_union_find(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    addons, links, _ = _catalog(folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, u in links:
        ra, ru = find(("a", a)), find(("u", u))
        if ra != ru:
            parent[ra] = ru
    groups = collections.defaultdict(list)
    for a, _ in links:
        groups[find(("a", a))].append(a)
    want = set()
    for members in groups.values():
        members = set(members)
        for m in members:
            want.add((m, min(members), len(members)))
    got = {(r.id, r.component, r.size) for r in author_reports.author_components(spark, folder).collect()}
    assert got == want


def _within(est, exact, tight=0.05, loose=0.15, share=0.99):
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / exact[k] if exact[k] else abs(est[k]) for k in exact]
    assert max(errs) <= loose
    assert sum(e <= tight for e in errs) >= share * len(errs)


def test_components_need_only_addon_ids(spark, monkeypatch):
    """Made-up links: the graph has no users as nodes, and an add-on that shares no author stays alone."""
    seen = []
    find = graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda edges: seen.append(edges) or find(edges))
    links = spark.createDataFrame([(5, 1), (3, 1), (3, 2), (9, 2), (7, 4), (8, None), (6, None)], "addon_id long, user_id long")
    got = {(r.id, r.component) for r in graph.components(links).collect()}
    assert got == {(3, 3), (5, 3), (9, 3), (7, 7), (6, 6), (8, 6)}
    assert dict(seen[0].dtypes) == {"u": "bigint", "v": "bigint"}


def test_approx_distinct_values_per_list(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT list_id, count(DISTINCT line) FROM id_lines WHERE line <> '' GROUP BY 1").fetchall())
    est = {r.list_id: r.est_distinct for r in list_reports.approx_distinct_values_per_list(spark, sf001).collect()}
    _within(est, exact)


def test_approx_reach_per_seed(spark, sf001):
    exact = {r.id: r.reach for r in author_reports.expansion_size_per_seed(spark, sf001).collect()}
    est = {r.id: r.est_reach for r in author_reports.approx_reach_per_seed(spark, sf001).collect()}
    _within(est, exact)
    assert all(est[k] == 0 for k, v in exact.items() if v == 0)


def test_approx_top_requested(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        "SELECT line, count(*) FROM id_lines WHERE line <> '' GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.value: r.est_count for r in list_reports.approx_top_requested(spark, sf001).collect()}
    assert {v for v, c in exact.items() if c >= 0.001 * n} <= got.keys()
    assert all(exact[v] >= 0.0005 * n for v in got)
    assert all(abs(got[v] - exact[v]) <= 0.02 * exact[v] for v in got)


def test_list_size_quantiles(spark, sf001):
    con = duck(sf001)
    sizes = sorted(
        s
        for (s,) in con.execute(
            "SELECT count(*) FILTER (WHERE line <> '') FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines) GROUP BY list_id"
        ).fetchall()
    )
    (row,) = list_reports.list_size_quantiles(spark, sf001).collect()
    assert row.max_size == sizes[-1]
    n = len(sizes)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(s < v for s in sizes)
        hi = sum(s <= v for s in sizes)
        target = q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_learned_classifier_held_out_accuracy(spark, sf001):
    rows = list_reports.learned_kind_classifier(spark, sf001).collect()
    assert {r.kind for r in rows} == {"id", "guid", "slug"}
    n = sum(r.n_test for r in rows)
    assert n > 0
    assert sum(r.learned_correct for r in rows) >= 0.95 * n


def test_learned_classifier_without_labels(spark, sf0001):
    rows = list_reports.learned_kind_classifier(spark, sf0001).collect()
    assert all(0 <= r.learned_correct <= r.n_test for r in rows)
