"""Takeover chains, closest identifiers and the wide add-on table on small hand-made rows."""

from __future__ import annotations

import random

import pytest
from idresolve.operators.successors import takeover_ends


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_takeovers_lead_to_the_last_holder(spark):
    gone = lambda i: f"guid-reused-by-pk-{i}"
    rows = [(1, "a@b"), (2, gone("1")), (3, gone("002")), (4, gone(3)), (5, gone(6)), (6, gone(5)), (7, gone("x")), (8, gone(7)), (9, gone(9)), (10, gone(99)), (11, gone(5))]
    found = {r.old_id: (r.id, r.hops) for r in takeover_ends(spark.createDataFrame(rows, "id long, guid string")).collect()}
    assert [found[i] for i in (2, 3, 4, 8, 10)] == [(1, 1), (1, 2), (1, 3), (7, 1), (99, 1)]
    assert 7 not in found
    # circles never leave the tombstones
    assert found[5][0] in (5, 6) and found[6][0] in (5, 6) and found[11][0] in (5, 6) and found[9][0] == 9
