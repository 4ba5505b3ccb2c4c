"""Groups of linked documents: one task and distributed rounds give the same rows."""

from __future__ import annotations

import random

import pytest

from idresolve.llm.linked import linked_groups
from idresolve.llm.stored import stored


def _by_hand(links):
    lowest = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(lowest[u], lowest[v])
            changed |= lowest[u] != low or lowest[v] != low
            lowest[u] = lowest[v] = low
    return lowest


@pytest.mark.parametrize("task_links", [1_000_000, 0])
def test_groups_equal_those_found_by_hand(spark, task_links):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(100, 160)) for _ in range(50)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + links[:5] + [(-7, 3), (2**62, -7)]
    found = linked_groups(stored(spark.createDataFrame(links, "u long, v long")), task_links)
    assert {row.node: row.component for row in found.collect()} == _by_hand(links)


@pytest.mark.parametrize("task_links", [1_000_000, -1])
def test_no_links_give_no_groups(spark, task_links):
    assert linked_groups(stored(spark.createDataFrame([], "u long, v long")), task_links).collect() == []
