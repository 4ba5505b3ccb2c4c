"""Groups of documents joined by links, found once per search and again as links are added."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from idresolve.llm.stored import stored
from idresolve.operators.graph import connected_components

#: Links that one task may hold: two long ids each, with working arrays about 100 MB.
TASK_LINKS = 1_000_000


def _smallest_reachable(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links ``(u, v)`` and the smallest node that it reaches."""
    nodes, places = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = places[: len(u)], places[len(u) :]
    lowest = np.arange(len(nodes))
    while (lowest[a] != lowest[b]).any():
        low = np.minimum(lowest[a], lowest[b])
        # the group that a node stood in moves along with it
        np.minimum.at(lowest, lowest[a], low)
        np.minimum.at(lowest, lowest[b], low)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    return nodes, nodes[lowest]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if links:
        found = _smallest_reachable(*(np.concatenate(side) for side in zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "component"])


def linked_groups(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``(node, component)``: every node of the stored ``links`` ``(u, v)`` with the smallest node it reaches.

    Nodes are longs without nulls. Up to ``task_links`` links are solved in one task, whose
    memory that number bounds; more are contracted in distributed rounds, each of which
    costs several shuffles. Both ways give the same rows. A node linked only to itself may
    be left out.
    """
    if links.count() > task_links:
        return stored(connected_components(links))
    return stored(links.select("u", "v").coalesce(1).mapInArrow(_solve, "node long, component long"))
