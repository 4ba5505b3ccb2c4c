"""The authorship graph: add-ons and users joined by authorship links.

Two add-ons are one step apart when they share an author. Traversals run as a
loop of joins on the driver, one round per step; every round's new rows are
checkpointed to the session's checkpoint folder, which cuts the lineage and
lets a lost executor be recovered from the last round instead of from the
start. Per-round sets stay separate (a union of checkpointed pieces) instead
of rewriting everything found so far each round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.session import ensure_checkpoint_dir


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def hops_from(seeds: DataFrame, links: DataFrame, max_hops: int | None = None) -> DataFrame:
    """``(id, hops)``: every add-on reachable from the ``seeds`` (column ``id``), with its distance.

    ``links`` holds ``(addon_id, user_id)`` pairs, deduplicated. Breadth-first:
    round ``k`` takes the add-ons first reached in round ``k - 1``, finds their
    authors not seen before, and then those authors' add-ons not seen before. A
    neighbour of round ``k`` can only have been seen in the round just before it,
    so one anti-join a step is enough.
    ``max_hops`` stops early (``None`` runs until nothing new appears).
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    links = links.checkpoint()
    level = seeds.select("id").distinct().withColumn("hops", F.lit(0)).checkpoint()
    levels = [level]
    last_users: DataFrame | None = None
    k = 0
    while max_hops is None or k < max_hops:
        k += 1
        frontier = level.select(F.col("id").alias("addon_id"))
        users = links.join(frontier, "addon_id", "left_semi").select("user_id").distinct()
        if last_users is not None:
            users = users.join(last_users, "user_id", "left_anti")
        users = users.checkpoint()
        if users.isEmpty():
            break
        last_users = users
        reached = links.join(users, "user_id", "left_semi").select(F.col("addon_id").alias("id")).distinct()
        reached = reached.join(level.select("id"), "id", "left_anti")
        level = reached.withColumn("hops", F.lit(k)).checkpoint()
        if level.isEmpty():
            break
        levels.append(level)
    return _union(levels)


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself).

    The per-node minimum is checkpointed before the join: both sides of the join
    then come straight from a shuffle, so a hub's edges can be split over tasks.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m")).checkpoint()
    return _undirected(edges.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("_m")).checkpoint()
    moved = smaller.join(low, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = low.select("u", F.col("_m").alias("v"))
    return _undirected(moved.unionByName(centre))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sums of an edge set without repeats: equal sets have equal ones."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` ``(u, v)``; the smallest node names it.

    Nodes may have any type that Spark can order, structs included. The
    alternating large-star / small-star contraction of Kiveris et al. (2014)
    turns every component into a star around its smallest node in a number of
    rounds logarithmic in the number of nodes, without ever grouping a component
    into one task. It runs until a round changes nothing; each round's edges are
    checkpointed. A node whose only edge is to itself is not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _undirected(edges).checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
    centre = edges.groupBy("u").agg(F.min("v").alias("_m"))
    return centre.select(F.col("u").alias("node"), F.least("u", "_m").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """``(id, component)``: each linked add-on's connected component, named by its smallest add-on id.

    Linking every add-on of a user to the user's smallest one joins the same add-ons as
    linking them to the user. So the graph holds plain add-on ids, and users with one add-on add nothing to it.
    """
    firsts = links.groupBy(F.col("user_id").alias("_user")).agg(F.min("addon_id").alias("v"))
    edges = links.join(firsts, F.col("user_id").eqNullSafe(F.col("_user"))).select(F.col("addon_id").alias("u"), "v")
    found = connected_components(edges).withColumnRenamed("node", "id")
    every = links.select(F.col("addon_id").alias("id")).distinct()
    return every.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
