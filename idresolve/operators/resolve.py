"""The three lookups: convert, list authors and expand by author.

Each works on a ``keys`` DataFrame from ``lines.line_keys``: optional grouping
columns (``list_id`` for per-list jobs, none for one big list), the ``kind`` a
line is read as, and its ``key``. The three differ on purpose:

* convert returns live add-ons named by a key, with their primary author
  (kind ``user_id``: add-ons whose position-0 author is named);
* authors returns every authorship row of the named add-ons, any guid status;
* expand goes from the named add-ons (tombstones included) to all their authors
  and back to every live add-on of those authors, exactly one hop.

Keys are deduplicated per group before they meet the catalog, so an add-on
named thousands of times costs one row. Filters on the catalog side (live,
position 0) are plain predicates that reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live
from idresolve.operators.catalog import addon_keys, primary_author, webext_addon_ids
from idresolve.operators.heavy import join_split
from idresolve.sources.tables import Catalog

ADDON_KINDS = ("id", "guid", "slug")
RESULT_COLUMNS = ["id", "guid", "slug", "user_id"]


def _kinds_present(kinds: Sequence[str] | None) -> list[str]:
    return list(kinds) if kinds is not None else ["id", "guid", "slug", "user_id"]


def named_addons(
    keys: DataFrame,
    addons: DataFrame,
    group: Sequence[str] = (),
    kinds: Sequence[str] | None = None,
    live_only: bool = False,
) -> DataFrame:
    """``group + (id)``: add-ons whose id, guid or slug a key names, one row per group and add-on.

    Keys are made distinct per group first. Each group reads its lines as one
    kind, and an add-on has one value of each kind, so distinct keys of a group
    name distinct add-ons and no second deduplication is needed.
    """
    kinds = [k for k in _kinds_present(kinds) if k in ADDON_KINDS]
    if not kinds:
        return keys.select(*group, F.lit(None).cast("bigint").alias("id")).where(F.lit(False))
    if live_only:
        addons = addons.where(is_live("guid"))
    index = addon_keys(addons, kinds)
    wanted = keys.where(F.col("kind").isin(*kinds) & F.col("key").isNotNull())
    return wanted.select(*group, "kind", "key").distinct().join(index, ["kind", "key"]).select(*group, "id")


def named_users(keys: DataFrame, group: Sequence[str]) -> DataFrame:
    """``group + (user_id)`` named by ``user_id`` keys."""
    return (
        keys.where((F.col("kind") == "user_id") & F.col("key").isNotNull())
        .select(*group, F.col("key").cast("bigint").alias("user_id"))
        .distinct()
    )


def convert_matches(
    keys: DataFrame,
    cat: Catalog,
    group: Sequence[str] = (),
    kinds: Sequence[str] | None = None,
    webext_only: bool = False,
) -> DataFrame:
    """``group + (kind, key, id, guid, slug, user_id)``: each distinct key with a live add-on it names.

    For kind ``user_id`` the add-on is one whose position-0 author the key
    names, and ``user_id`` is that author. Keeping the key lets a caller both
    build the result rows and tell which inputs found nothing, from one join.
    """
    kinds = _kinds_present(kinds)
    wanted = keys.where(F.col("key").isNotNull()).select(*group, "kind", "key").distinct()
    parts = []
    addon_kinds = [k for k in kinds if k in ADDON_KINDS]
    if addon_kinds:
        index = addon_keys(cat.addons.where(is_live("guid")), addon_kinds, ["guid", "slug"])
        named = wanted.where(F.col("kind").isin(*addon_kinds)).join(index, ["kind", "key"])
        primary = primary_author(cat.addons_users).withColumnRenamed("addon_id", "id")
        parts.append(named.join(primary, "id", "left").select(*group, "kind", "key", *RESULT_COLUMNS))
    if "user_id" in kinds:
        firsts = cat.addons_users.where(F.col("position") == 0).select(
            F.col("user_id").cast("string").alias("key"), F.col("addon_id").alias("id"), "user_id"
        )
        live = cat.addons.where(is_live("guid")).select("id", "guid", "slug")
        by_user = wanted.where(F.col("kind") == "user_id").join(firsts, "key").join(live, "id")
        parts.append(by_user.select(*group, "kind", "key", *RESULT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if webext_only:
        out = out.join(webext_addon_ids(cat), "id", "left_semi")
    return out


def rows_from_matches(matches: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group + (id, guid, slug, user_id)``: one row per group and add-on.

    Distinct keys of one kind name distinct add-ons, so only keys read as user
    ids (several named authors of one add-on) need folding, to the smallest.
    """
    by_addon = matches.where(F.col("kind") != "user_id").select(*group, *RESULT_COLUMNS)
    by_user = (
        matches.where(F.col("kind") == "user_id")
        .groupBy(*group, "id", "guid", "slug")
        .agg(F.min("user_id").alias("user_id"))
        .select(*group, *RESULT_COLUMNS)
    )
    return by_addon.unionByName(by_user)


def shown_addons(cat: Catalog, webext_only: bool = False, webext: str | None = None) -> DataFrame:
    """``(id, guid, slug)`` of live add-ons; if ``webext`` is given, with ``_webext``: whether a WebExtension file exists."""
    live = cat.addons.where(is_live("guid")).select("id", "guid", "slug")
    if webext_only:
        live = live.join(webext_addon_ids(cat), "id", "left_semi")
    if webext is None:
        return live
    found = live.join(webext_addon_ids(cat).withColumn("_webext", F.lit(True)), "id", "left")
    return found.withColumn("_webext", F.coalesce("_webext", F.lit(False)))


def _wanted(webext: str | None) -> Column:
    return F.lit(True) if webext is None else ~F.col(webext) | F.col("_webext")


def _later_links(users: DataFrame, links: DataFrame, firsts: DataFrame, group: Sequence[str]) -> DataFrame:
    """``group + (id, user_id, first_user)``: add-ons that ``users`` lead to, but not their first author, with the smallest user."""
    first = firsts.withColumnRenamed("user_id", "_first")
    later = links.join(first, "id").where(F.col("user_id") > F.col("_first"))
    met = join_split(later, users, "user_id", links).groupBy(*group, "id", "_first").agg(F.min("user_id").alias("user_id"))
    return met.join(users.withColumnRenamed("user_id", "_first"), [*group, "_first"], "left_anti").withColumnRenamed("_first", "first_user")


def _first_links(links: DataFrame) -> DataFrame:
    return links.groupBy("id").agg(F.min("user_id").alias("user_id"))


def linked_addons(users: DataFrame, links: DataFrame, addons: DataFrame, group: Sequence[str] = (), webext: str | None = None) -> DataFrame:
    """``addons`` with an author among ``group + (user_id)``, once per group, with the smallest such author.

    ``links`` holds ``(id, user_id)``, ``users`` distinct rows. Many groups may name a prolific author, and
    each then gets all their add-ons. So the add-ons are completed first and repeated for the groups
    last: what an add-on's first author leads to is right as it is and isn't moved again. Only what
    later authors lead to is folded, and left out where the first author leads there too.
    """
    return linked_parts(users, links, addons, group, webext).drop("first_user")


def linked_parts(users: DataFrame, links: DataFrame, addons: DataFrame, group: Sequence[str] = (), webext: str | None = None) -> DataFrame:
    """The rows of ``linked_addons`` with ``first_user``: the add-on's first author where a later one led to it, else NULL.

    With it, ``settled`` can put together the rows of calls for different users or add-ons.
    """
    firsts = _first_links(links)
    at_once = join_split(addons.join(firsts, "id"), users, "user_id", links).where(_wanted(webext))
    later = _later_links(users, links, firsts, group).join(addons, "id").where(_wanted(webext))
    return at_once.withColumn("first_user", F.lit(None).cast("bigint")).unionByName(later)


def settled(parts: DataFrame, users: DataFrame, group: Sequence[str]) -> DataFrame:
    """The rows that one ``linked_addons`` call would have, from ``parts`` of several.

    ``users`` holds ``group + (user_id)`` of all calls; each must have met each add-on in one call only.
    As there, only what later authors led to is moved, which is little of a long result.
    """
    later = parts.where("first_user is not null").groupBy(*[c for c in parts.columns if c != "user_id"]).agg(F.min("user_id").alias("user_id"))
    firsts = users.select(*group, F.col("user_id").alias("first_user"))
    kept = later.join(firsts, [*group, "first_user"], "left_anti")
    return parts.where("first_user is null").unionByName(kept).drop("first_user")


def linked_counts(users: DataFrame, links: DataFrame, addons: DataFrame, group: Sequence[str], webext: str) -> DataFrame:
    """``group + (n)``: how many rows ``linked_addons`` has for each group, without making them; groups with none may lack."""
    firsts = _first_links(links)
    sizes = addons.join(firsts, "id").groupBy("user_id").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_webext").alias("_some"))
    at_once = users.join(sizes, "user_id").select(*group, F.when(F.col(webext), F.col("_some")).otherwise(F.col("_all")).alias("n"))
    later = _later_links(users, links, firsts, group).join(addons, "id").where(_wanted(webext)).select(*group, F.lit(1).cast("bigint").alias("n"))
    return at_once.unionByName(later).groupBy(*group).agg(F.sum("n").alias("n"))


def primary_links(cat: Catalog) -> DataFrame:
    """``(id, user_id)`` of the authors at position 0."""
    return cat.addons_users.where(F.col("position") == 0).select(F.col("addon_id").alias("id"), "user_id")


def convert(
    keys: DataFrame,
    cat: Catalog,
    group: Sequence[str] = (),
    kinds: Sequence[str] | None = None,
    webext_only: bool = False,
    webext: str | None = None,
) -> DataFrame:
    """``group + (id, guid, slug, user_id)``: one row per group and live add-on a key names.

    ``kinds`` lists the kinds the keys can hold, so that a plan for one kind
    never touches the tables the others need. ``webext`` may name a boolean column of
    ``group`` without nulls: where it is true, only WebExtension add-ons count.
    """
    kinds = _kinds_present(kinds)
    addons = shown_addons(cat, webext_only, webext)
    parts = []
    addon_kinds = [k for k in kinds if k in ADDON_KINDS]
    if addon_kinds:
        wanted = keys.where(F.col("kind").isin(*addon_kinds) & F.col("key").isNotNull()).select(*group, "kind", "key").distinct()
        index = addon_keys(addons, addon_kinds, [c for c in addons.columns if c != "id"])
        primary = primary_author(cat.addons_users).withColumnRenamed("addon_id", "id")
        named = wanted.join(index, ["kind", "key"]).where(_wanted(webext))
        parts.append(named.join(primary, "id", "left").select(*group, *RESULT_COLUMNS))
    if "user_id" in kinds:
        by_user = linked_addons(named_users(keys, group), primary_links(cat), addons.distinct(), group, webext)
        parts.append(by_user.select(*group, *RESULT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def keys_with_rows(keys: DataFrame, cat: Catalog, group: Sequence[str], webext: str) -> DataFrame:
    """``group + (kind, key)``: the distinct keys for which ``convert`` has a row.

    The add-ons of a key are reduced to what decides that before they meet the keys.
    """
    addons = shown_addons(cat, webext=webext)
    by_author = addons.join(primary_links(cat), "id").select(F.lit("user_id").alias("kind"), F.col("user_id").cast("string").alias("key"), "_webext")
    index = addon_keys(addons, carry=["_webext"]).drop("id").unionByName(by_author)
    known = index.groupBy("kind", "key").agg(F.max("_webext").alias("_webext"))
    wanted = keys.where(F.col("key").isNotNull()).select(*group, "kind", "key").distinct()
    return wanted.join(known, ["kind", "key"]).where(_wanted(webext)).select(*group, "kind", "key")


def authors(
    keys: DataFrame,
    cat: Catalog,
    group: Sequence[str] = (),
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """``group + (user_id)``: every authorship row of the named add-ons, repeats kept.

    Any guid status counts; links to add-ons missing from the catalog never
    appear. Kind ``user_id`` lists the named users' authorship rows, whether or
    not the add-on exists. Several keys naming one add-on or user do not repeat rows.
    """
    kinds = _kinds_present(kinds)
    parts = []
    au = cat.addons_users.select("addon_id", "user_id")
    if any(k in ADDON_KINDS for k in kinds):
        named = named_addons(keys, cat.addons, group, kinds).withColumnRenamed("id", "addon_id")
        parts.append(au.join(named, "addon_id").select(*group, "user_id"))
    if "user_id" in kinds:
        users = named_users(keys, group)
        parts.append(au.join(users, "user_id").select(*group, "user_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_users(
    keys: DataFrame,
    cat: Catalog,
    group: Sequence[str] = (),
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """``group + (user_id)``, distinct: the users an expansion starts from.

    Seeds are the add-ons the keys name, tombstones and NULL guids included;
    their authors at any position are the seed users. Kind ``user_id`` names
    the seed users directly.
    """
    kinds = _kinds_present(kinds)
    parts = []
    if any(k in ADDON_KINDS for k in kinds):
        named = named_addons(keys, cat.addons, group, kinds).withColumnRenamed("id", "addon_id")
        parts.append(
            cat.addons_users.select("addon_id", "user_id").join(named, "addon_id").select(*group, "user_id")
        )
    if "user_id" in kinds:
        parts.append(named_users(keys, group))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def expand(
    keys: DataFrame,
    cat: Catalog,
    group: Sequence[str] = (),
    kinds: Sequence[str] | None = None,
    webext_only: bool = False,
    webext: str | None = None,
) -> DataFrame:
    """``group + (id, guid, slug, user_id)``: live add-ons sharing an author with a seed.

    Exactly one hop: seeds, their authors, those authors' add-ons. ``user_id``
    is the smallest seed user among the add-on's authors. The WebExtension test
    applies to the returned add-ons, not to the seeds; an authorless seed gives
    nothing. The authorship table is joined on users, never self-joined, so the
    work stays linear in it, and a prolific author's rows are split over tasks.
    ``webext`` is that of ``convert``.
    """
    users = seed_users(keys, cat, group, kinds)
    rows = linked_addons(users, authorships(cat), shown_addons(cat, webext_only, webext), group, webext)
    return rows.select(*group, *RESULT_COLUMNS)


def authorships(cat: Catalog) -> DataFrame:
    """``(id, user_id)`` of all authors, at any position."""
    return cat.addons_users.select(F.col("addon_id").alias("id"), "user_id")
