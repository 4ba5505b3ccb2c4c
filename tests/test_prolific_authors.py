"""Lookups by author: each add-on once with its smallest named author, however many lists name a prolific one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from idresolve.operators import resolve
from idresolve.operators.forgiving import forgiving_authors
from idresolve.sources.keyindex import AUTHOR_PARTS, key_index_rows
from idresolve.sources.tables import Catalog
from tests.conftest import rows_of

FLAGGED = ["list_id", "webext"]


@pytest.fixture(scope="module")
def made_up(spark):
    """Links of 60 add-ons, most of them by author 5, and lists that name some authors."""
    pick = random.Random(7)
    links = {(addon, 5) for addon in range(50)} | {(pick.randrange(60), pick.randrange(10)) for _ in range(60)}
    users = {(number, number % 2 == 0, pick.randrange(10)) for number in range(12) for _ in range(4)} | {(1, False, 5)}
    addons = [(addon, f"g{addon}", f"s{addon}", addon % 3 == 0) for addon in range(60)]
    return (
        links, users, addons,
        spark.createDataFrame(sorted(links), "id long, user_id long"),
        spark.createDataFrame(sorted(users), "list_id long, webext boolean, user_id long"),
        spark.createDataFrame(addons, "id long, guid string, slug string, _webext boolean"),
    )


def test_addons_come_once_with_their_smallest_named_author(made_up):
    links, users, addons, link_rows, user_rows, addon_rows = made_up
    want = {}
    for number, webext, user in users:
        for addon, author in links:
            if author == user and (addons[addon][3] or not webext):
                want[number, addon] = min(user, want.get((number, addon), user))
    got = resolve.linked_addons(user_rows, link_rows, addon_rows, FLAGGED, "webext").select("list_id", "id", "user_id")
    assert rows_of(got) == sorted((*pair, user) for pair, user in want.items())


def test_rows_are_counted_without_making_them(made_up):
    *_, link_rows, user_rows, addon_rows = made_up
    made = resolve.linked_addons(user_rows, link_rows, addon_rows, FLAGGED, "webext").groupBy(FLAGGED).agg(F.count(F.lit(1)).alias("n"))
    counted = resolve.linked_counts(user_rows, link_rows, addon_rows, FLAGGED, "webext").where("n > 0")
    assert rows_of(counted) == rows_of(made)


def _catalog(spark, links) -> Catalog:
    addons = spark.range(60).selectExpr("id", "concat('g', id) as guid", "concat('s', id) as slug")
    authors = spark.createDataFrame(links, "addon_id long, user_id long, position int")
    return Catalog(addons, authors, spark.createDataFrame([], "id long, addon_id long"), spark.createDataFrame([], "version_id long, is_webextension int"))


def test_index_deals_a_prolific_author_over_several_entries(spark):
    index = key_index_rows(_catalog(spark, [(addon, 5, 0) for addon in range(60)])).where("entry like 'user_id:5:%'")
    assert index.count() == 60
    assert 8 < index.select("entry").distinct().count() <= AUTHOR_PARTS


def test_forgiving_row_is_exact_if_any_of_its_authors_is_named_as_is(spark):
    cat = _catalog(spark, [(1, 5, 0), (1, 6, 0), (2, 5, 0), (3, 6, 0)])
    lines = spark.createDataFrame([(1, False, "user_id", " 5"), (1, False, "user_id", "6")], "list_id long, webext boolean, kind string, line string")
    assert rows_of(forgiving_authors(lines, cat).select("id", "user_id", "exact")) == [(1, 5, True), (2, 5, False), (3, 6, True)]


def test_keys_with_rows_have_one_row_a_key(spark):
    cat = _catalog(spark, [(addon, 5, 0) for addon in range(60)])
    keys = spark.createDataFrame([(1, False, "user_id", "5"), (2, True, "user_id", "5"), (3, False, "user_id", "9")], "list_id long, webext boolean, kind string, key string")
    assert rows_of(resolve.keys_with_rows(keys, cat, FLAGGED, "webext")) == [(1, False, "user_id", "5")]


def test_parts_of_a_lookup_settle_to_the_whole(spark, made_up):
    *_, link_rows, user_rows, addon_rows = made_up
    parts = lambda rows: resolve.linked_parts(rows, link_rows, addon_rows, FLAGGED, "webext")
    even = F.col("user_id") % 2 == 0
    both = parts(user_rows.where(even)).unionByName(parts(user_rows.where(~even)))
    whole = resolve.linked_addons(user_rows, link_rows, addon_rows, FLAGGED, "webext")
    assert rows_of(resolve.settled(both, user_rows, FLAGGED).select(*whole.columns)) == rows_of(whole)
    assert both.count() > whole.count()
