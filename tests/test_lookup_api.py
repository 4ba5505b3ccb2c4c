"""The one-call lookup: dispatch by settings, validation, and text rendering."""

from __future__ import annotations

import pytest

from idresolve.operators import lookup as api


def test_convert_by_default_columns(spark, cat):
    lines = api.identifier_list(spark, ["one@example.org", "@five", "", "one@example.org"])
    rows = api.lookup(lines, cat)
    assert rows.columns == ["id", "guid", "slug", "user_id"]
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "one@example.org", "alpha", 20), (5, "@five", "a,b", None)]


def test_only_user_id_lists_authors(spark, cat):
    rows = api.lookup(api.identifier_list(spark, ["1", "2"]), cat, kind="id", columns=["user_id"])
    assert sorted(r.user_id for r in rows.collect()) == [10, 10, 20, 30]


def test_expand_appends_user_id_once(spark, cat):
    rows = api.lookup(api.identifier_list(spark, ["1"]), cat, kind="id", columns=["guid", "id"], expand=True)
    assert rows.columns == ["guid", "id", "user_id"]
    single = api.lookup(api.identifier_list(spark, ["1"]), cat, kind="id", columns=["slug"], expand=True)
    assert single.columns == ["slug"]


def test_auto_reads_numeric_slug_as_id(spark, cat):
    assert api.lookup(api.identifier_list(spark, ["123"]), cat).count() == 0
    assert api.lookup(api.identifier_list(spark, ["123"]), cat, kind="slug").count() == 1


@pytest.mark.parametrize(
    "kind, columns",
    [("GUID", ["id"]), (" id", ["id"]), ("auto", []), ("auto", ["id", "id"]), ("auto", ["name"])],
)
def test_bad_settings_raise(spark, cat, kind, columns):
    with pytest.raises(ValueError):
        api.lookup(api.identifier_list(spark, ["1"]), cat, kind=kind, columns=columns)


def test_text_and_sections(spark, cat):
    rows = api.lookup(api.identifier_list(spark, ["0", "5"]), cat, kind="id", columns=["id", "slug"])
    text = sorted((r.is_header, r.text) for r in api.lookup_text(rows).collect())
    assert text == [(False, "0,zero"), (False, "5,a\\,b"), (True, "id,slug")]
    parts = api.partition_list(api.identifier_list(spark, ["slug", "123", "@g", "", "7"]))
    assert [(r.line, r.kind) for r in api.sections(parts).collect()] == [("123", "id"), ("7", "id"), ("@g", "guid"), ("slug", "slug")]
    with pytest.raises(ValueError):
        api.partition_list(parts, ["user_id"])
