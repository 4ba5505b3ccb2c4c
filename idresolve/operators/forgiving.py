"""Naming add-ons without regard to case, surrounding white space and the form of accents."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idresolve.functions.expressions import is_live, lookup_key, strip_surrounding_space
from idresolve.operators import resolve
from idresolve.operators.catalog import addon_keys, primary_author
from idresolve.operators.heavy import join_split
from idresolve.sources.tables import Catalog


def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower().replace("ς", "σ")), na_action="ignore")


def folded(text: Column | str) -> Column:
    """The form in which texts are compared: stripped, in lower case, composed, with one kind of sigma.

    Spark has no function that composes accents, so texts beyond ASCII, and only they, go
    through Python in Arrow batches.
    """
    text = strip_surrounding_space(text)
    plain = text.rlike(r"\A[\x00-\x7F]*\z")
    return F.when(plain, F.lower(text)).otherwise(F.pandas_udf(_fold, "string")(F.when(~plain, text)))


def folded_keys(lines: DataFrame) -> DataFrame:
    """``lines`` with the ``key`` that each names forgivingly; lines that can name nothing are left out."""
    return lines.withColumn("key", lookup_key("kind", folded("line"))).where("key is not null")


def _named_by_value(keyed: DataFrame, cat: Catalog, group: Sequence[str]) -> DataFrame:
    """``group + (kind, line, id)`` for keys read as an id, guid or slug."""
    live = cat.addons.where(is_live("guid")).select("id", folded("guid").alias("guid"), folded("slug").alias("slug"))
    return keyed.join(addon_keys(live), ["kind", "key"]).select(*group, "kind", "line", "id")


def forgiving_matches(lines: DataFrame, cat: Catalog, group: Sequence[str] = ("list_id",)) -> DataFrame:
    """``group + (kind, line, id, guid, slug, user_id)``: live add-ons that ``group + (kind, line)`` name, forgivingly.

    A guid or slug is named by a line that folds to the same text; a number by a line whose
    folded text spells it. Rows of kind ``user_id`` carry the named author.
    """
    keyed = folded_keys(lines)
    stored = cat.addons.select("id", "guid", "slug")
    ids = _named_by_value(keyed, cat, group)
    primary = primary_author(cat.addons_users).withColumnRenamed("addon_id", "id")
    by_value = ids.join(stored, "id").join(primary, "id", "left")
    users = keyed.where(F.col("kind") == "user_id")
    by_user = resolve.convert_matches(users, cat, group, ["user_id"]).join(users.select(*group, "key", "line"), [*group, "key"])
    columns = [*group, "kind", "line", *resolve.RESULT_COLUMNS]
    return by_value.select(columns).unionByName(by_user.select(columns))


def smallest_matches(lines: DataFrame, cat: Catalog, group: Sequence[str] = ("list_id",)) -> DataFrame:
    """``group + (line, id)``: the add-ons of ``forgiving_matches``, but of a named author's only the smallest."""
    keyed = folded_keys(lines)
    live = cat.addons.where(is_live("guid")).select("id")
    by_author = resolve.primary_links(cat).join(live, "id").groupBy(F.col("user_id").cast("string").alias("key")).agg(F.min("id").alias("id"))
    by_user = keyed.where(F.col("kind") == "user_id").join(by_author, "key")
    return _named_by_value(keyed, cat, group).select(*group, "line", "id").unionByName(by_user.select(*group, "line", "id"))


def forgiving_authors(lines: DataFrame, cat: Catalog) -> DataFrame:
    """``(list_id, webext, id, guid, slug, user_id, exact)``: add-ons of the authors that lines of kind ``user_id`` name.

    ``exact`` says whether a line names one of the add-on's authors as it stands. Add-ons with one
    author at position 0, nearly all, are joined last and need no folding.
    """
    group = ["list_id", "webext"]
    plain = lookup_key("kind", "line").isNotNull()
    keyed = folded_keys(lines.where(F.col("kind") == "user_id")).groupBy(*group, F.col("key").cast("bigint").alias("user_id"))
    users = keyed.agg(F.max(plain).alias("exact"))
    links = resolve.primary_links(cat).distinct()
    tied = links.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("_tied"))
    addons = resolve.shown_addons(cat, webext="webext").distinct().join(links.join(tied, "id"), "id")
    met = join_split(addons, users, "user_id", links).where(~F.col("webext") | F.col("_webext"))
    columns = [*group, *resolve.RESULT_COLUMNS, "exact"]
    folded_rows = met.where("_tied").groupBy(*group, "id", "guid", "slug").agg(F.min("user_id").alias("user_id"), F.max("exact").alias("exact"))
    return met.where("not _tied").select(columns).unionByName(folded_rows.select(columns))
