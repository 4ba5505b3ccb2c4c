"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from idresolve.session import local_session
from idresolve.sources.tables import Catalog

TABLE_NAMES = ("addons", "addons_users", "versions", "files", "id_lists", "id_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="idresolve-tests-")
    session = local_session(
        "idresolve-tests",
        cores="4",
        extra={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": os.path.join(folder, "checkpoints")},
    )
    session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


# A nine-add-on catalog holding the awkward cases: id 0, a tombstone, a NULL
# guid, a slug with a comma, a numeric slug, add-ons with no author, with no
# author at position 0 and with two, an authorship row of a missing add-on,
# and repeated file rows.
@pytest.fixture(scope="session")
def cat(spark):
    addons = spark.createDataFrame(
        [
            (0, "zero@example.org", "zero"),
            (1, "one@example.org", "alpha"),
            (2, "{00000000-0000-4000-8000-000000000002}", "beta"),
            (3, "guid-reused-by-pk-1", "old-alpha"),
            (4, None, "no-guid"),
            (5, "@five", "a,b"),
            (6, "six@example.org", None),
            (7, "seven@example.org", "gamma"),
            (8, "eight@example.org", "123"),
        ],
        "id long, guid string, slug string",
    )
    addons_users = spark.createDataFrame(
        [(0, 50, 0), (1, 20, 0), (1, 10, 1), (2, 30, 0), (2, 10, 1), (3, 40, 0), (4, 20, 0), (6, 40, 1), (7, 30, 0),
         (8, 70, 0), (8, 60, 0), (99, 10, 0)],
        "addon_id long, user_id long, position int",
    )
    versions = spark.createDataFrame([(100, 1), (101, 1), (200, 2), (300, 3), (600, 6), (700, 7), (800, 8)], "id long, addon_id long")
    files = spark.createDataFrame(
        [(100, 0), (101, 1), (101, 1), (200, 0), (300, 1), (600, None), (700, 1)], "version_id long, is_webextension int"
    )
    return Catalog(addons, addons_users, versions, files)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()
