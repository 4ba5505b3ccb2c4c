"""Declared schemas of the catalog and of the submitted identifier lists.

Tables are read with these schemas instead of inferring them, so a job fails
fast on a wrong column type and the Parquet reader prunes to what it needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("guid", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

ADDONS_USERS = T.StructType(
    [
        T.StructField("addon_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

VERSIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("addon_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("created", T.TimestampType()),
    ]
)

FILES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("version_id", T.LongType()),
        T.StructField("is_webextension", T.IntegerType()),
        T.StructField("created", T.TimestampType()),
    ]
)

ID_LISTS = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("command", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("expand", T.BooleanType()),
        T.StructField("webext", T.BooleanType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

ID_LINES = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TABLES = {
    "addons": ADDONS,
    "addons_users": ADDONS_USERS,
    "versions": VERSIONS,
    "files": FILES,
    "id_lists": ID_LISTS,
    "id_lines": ID_LINES,
}
