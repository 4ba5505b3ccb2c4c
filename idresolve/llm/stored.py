"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from idresolve.session import ensure_checkpoint_dir


def row_and(rows: DataFrame, columns: str) -> StructType:
    """Schema of the column ``row`` of ``rows``, whatever its fields are named, and more ``columns``."""
    return StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(columns).fields])


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
