"""Identifier files users upload: one identifier per line, one file per list.

``read_line_files`` turns a folder of such files into rows shaped like
``id_lines``: the list id (taken from the file path), the 1-based line number
within the file, the line exactly as written (spaces kept; the line break
itself, LF, CRLF or CR, removed), and the file's modification time as arrival
time.

Large files are split across tasks by the file reader. Lines are numbered where
they are read, without moving them: the rows of a split (a file's part from
``_metadata.file_block_start`` on) come in order, so a line's number is its place
in the split plus the row count of the splits before it. Only splits that don't
start their file have any before them, so the table of these counts stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_LIST_ID_PATTERN = r"(\d+)[^/]*$"


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``before``: the sum of ``n`` over the earlier rows of the same file and block."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block, n = batch["file"], batch["block"].to_numpy(), batch["n"].to_numpy()
        new = np.ones(len(n), bool)
        new[0] = (file[0].as_py(), block[0]) != last
        new[1:] = pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False) | (block[1:] != block[:-1])
        total = seen + np.cumsum(n, dtype=np.int64) - n
        before = total - np.maximum.accumulate(np.where(new, total, 0))
        last, seen = (file[-1].as_py(), block[-1]), before[-1] + n[-1]
        yield batch.append_column("before", pa.array(before))


def placed_in_blocks(rows: DataFrame) -> DataFrame:
    """Rows just read from files, with ``before``: how many lines stand before each in its block.

    ``rows`` has each row's ``file``, ``block`` and number of lines ``n``, and is in the reader's order.
    """
    return rows.mapInArrow(_places, StructType([*rows.schema, StructField("before", LongType())]))


def lines_before(blocks: DataFrame) -> DataFrame:
    """``blocks`` (``file, block, n`` and more), with ``earlier``: the lines in the blocks before each in its file."""
    return blocks.withColumn("earlier", F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n"))


def read_line_files(
    spark: SparkSession, path: str, list_id_pattern: str = DEFAULT_LIST_ID_PATTERN, line_sep: str | None = None
) -> DataFrame:
    """``(list_id, line_no, line, loaded_at)`` for every line of the text files at ``path``.

    ``list_id_pattern`` is a regular expression over the file's full path whose
    first group is the list id; the default takes the last run of digits in the
    file name, so ``list-42.txt`` and ``42.txt`` both belong to list 42. ``line_sep``
    is what ends a line; by default LF, CRLF and CR all do. With ``"\\n"`` carriage
    returns are part of their lines.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.lit(1).alias("n"),
    )
    blocks = lines_before(raw.groupBy("file", "block").agg(F.sum("n").alias("n")))
    later = blocks.where("block > 0").select("file", "block", "earlier")
    list_id = F.regexp_extract("file", list_id_pattern, 1)
    return placed_in_blocks(raw).join(F.broadcast(later), ["file", "block"], "left").select(
        F.when(list_id != "", list_id.cast("bigint")).alias("list_id"),
        (F.coalesce("earlier", F.lit(0)) + F.col("before") + 1).alias("line_no"),
        "line",
        "loaded_at",
    )
