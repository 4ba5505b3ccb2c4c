"""Users' identifier files landed as they arrive, every line once and numbered by its place in its file.

The file stream hands every file to exactly one batch, whole, however large it is and
over however many tasks it is split. So a batch can number the lines of its files without
looking at earlier ones, and a batch replayed after a stop gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idresolve.sources.linefiles import DEFAULT_LIST_ID_PATTERN, lines_before, placed_in_blocks
from idresolve.streaming.landing import append_batch, read_table_or_none


def number_lines(pieces: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` from what stands between line feeds (``value``), with its file, block and file size.

    A carriage return ends a line too, and one before a line feed belongs to it. Lines stay in the
    task that reads them; what they need to know of other blocks is at most a row per file and split.
    """
    counted = pieces.withColumn("lines", F.split(F.regexp_replace("value", r"\r\z", ""), "\r")).withColumn("n", F.size("lines"))
    blocks = counted.groupBy("file", "block", "size").agg(F.sum("n").alias("n"), F.sum(F.octet_length("value") + F.lit(1)).alias("bytes"))
    # Spark's reader drops a byte order mark; the file is then longer than what was read of it
    marked = F.col("size") - F.sum("bytes").over(Window.partitionBy("file")) > 1
    starts = lines_before(blocks).select("file", "block", "earlier", marked.alias("marked")).where("block > 0 or marked")
    placed = placed_in_blocks(counted.select("file", "block", "n", "lines")).join(F.broadcast(starts), ["file", "block"], "left")
    each = placed.select("file", "earlier", "before", "marked", F.posexplode("lines").alias("place", "line"))
    number = F.coalesce("earlier", F.lit(0)) + F.col("before") + F.col("place") + 1
    first = F.col("marked") & (number == 1)
    return each.select("file", number.alias("line_no"), F.when(first, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))


class LineFiles:
    """Lands text files under ``folder`` as rows of list, line number and line.

    The first group of ``list_id_pattern``, a regular expression over a file's path, is its list id.
    """

    def __init__(self, folder: str, list_id_pattern: str = DEFAULT_LIST_ID_PATTERN):
        self.folder = folder.rstrip("/")
        self.list_id_pattern = list_id_pattern

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        list_id = F.regexp_extract("file", self.list_id_pattern, 1).try_cast("bigint")
        append_batch(number_lines(batch).select(list_id.alias("list_id"), "line_no", "line"), f"{self.folder}/lines", batch_id)

    def run(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start or resume the stream over the text files at ``source``, a folder or glob; it ends with what is there."""
        reader = spark.readStream.option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        names = {"file": "file_path", "block": "file_block_start", "size": "file_size"}
        pieces = reader.text(source).select("value", *[F.col(f"_metadata.{of}").alias(name) for name, of in names.items()])
        writer = pieces.writeStream.foreachBatch(self)
        return writer.option("checkpointLocation", f"{self.folder}/_progress").trigger(availableNow=True).start()

    def result(self, spark: SparkSession) -> DataFrame:
        lines = read_table_or_none(spark, f"{self.folder}/lines")
        if lines is None:
            return spark.createDataFrame([], "list_id bigint, line_no bigint, line string")
        return lines.select("list_id", "line_no", "line")
