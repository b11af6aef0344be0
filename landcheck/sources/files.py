"""Data, tag and contract files read as they landed: numbered lines, whole texts and file ends.

Every reader takes a file or folder and returns one ``file_path`` column as Spark's
file metadata gives it, so the results of different readers can be joined.  A file
that cannot be read yields no rows and does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.session import materialize

TOLERANT = {"recursiveFileLookup": "true", "ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, line)`` for every line of every file, numbered from 1.

    Lines end at LF, CR or CRLF; a byte-order mark at the start of a file is left
    out.  A large file is read in blocks by many tasks.  Each line keeps its place
    within its task, and a line's number is its place in its block plus the lines
    of the file's earlier blocks.  Only the counts per block are shuffled and
    ordered.  The lines are written once first, so both steps see the same places.
    """
    placed = materialize(
        spark.read.options(**TOLERANT).text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "file_lines",
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("file_path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return placed.join(blocks, ["file_path", "block"]).select("file_path", line_no.cast("int").alias("line_no"), "line")


def file_texts(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, body)``: the whole text of each small file, such as tag files and contracts."""
    texts = spark.read.options(**TOLERANT).text(path, wholetext=True)
    return texts.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


def file_ends(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, byte_size, ends_with_break)`` of files that hold bytes, reading only each file's last one."""
    files = spark.read.format("binaryFile").options(**TOLERANT).load(path)
    files = files.select(F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("byte_size"))

    def read_ends(frames):
        from pyarrow import fs

        def ends_with_break(uri: str, size: int) -> bool | None:
            if size == 0:
                return False
            try:
                store, name = fs.FileSystem.from_uri(uri)
                with store.open_input_file(name) as file:
                    file.seek(size - 1)
                    return file.read(1) in (b"\n", b"\r")
            except OSError:
                return None

        for frame in frames:
            ends = [ends_with_break(uri, size) for uri, size in zip(frame["file_path"], frame["byte_size"])]
            yield frame.assign(ends_with_break=ends)

    return files.mapInPandas(read_ends, "file_path STRING, byte_size BIGINT, ends_with_break BOOLEAN")
