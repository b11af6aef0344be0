"""CSV records of landed files, whose quoted values may hold line breaks.

Whether a line break ends a record depends on all quotes before it in the file.  So
each line is first described by what it does to either state, outside or inside a
quoted span, and each block of a file by what all its lines do together.  An ordered
pass over the blocks, which are few, then tells in which state each block starts.
The text is shuffled once, by block, so no task holds more than a block, however
large the file; only the lines of records with line breaks meet again afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.functions.csv_text import opens_span, split_fields
from landcheck.session import materialize
from landcheck.sources.files import TOLERANT

BOM_BYTES = 3


def _run_states(rows: DataFrame, window) -> DataFrame:
    """Add ``after``: the state after each row of a window that starts outside, and one that starts inside a span.

    ``effect`` holds the state (0 outside, 1 inside) in which a row leaves either of
    them.  A row changes both, changes neither, or gives both the same state; so the
    state is that of the last row of the third kind, changed as often as rows of the
    first kind follow.
    """
    outside, inside = F.get("effect", F.lit(0)), F.get("effect", F.lit(1))
    swaps = F.sum(F.when(outside > inside, 1).otherwise(0)).over(window)
    settled = F.last(F.when(outside == inside, outside - F.col("swaps")), ignorenulls=True).over(window)
    after = [F.pmod(F.coalesce("settled", F.lit(start)) + F.col("swaps"), F.lit(2)).cast("int") for start in (0, 1)]
    rows = rows.withColumn("swaps", swaps).withColumn("settled", settled)
    return rows.withColumn("after", F.array(*after)).drop("swaps", "settled")


def _both(rule) -> Column:
    """``rule(start)`` for both states in which a block may start."""
    return F.array(*(rule(F.lit(start)) for start in (0, 1)))


def _described_lines(spark: SparkSession, path: str, escape: str) -> DataFrame:
    """Every line with its line break, and what follows from either state at the start of its block."""
    read = spark.read.options(**TOLERANT).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("place"),
        F.split("value", r"\r(?!\z)").alias("parts"),
    )
    ended = F.transform("parts", lambda x, i: F.concat(x, F.when(i < F.size("parts") - 1, F.lit("\r")).otherwise(F.lit("\n"))))
    lines = read.select("file_path", "block", "file_size", "place", F.posexplode(ended).alias("part", "text"))
    effect = F.array(*(opens_span(text, escape).cast("int") for text in (F.col("text"), F.concat(F.lit('"'), F.col("text")))))
    window = Window.partitionBy("file_path", "block").orderBy("place", "part")
    states = _run_states(lines.withColumn("effect", effect), window)
    return (
        states.withColumn("before", _both(lambda start: F.coalesce(F.lag(F.get("after", start)).over(window), start)))
        .withColumn("ends", _both(lambda start: F.sum(1 - F.get("after", start)).over(window)))
        .withColumn("line", F.row_number().over(window))
        .drop("place", "part", "effect")
    )


def _block_starts(lines: DataFrame) -> DataFrame:
    """For each block its first state, the lines and records before it, and whether the file lacks a last line break."""
    last = F.max_by(F.struct("after", "ends", "line"), "line").alias("last")
    size = F.sum(F.octet_length("text")).alias("size")
    blocks = lines.groupBy("file_path", "block").agg(last, size, F.first("file_size").alias("file_size"))
    window = Window.partitionBy("file_path").orderBy("block")
    states = _run_states(blocks.withColumn("effect", F.col("last.after")), window)
    states = states.withColumn("start", F.coalesce(F.lag(F.get("after", F.lit(0))).over(window), F.lit(0)))
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    # The reader gives the last line like all others, and leaves out a byte-order mark.
    surplus = F.sum("size").over(Window.partitionBy("file_path")) - F.col("file_size")
    return states.select(
        "file_path",
        "block",
        "start",
        total(F.col("last.line")).alias("lines_before"),
        total(F.get("last.ends", F.col("start"))).alias("records_before"),
        surplus.isin(1, 1 - BOM_BYTES).alias("unfinished"),
    )


def file_records(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """``(file_path, record_no, first_line, values)`` for every CSV record of every file.

    A record ends at an LF, CR or CRLF outside quoted spans, or at the end of the
    file; the header and empty records count.  ``first_line`` is the number of the
    line where it starts.  Inside a span, ``escape`` says how a quote is written:
    ``"`` for doubled quotes, or a backslash.  Line breaks inside values are kept as
    they are.  A span that is never closed runs to the end of the file.  Files are
    cut at LF, so one without any is read by a single task.
    """
    lines = materialize(_described_lines(spark, path, escape), "record_lines")
    start = F.col("start")
    placed = lines.join(_block_starts(lines), ["file_path", "block"]).select(
        "file_path",
        (F.col("records_before") + F.get("ends", start) + F.get("after", start)).alias("record_no"),
        (F.col("lines_before") + F.col("line")).alias("line_no"),
        ((F.get("before", start) == 0) & (F.get("after", start) == 0)).alias("whole"),
        (F.get("after", start) == 0).alias("closed"),
        "unfinished",
        "text",
    )
    texts = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"])
    joined = placed.where("NOT whole").groupBy("file_path", "record_no").agg(
        F.min("line_no").alias("line_no"),
        F.bool_or("closed").alias("closed"),
        F.first("unfinished").alias("unfinished"),
        F.array_join(texts, "").alias("text"),
    )
    records = placed.where("whole").drop("whole").unionByName(joined)
    text = (
        F.when(F.col("closed"), F.regexp_replace("text", r"(?:\r\n|\r|\n)\z", ""))
        .when(F.col("unfinished"), F.regexp_replace("text", r"\n\z", ""))
        .otherwise(F.col("text"))
    )
    return records.select(
        "file_path",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("line_no").cast("int").alias("first_line"),
        split_fields(text, escape).alias("values"),
    )
