"""Ranges of lines that a re-sent file inserted, removed or moved.

Both files are cut into chunks where the hash of the last few lines says so.  A change
therefore moves no cut beyond its own chunk, and equal stretches of both files yield
equal chunks wherever they stand.  Most lines are matched as parts of chunks; only the
lines of changed chunks are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.operators.numbering import numbered
from landcheck.operators.redelivery import resend_pairs
from landcheck.session import materialize
from landcheck.sources.tables import IntakeTables

# Lines whose hashes decide together whether a chunk ends.
ROLLING_LINES = 3


def _chunked_lines(t: IntakeTables, pairs: DataFrame, block_lines: int, chunk_lines: int) -> DataFrame:
    """Every line of both files of each re-send, by its hash, with the chunk it belongs to."""
    sides = pairs.select("delivery_id", F.explode(F.array(
        F.struct(F.col("delivery_id").alias("member"), F.lit(True).alias("is_new")),
        F.struct(F.col("replaces_delivery_id").alias("member"), F.lit(False).alias("is_new")),
    )).alias("side")).select("delivery_id", "side.*")
    hashed = t.delivery_lines.select(F.col("delivery_id").alias("member"), "line_no", F.xxhash64("line").alias("content"))
    lines = hashed.join(sides, "member").drop("member").withColumn("block", F.floor(F.col("line_no") / block_lines))
    window = Window.partitionBy("delivery_id", "is_new", "block").orderBy("line_no")
    rolling = F.bit_xor("content").over(window.rowsBetween(1 - ROLLING_LINES, 0))
    ends = F.when(F.pmod(rolling, F.lit(chunk_lines)) == 0, 1).otherwise(0)
    earlier = F.sum("ends").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return lines.withColumn("ends", ends).withColumn("chunk", F.coalesce(earlier, F.lit(0))).drop("ends")


def _matches(parts: DataFrame, place: Column) -> DataFrame:
    """Pairs of equal parts of the new and the old file: the first with the first, the second with the second."""
    placed = numbered(parts, ["delivery_id", "is_new", "content"], place, "line_no")
    new = placed.where("is_new").withColumnRenamed("line_no", "new_first")
    old = placed.where("NOT is_new").select("delivery_id", "content", "place", F.col("line_no").alias("old_first"))
    return new.join(old, ["delivery_id", "content", "place"])


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    """Runs that continue each other in both files, made into one."""
    window = Window.partitionBy(*keys).orderBy("new_first")
    follows = [F.col(first) == F.lag(F.col(first) + F.col("n")).over(window) for first in ("new_first", "old_first")]
    starts = F.when(follows[0] & follows[1], 0).otherwise(1)
    grouped = runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(window)).groupBy(*keys, "run")
    return grouped.agg(F.min("new_first").alias("new_first"), F.min("old_first").alias("old_first"), F.sum("n").alias("n")).drop("run")


def _moved(runs: DataFrame) -> DataFrame:
    """The runs to take out so that all others stand in the same order in both files.

    Where two neighbours have changed places, the shorter one counts as moved.  What is
    left may have new neighbours in the wrong order, so this is repeated until none are.
    """
    window = Window.partitionBy("delivery_id").orderBy("new_first")
    run = F.struct("n", "old_first")
    before, after = F.lag(run).over(window), F.lead(run).over(window)
    crossed = ((before["old_first"] > F.col("old_first")) & (before > run)) | ((after["old_first"] < F.col("old_first")) & (after > run))
    found = runs.limit(0)
    while True:
        judged = materialize(runs.withColumn("moved", F.coalesce(crossed, F.lit(False))), "judged_runs")
        moved = judged.where("moved").drop("moved")
        if moved.isEmpty():
            return found
        found, runs = found.unionByName(moved), judged.where("NOT moved").drop("moved")


def _gaps(runs: DataFrame, first: str, sizes: DataFrame) -> DataFrame:
    """Line ranges of one file that no run covers; ``sizes`` holds the number of its lines."""
    ends = sizes.select("delivery_id", F.explode(F.array(F.lit(0).cast("long"), F.col("lines") + 1)).alias("first"), F.lit(1).alias("n"))
    covered = runs.select("delivery_id", F.col(first).alias("first"), "n").unionByName(ends)
    following = F.lead("first").over(Window.partitionBy("delivery_id").orderBy("first"))
    gaps = covered.select("delivery_id", (F.col("first") + F.col("n")).alias("first"), (following - 1).alias("last"))
    return gaps.where("first <= last")


def changed_ranges(t: IntakeTables, block_lines: int = 10_000, chunk_lines: int = 32) -> DataFrame:
    """One row per range of lines that a re-send inserted, removed or moved; unchanged files give none.

    ``first_line`` and ``last_line`` are physical line numbers in the new file, the
    ``old_`` columns those in the replaced one; an inserted range has no old place and a
    removed one no new place.  The new file is the old one without the removed and moved
    lines, with the inserted and moved ones put at their new places.  No more lines are
    inserted or removed than the two files differ by.  Lines are compared by 64-bit
    hashes.  The lines of a file must be numbered from 1 without gaps.

    Chunks hold about ``chunk_lines`` lines.  Lines are ordered in blocks of
    ``block_lines``, so a huge file is spread over many tasks; only the ranges of a
    re-send are put in order by a single one.
    """
    pairs = materialize(resend_pairs(t.deliveries), "resends")
    lines = materialize(_chunked_lines(t, pairs, block_lines, chunk_lines), "chunked_lines")
    chunk = ["delivery_id", "is_new", "block", "chunk"]
    contents = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "content"))), lambda x: x["content"])
    chunks = lines.groupBy(*chunk).agg(F.xxhash64(contents).alias("content"), F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n"))
    chunks = materialize(chunks, "chunks")
    place = F.floor(F.col("line_no") / block_lines)
    equal = materialize(_matches(chunks, place), "equal_chunks")

    matched = equal.select("delivery_id", F.explode(F.array(
        F.struct(F.lit(True).alias("is_new"), F.col("new_first").alias("line_no")),
        F.struct(F.lit(False).alias("is_new"), F.col("old_first").alias("line_no")),
    )).alias("part")).select("delivery_id", "part.*")
    # A chunk is known by its first line.
    changed = chunks.join(matched, ["delivery_id", "is_new", "line_no"], "left_anti").select(*chunk)
    rest = materialize(lines.join(changed, chunk, "left_semi").drop("block", "chunk"), "changed_lines")
    single = _matches(rest.withColumn("n", F.lit(1).cast("long")), place)

    columns = ["delivery_id", "new_first", "old_first", "n"]
    runs = equal.select(*columns).unionByName(single.select(*columns))
    runs = _joined(runs.withColumn("block", F.floor(F.col("new_first") / block_lines)), "delivery_id", "block").drop("block")
    runs = materialize(_joined(runs, "delivery_id"), "equal_runs")

    sizes = lines.groupBy("delivery_id").agg(F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old"))
    none = F.lit(None).cast("long")
    inserted = _gaps(runs, "new_first", sizes.select("delivery_id", F.col("new").alias("lines")))
    removed = _gaps(runs, "old_first", sizes.select("delivery_id", F.col("old").alias("lines")))
    new_last, old_last = (F.col(first) + F.col("n") - 1 for first in ("new_first", "old_first"))
    ranges = (
        inserted.select("delivery_id", F.lit("inserted").alias("change"), F.col("first").alias("first_line"), F.col("last").alias("last_line"), none.alias("old_first_line"), none.alias("old_last_line"))
        .union(removed.select("delivery_id", F.lit("removed"), none, none, "first", "last"))
        .union(_moved(runs).select("delivery_id", F.lit("moved"), "new_first", new_last, "old_first", old_last))
    )
    return pairs.join(ranges, "delivery_id")
