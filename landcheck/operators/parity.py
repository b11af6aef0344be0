"""The original command-line program's file verdicts, reproduced bug for bug.

Used for parity tests while migrating from the original program.  It judges
every file against the original's fixed layout instead of its contract:

* six columns, by position: two strings, three 32-bit integers and a date, read by
  Spark's CSV parser with the date parsing of Spark 2 (out-of-range parts roll over,
  trailing text is ignored);
* blank lines are skipped, and the first other line is the header;
* the first column is the primary key;
* the tag file's first line is split on pipes; an empty tag file, a missing one,
  one without a second field or a count that is not a plain integer stops the
  original program with an exception, given here as a null ``return_code``;
* the record counts are compared as boxed integers by identity, so any count
  outside -128..127 fails the count check even when it matches.

Checks run in the original order: count (1), name (2), key (3), corrupt rows (4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.session import materialize, spread
from landcheck.sources.tables import IntakeTables

# The original program's hard-wired layout; its first column is the key.
FIXED_LAYOUT = "key STRING, name STRING, number_1 INT, number_2 INT, number_3 INT, day DATE, _corrupt_record STRING"
READER_OPTIONS = {"dateFormat": "dd-MM-yyyy"}
DATE_POLICY = "spark.sql.legacy.timeParserPolicy"

PARSE_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Range of the JVM's cached boxed integers, inside which identity equals value equality.
BOX_CACHE_LOW, BOX_CACHE_HIGH = -128, 127


def _reader_metrics(delivery_lines: DataFrame) -> DataFrame:
    """Per delivery with lines that aren't blank: rows, distinct keys and corrupt rows as the CSV reader gives them.

    The header is counted like a row at first and taken off at the end, so that one
    aggregate is enough whichever line it is.
    """
    lines = spread(delivery_lines.where(F.col("line").rlike(r"[^\x00-\x20]")).select("delivery_id", "line_no", "line"))
    row = F.from_csv("line", FIXED_LAYOUT, READER_OPTIONS)
    rows = lines.select("delivery_id", "line_no", row.alias("row")).select(
        "delivery_id", "line_no", F.col("row.key").alias("key"), F.col("row._corrupt_record").isNotNull().cast("int").alias("corrupt")
    )
    per_key = rows.groupBy(F.struct("delivery_id", "key").alias("dk")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("corrupt").alias("corrupt"), F.min(F.struct("line_no", "corrupt")).alias("first")
    )
    header = F.min(F.struct("first.line_no", "first.corrupt", "n"))
    return per_key.groupBy(F.col("dk.delivery_id").alias("delivery_id")).agg(
        (F.sum("n") - 1).alias("actual_count"),
        (F.count(F.lit(1)) - (header["n"] == 1).cast("int")).alias("distinct_keys"),
        (F.sum("corrupt") - header["corrupt"]).alias("malformed_rows"),
    )


def _with_old_dates(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed and written while the session parses dates as Spark 2 did."""
    conf = df.sparkSession.conf
    policy = conf.get(DATE_POLICY)
    conf.set(DATE_POLICY, "LEGACY")
    try:
        return materialize(df, name)
    finally:
        conf.set(DATE_POLICY, policy)


def legacy_verdict(t: IntakeTables) -> DataFrame:
    """Per delivery: the original program's metrics and exit code (null where it would crash)."""
    metrics = _with_old_dates(_reader_metrics(t.delivery_lines), "reader_metrics")
    tags = (
        t.manifests.groupBy("tag_path")
        .agg(F.max_by("body", "modified_at").alias("body"))
        .select(
            "tag_path",
            F.split(F.regexp_extract("body", r"^([^\r\n]*)", 1), r"\|").alias("parts"),
            (F.length("body") > 0).alias("readable"),
        )
    )
    d = t.deliveries.select("delivery_id", "data_path", "tag_path")
    j = d.join(metrics, "delivery_id", "left").join(tags, "tag_path", "left")
    count_text = F.get(F.col("parts"), 1)
    declared_count = F.when(
        F.regexp_like(count_text, F.lit(PARSE_INT_PATTERN)), count_text.try_cast("long")
    )
    actual = F.coalesce("actual_count", F.lit(0)).cast("long")
    crashed = F.coalesce(~F.col("readable"), F.lit(True)) | declared_count.isNull()
    same_box = (declared_count == actual) & actual.between(BOX_CACHE_LOW, BOX_CACHE_HIGH)
    actual_name = F.substring_index("data_path", "/", -1)
    declared_name = F.get(F.col("parts"), 0)
    keys = F.coalesce("distinct_keys", F.lit(0)).cast("long")
    bad = F.coalesce("malformed_rows", F.lit(0)).cast("long")
    code = (
        F.when(crashed, F.lit(None).cast("int"))
        .when(~same_box, F.lit(1))
        .when(declared_name != actual_name, F.lit(2))
        .when(keys != actual, F.lit(3))
        .when(bad != 0, F.lit(4))
        .otherwise(F.lit(0))
    )
    return j.select(
        "delivery_id",
        actual_name.alias("actual_name"),
        F.when(~crashed, declared_name).alias("declared_name"),
        actual.alias("actual_count"),
        F.when(~crashed, declared_count).alias("declared_count"),
        keys.alias("distinct_keys"),
        bad.alias("malformed_rows"),
        code.alias("return_code"),
    )
