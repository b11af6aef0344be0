"""Tables written from judged lines: typed tables per contract, quarantine, feed key state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landcheck.operators.contracts import contract_specs
from landcheck.operators.keys import latest_rows_by_key
from landcheck.operators.rows import quarantine_rows
from landcheck.sinks.files import child_names, committed_versions, run_concurrently
from landcheck.sources.tables import IntakeTables

TYPED_VALUE = {"STRING": "string_value", "INTEGER": "int_value", "DATE": "date_value"}
SPARK_TYPE = {"STRING": T.StringType, "INTEGER": T.IntegerType, "DATE": T.DateType}


def column_names(names: list[str | None]) -> list[str]:
    """The contract's column names as a typed table has them.

    They stay as they are, except that one like a column the table adds gets an
    underscore, and one without a name is called ``column_<position>``.
    """
    taken, found = {"delivery_id", "line_no", "is_malformed", *names}, []
    for position, name in enumerate(names, start=1):
        if name is None or name in ("delivery_id", "line_no", "is_malformed"):
            name = name or f"column_{position}"
            while name in taken:
                name += "_"
            taken.add(name)
        found.append(name)
    return found


def date_partition(columns: list[str]) -> str:
    """Name of the business date partition of a table with ``columns``: one that no column has in any case."""
    taken = {c.lower() for c in columns}
    name = "business_date"
    while name in taken:
        name += "_"
    return name


def read_typed_table(spark: SparkSession, root: str, contract_id: int, columns: list[tuple[str, str]]) -> DataFrame:
    """One contract's typed table; ``columns`` lists its (name, type) pairs in contract order."""
    strict = _case_sensitive(spark)
    fields = [T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    names = column_names([name for name, _ in columns])
    fields += [T.StructField(name, SPARK_TYPE[typ]()) for name, (_, typ) in zip(names, columns)]
    fields.append(T.StructField("is_malformed", T.BooleanType()))
    # Files are listed without their date folders, which are no column of the contract.
    reader = strict.read.schema(T.StructType(fields)).option("recursiveFileLookup", "true")
    return reader.parquet(f"{root.rstrip('/')}/contract_id={contract_id}")


def _case_sensitive(spark: SparkSession) -> SparkSession:
    """A session in which columns like ``Code`` and ``code`` are two; the caller's setting stays as it is."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def write_typed_tables(t: IntakeTables, judged: DataFrame, root: str) -> DataFrame:
    """Write one typed Parquet table per accepted contract under ``root/contract_id=<id>``.

    Each table has ``delivery_id``, ``line_no``, the contract's columns named
    as in the contract (see ``column_names``) and typed STRING, INT or DATE (values that do not
    parse are null), and ``is_malformed``; ``read_typed_table`` reads it.  Files lie
    in folders by business date, and a run replaces the rows of the deliveries it
    writes; other deliveries of the same date stay.  The ``rebalance`` hint lets
    adaptive execution split a date holding an outsized share of rows over several
    writers and merge small ones, so files stay few and even.  Typed values are
    staged once, partitioned by contract, so each contract's write reads only its
    rows; the loop is over the accepted contracts that have deliveries, a list
    bounded by the contracts table, and contracts are written several at a time.

    Returns ``(contract_id, rows_written, malformed_rows)`` read back from the
    tables; a contract whose files hold no data line gets 0.
    """
    spark = judged.sparkSession
    root = root.rstrip("/")
    dates = t.deliveries.select("delivery_id", F.col("business_date").alias("date"))
    typed = F.transform("cells", lambda c: F.struct(*(c[value].alias(value) for value in TYPED_VALUE.values())))
    cells = judged.select("contract_id", "delivery_id", "line_no", typed.alias("cells"), F.col("malformed").alias("is_malformed"))
    staged_path = f"{root}_staged"
    cells = cells.join(dates, "delivery_id")
    cells.write.mode("overwrite").partitionBy("contract_id").parquet(staged_path)
    strict = _case_sensitive(spark)
    source = strict.read.schema(cells.schema).parquet(staged_path)

    used = t.deliveries.select("contract_id").distinct().join(
        contract_specs(t.contracts).select("contract_id", "cols"), "contract_id"
    )
    plans = [(r["contract_id"], [(c["name"], c["type"]) for c in r["cols"]]) for r in used.collect()]

    def write_one(contract_id, columns):
        def run():
            out = f"{root}/contract_id={contract_id}"
            names = column_names([name for name, _ in columns])
            partition = date_partition(names)
            own = source.where(F.col("contract_id") == contract_id)
            values = [F.get("cells", i)[TYPED_VALUE[typ]].alias(name) for i, (name, (_, typ)) in enumerate(zip(names, columns))]
            rows = own.select(F.col("date").alias(partition), "delivery_id", "line_no", *values, "is_malformed")
            if child_names(spark, out):
                # A date is rewritten whole, so rows of its other deliveries are carried over.
                old = strict.read.schema(rows.schema).parquet(out)
                old = old.join(own.select(F.col("date").alias(partition)).distinct(), partition, "left_semi")
                old = old.join(own.select("delivery_id").distinct(), "delivery_id", "left_anti")
                rows = rows.unionByName(old)
            rows.hint("rebalance", partition).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(partition).parquet(out)

        return run

    run_concurrently([write_one(cid, cols) for cid, cols in plans])
    if not plans:
        return spark.createDataFrame([], "contract_id BIGINT, rows_written BIGINT, malformed_rows BIGINT")
    # Every table has ``delivery_id`` and ``is_malformed``, so one scan of all files
    # counts all tables, limited to the deliveries just written.
    back = (
        strict.read.schema("delivery_id BIGINT, is_malformed BOOLEAN")
        .option("recursiveFileLookup", "true")
        .parquet(root)
        .select(
            F.regexp_extract("_metadata.file_path", r"/contract_id=(-?[0-9]+)/", 1).cast("long").alias("contract_id"),
            "delivery_id",
            "is_malformed",
        )
        .join(source.select("contract_id", "delivery_id").distinct(), ["contract_id", "delivery_id"], "left_semi")
    )
    counts = back.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_malformed").alias("malformed")
    )
    written = spark.createDataFrame([(cid,) for cid, _ in plans], "contract_id BIGINT")
    return written.join(counts, "contract_id", "left").select(
        "contract_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows_written"),
        F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed_rows"),
    )


def write_table(rows: DataFrame, root: str) -> DataFrame:
    """Write ``rows`` as the next version ``root/v=<n>/rows`` of a table and return it read back.

    The greatest version that Spark has marked as complete is the current table;
    results of earlier runs that are still being read stay whole.
    """
    versions = committed_versions(rows.sparkSession, root, "rows")
    target = f"{root}/v={versions[-1] + 1 if versions else 0}/rows"
    rows.write.mode("overwrite").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def write_quarantine(judged: DataFrame, root: str) -> DataFrame:
    """Write every data line to exactly one of ``root/target=clean`` or ``root/target=quarantine``.

    Quarantined rows carry their sorted rule names and original text.  Returns
    the written rows read back.
    """
    spark = judged.sparkSession
    rows = quarantine_rows(judged)
    rows.write.mode("overwrite").partitionBy("target").parquet(root)
    return spark.read.schema(rows.schema).parquet(root).select("delivery_id", "line_no", "target", "reasons", "line")


def merge_feed_keys(candidates: DataFrame, root: str, withdrawn: DataFrame | None = None) -> DataFrame:
    """Merge the latest row per feed and key into the table at ``root``; idempotent.

    ``candidates`` carries ``feed_id, key, delivery_id, line_no, line, arrived_at``.
    ``withdrawn`` lists the ``delivery_id`` of deliveries that do not pass (any
    more): their rows leave the table.  An older row of such a key comes back
    when the candidates hold it, so pass the feed's other deliveries with them.

    Every merge writes a new version ``root/v=<n>/keys``, partitioned by feed.  A
    version counts once Spark has marked it as complete, so a merge that breaks
    off leaves the last table as it was.
    """
    spark = candidates.sparkSession
    merged = latest_rows_by_key(candidates)
    versions = committed_versions(spark, root, "keys")
    if versions:
        existing = spark.read.schema(merged.schema).parquet(f"{root}/v={versions[-1]}/keys").select(*merged.columns)
        if withdrawn is not None:
            existing = existing.join(withdrawn.select("delivery_id"), "delivery_id", "left_anti").select(*merged.columns)
        merged = latest_rows_by_key(existing.unionByName(merged))
    target = f"{root}/v={versions[-1] + 1 if versions else 0}/keys"
    merged.write.mode("overwrite").partitionBy("feed_id").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)
