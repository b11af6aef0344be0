"""Intake dashboards: verdicts, violations and dirty rates per feed, column and day.

All reports aggregate already-reduced inputs (one row per delivery or per
violation), so their shuffles are small; the rolling window runs per feed over
at most one row per business date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.operators.rows import accepted_lines
from landcheck.operators.verdict import delivery_verdict
from landcheck.sources.tables import IntakeTables


def verdict_summary_by_feed(t: IntakeTables, verdict: DataFrame | None = None) -> DataFrame:
    """Deliveries per feed and business date by verdict code."""
    v = (verdict if verdict is not None else delivery_verdict(t)).select("delivery_id", "return_code")
    d = t.deliveries.select("delivery_id", "feed_id", "business_date")
    code = F.col("return_code")
    grouped = d.join(v, "delivery_id", "left").groupBy("feed_id", "business_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[F.count_if(code == k).alias(f"code_{k}") for k in range(5)],
        F.count_if(code.isNull()).alias("unjudged"),
    )
    feeds = t.feeds.select("feed_id", "feed_code")
    return grouped.join(feeds, "feed_id", "left").select(
        "feed_id",
        "feed_code",
        "business_date",
        "deliveries",
        *[f"code_{k}" for k in range(5)],
        "unjudged",
    )


def _field_violations(t: IntakeTables) -> DataFrame:
    judged = accepted_lines(t)
    v = judged.select(
        "delivery_id",
        "contract_id",
        F.inline(F.filter("violations", lambda x: x["rule"] != "shape")),
    )
    return v


def violation_summary_by_column(t: IntakeTables) -> DataFrame:
    """Field violations per contract column and rule, with deliveries and distinct values touched."""
    v = _field_violations(t)
    return v.groupBy("contract_id", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count_distinct("raw_value").alias("distinct_values"),
    )


def top_violating_columns(t: IntakeTables, n: int = 3) -> DataFrame:
    """For each feed, the ``n`` column and rule pairs with the most field violations."""
    v = _field_violations(t).groupBy("delivery_id", "column_name", "rule").agg(F.count(F.lit(1)).alias("n"))
    feeds = t.deliveries.select("delivery_id", "feed_id")
    per_pair = v.join(feeds, "delivery_id").groupBy("feed_id", "column_name", "rule").agg(
        F.sum("n").alias("violations")
    )
    w = Window.partitionBy("feed_id").orderBy(
        F.col("violations").desc(), F.col("column_name").asc(), F.col("rule").asc()
    )
    ranked = per_pair.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    return ranked.select(
        "feed_id", F.col("rank").cast("int").alias("rank"), "column_name", "rule", "violations"
    )


def dirty_rate_by_feed(t: IntakeTables) -> DataFrame:
    """Share of dirty lines per feed and business month; lines are counted per delivery before the join."""
    counts = accepted_lines(t).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("dirty").alias("dirty")
    )
    d = t.deliveries.select(
        "delivery_id", "feed_id", F.trunc("business_date", "month").alias("month")
    )
    grouped = counts.join(d, "delivery_id").groupBy("feed_id", "month").agg(
        F.sum("lines").alias("data_lines"),
        F.sum("dirty").alias("dirty_lines"),
    )
    return grouped.select(
        "feed_id",
        "month",
        "data_lines",
        "dirty_lines",
        (F.col("dirty_lines") / F.col("data_lines")).alias("dirty_rate"),
    )


def feed_failure_trend(t: IntakeTables, verdict: DataFrame | None = None, days: int = 7) -> DataFrame:
    """Judged and failing deliveries per feed and day, with rolling ``days``-day sums and share."""
    v = (verdict if verdict is not None else delivery_verdict(t)).select("delivery_id", "return_code")
    d = t.deliveries.select("delivery_id", "feed_id", "business_date")
    daily = d.join(v, "delivery_id", "left").groupBy("feed_id", "business_date").agg(
        F.count("return_code").alias("judged"),
        F.count_if(F.col("return_code") != 0).alias("failed"),
    )
    day_no = F.unix_date("business_date")
    w = Window.partitionBy("feed_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "feed_id",
        "business_date",
        "judged",
        "failed",
        F.sum("judged").over(w).cast("long").alias("judged_7d"),
        F.sum("failed").over(w).cast("long").alias("failed_7d"),
    )
    return rolled.select(
        "*",
        F.when(F.col("judged_7d") > 0, F.col("failed_7d") / F.col("judged_7d")).alias(
            "failure_share_7d"
        ),
    )
