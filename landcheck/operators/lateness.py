"""Late and missing deliveries, by each feed's deadline and frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_start(day: Column, frequency: Column) -> Column:
    """First day of the month, the Monday-to-Sunday week or the day that ``day`` lies in."""
    return (
        F.when(frequency == "monthly", F.trunc(day, "month"))
        .when(frequency == "weekly", F.trunc(day, "week"))
        .otherwise(day)
    )


def period_end(start: Column, frequency: Column) -> Column:
    return (
        F.when(frequency == "monthly", F.last_day(start))
        .when(frequency == "weekly", F.date_add(start, 6))
        .otherwise(start)
    )


def late_deliveries(feeds: DataFrame, deadlines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries past their due time (``late``) and periods without any delivery (``missing``), per feed.

    A delivery is due ``due_hours`` after the midnight that ends its business date.
    Periods are expected from the one with the earliest business date of all feeds to
    the last one complete by the latest, except those that ended before the feed existed.
    """
    due = F.date_add("business_date", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("due_hours"))
    micros = F.timestamp_diff("MICROSECOND", due, F.col("arrived_at").cast("timestamp_ntz"))
    late = (
        deliveries.join(deadlines.select("feed_id", "due_hours"), "feed_id")
        .join(feeds.select("feed_id"), "feed_id", "left_semi")
        .where(micros > 0)
        .select(
            "feed_id",
            F.lit("late").alias("kind"),
            "business_date",
            "delivery_id",
            (micros / F.lit(3_600_000_000.0)).alias("hours_late"),
            F.col("replaces_delivery_id").isNotNull().alias("is_resend"),
        )
    )

    span = deliveries.agg(F.min("business_date").alias("first"), F.max("business_date").alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    frequency = F.col("frequency")
    days = feeds.select(
        "feed_id",
        "frequency",
        "created_at",
        F.explode(F.sequence(period_start(first, frequency), last)).alias("business_date"),
    )
    end = period_end(F.col("business_date"), frequency)
    expected = days.where(
        (F.col("business_date") == period_start(F.col("business_date"), frequency))
        & (end <= last)
        & (end >= F.to_date("created_at"))
    )
    held = deliveries.join(feeds.select("feed_id", "frequency"), "feed_id").select(
        "feed_id", period_start(F.col("business_date"), frequency).alias("business_date")
    )
    missing = expected.join(held.distinct(), ["feed_id", "business_date"], "left_anti").select(
        "feed_id",
        F.lit("missing").alias("kind"),
        "business_date",
        F.lit(None).cast("long").alias("delivery_id"),
        F.lit(None).cast("double").alias("hours_late"),
        F.lit(None).cast("boolean").alias("is_resend"),
    )
    return late.unionByName(missing)
