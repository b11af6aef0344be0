"""Building small intake folders for tests and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import SparkSession

FEEDS_SCHEMA = "feed_id BIGINT, feed_code STRING, source_system STRING, owner_team STRING, frequency STRING, created_at TIMESTAMP"
CONTRACTS_SCHEMA = "contract_id BIGINT, feed_id BIGINT, version INT, effective_from DATE, body STRING"
DELIVERIES_SCHEMA = (
    "delivery_id BIGINT, feed_id BIGINT, contract_id BIGINT, data_path STRING, tag_path STRING, "
    "business_date DATE, arrived_at TIMESTAMP, replaces_delivery_id BIGINT"
)
LINES_SCHEMA = "line_id BIGINT, delivery_id BIGINT, feed_code STRING, file_path STRING, line_no INT, line STRING"
MANIFESTS_SCHEMA = "tag_path STRING, body STRING, modified_at TIMESTAMP"

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def contract_body(columns, keys) -> str:
    return json.dumps({"columns": columns, "primary_keys": keys})


def write_folder(spark: SparkSession, folder: str, contracts, deliveries, files, manifests, feeds=None):
    """Write an intake folder.

    ``contracts``: (contract_id, body); ``deliveries``: dicts; ``files``:
    delivery_id -> list of line texts (header first); ``manifests``: (tag_path, body, minutes).
    """
    feeds = feeds or [(1, "feed_a", "sys", "team", "daily", T0)]
    spark.createDataFrame(feeds, FEEDS_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "feeds.parquet"))
    spark.createDataFrame(
        [(cid, 1, 1, dt.date(2026, 1, 1), body) for cid, body in contracts], CONTRACTS_SCHEMA
    ).write.mode("overwrite").parquet(os.path.join(folder, "contracts.parquet"))
    rows = []
    for d in deliveries:
        rows.append(
            (
                d["id"],
                d.get("feed", 1),
                d.get("contract", 1),
                d["data"],
                d.get("tag"),
                d.get("date", dt.date(2026, 3, 1)),
                d.get("arrived", T0),
                d.get("replaces"),
            )
        )
    spark.createDataFrame(rows, DELIVERIES_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "deliveries.parquet")
    )
    paths = {d["id"]: d["data"] for d in deliveries}
    lines = []
    n = 0
    for did, texts in files.items():
        for i, text in enumerate(texts, start=1):
            n += 1
            lines.append((n, did, "feed_a", paths.get(did, "x"), i, text))
    spark.createDataFrame(lines, LINES_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "delivery_lines.parquet")
    )
    spark.createDataFrame(
        [(p, b, T0 + dt.timedelta(minutes=m)) for p, b, m in manifests], MANIFESTS_SCHEMA
    ).write.mode("overwrite").parquet(os.path.join(folder, "manifests.parquet"))


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))
