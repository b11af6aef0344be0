"""Estimates of repeated keys against exact counts (all rows are made up for the tests)."""

import datetime as dt

from landcheck.operators.key_sketches import repeated_key_estimates
from landcheck.operators.keys import cross_delivery_key_overlap
from landcheck.sources.tables import read_tables
from tests.helpers import T0, contract_body, write_folder

BODY = contract_body([{"name": "Id", "type": "INTEGER"}], ["Id"])


def _tables(spark, folder, files):
    deliveries = [{"id": n, "data": "/in/x.csv", "arrived": T0 + dt.timedelta(hours=n), "date": dt.date(2026, 3, 1 + n // 10)} for n in files]
    write_folder(spark, str(folder), [(1, BODY)], deliveries, {n: ["h", *map(str, keys)] for n, keys in files.items()}, [])
    return read_tables(spark, str(folder))


def test_small_deliveries_are_counted_exactly_and_read_once(spark, tmp_path):
    files = {1: range(100), 2: [*range(50, 120), 50, "x"], 3: [*range(10), 200], 4: [], 11: range(100)}
    root = str(tmp_path / "sketches")
    expected = [(1, 100, 0), (2, 70, 50), (3, 11, 10), (11, 100, 0)]
    for _ in range(2):
        found = repeated_key_estimates(_tables(spark, tmp_path / "first", files), root)
        assert sorted((r["delivery_id"], r["key_count"], r["repeated_keys"]) for r in found.collect()) == expected
    # The lines of known deliveries are gone; only their sketches can tell what the new one repeats.
    later = _tables(spark, tmp_path / "later", {**{n: [] for n in files}, 5: [0, 119, 200, 300]})
    found = repeated_key_estimates(later, root)
    assert sorted((r["delivery_id"], r["key_count"], r["repeated_keys"]) for r in found.collect()) == sorted([*expected, (5, 4, 3)])


def test_error_on_large_deliveries(spark, tmp_path):
    t = _tables(spark, tmp_path / "intake", {1: range(60_000), 2: range(40_000, 90_000)})
    exact = cross_delivery_key_overlap(t).first()
    found = {r["delivery_id"]: r for r in repeated_key_estimates(t, str(tmp_path / "sketches")).collect()}
    assert abs(found[2]["repeated_keys"] - exact["shared_keys"]) < 0.05 * 90_000
    assert abs(found[2]["key_count"] - exact["keys_b"]) < 0.05 * 50_000
