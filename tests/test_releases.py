"""Released rows, the use of re-sends, and values that drift, with results worked out by hand (all rows are made up)."""

import datetime as dt
import random

from landcheck.operators.drift import value_drift
from landcheck.operators.releases import release, resend_effects
from landcheck.sources.tables import read_tables
from tests.helpers import T0, contract_body, write_folder

BODY = contract_body([{"name": "Id", "type": "STRING"}, {"name": "Qty", "type": "INTEGER", "mandatory": True}], ["Id"])


def _tables(spark, tmp_path, files, tags, replaces, body=BODY, dates=None):
    """Delivery n arrives n days after the first and has the tag file n."""
    folder = str(tmp_path / "intake")
    deliveries = [
        {"id": n, "data": "/in/x.csv", "tag": f"{n}", "arrived": T0 + dt.timedelta(days=n), "replaces": replaces.get(n), "date": (dates or {}).get(n, T0.date())}
        for n in files
    ]
    write_folder(spark, folder, [(1, body)], deliveries, files, [(f"{n}", f"x.csv|{count}", 0) for n, count in tags.items()])
    return read_tables(spark, folder)


def test_release_holds_the_last_passing_version_of_each_file(spark, tmp_path):
    files = {
        1: ["h", "a,1", "b,"],
        2: ["h", "a,2", "b,2", "c,"],  # replaces 1 and passes, with one dirty row
        3: ["h", "a,x"],  # replaces 2 and fails
        4: ["h", "z,1", "z,2"],  # fails, and was never replaced
        5: ["h"],
    }
    tags = {1: 2, 2: 3, 3: 1, 4: 2, 5: 0}
    dates = {5: dt.date(2026, 3, 9), 2: dt.date(2026, 1, 1)}
    t = _tables(spark, tmp_path, files, tags, {2: 1, 3: 2}, dates=dates)
    root = str(tmp_path / "released")
    for _ in range(2):  # a rerun adds nothing
        found = release(t, root).collect()
        assert sorted(map(tuple, found)) == [(1, T0.date(), 2, 1, 2, 1), (1, dt.date(2026, 3, 9), 1, 0, 0, 0)]
    rows = spark.read.parquet(f"{root}/v=1/rows").collect()
    assert sorted(map(tuple, rows)) == [(1, T0.date(), 2, 2, "a,2"), (1, T0.date(), 2, 3, "b,2")]


def test_effects_of_resends(spark, tmp_path):
    files = {
        1: ["h", "a,x", "b,", "c,1", ",x", "d,x", "d,x", "e,x"],
        # a repaired, b still dirty, c broken, the row without a key can't be told, one d repaired, e dropped, f new and dirty
        2: ["h", "a,1", "b,", "c,x", ",1", "d,1", "d,x", "f,x"],
        3: ["h", "a,1", "b,", "c,x", ",1", "d,1", "d,x", "f,x"],
        4: ["h"],
    }
    t = _tables(spark, tmp_path, files, {1: 7}, {2: 1, 3: 2, 4: 99})
    assert sorted(map(tuple, resend_effects(t).collect())) == [(2, 1, 2, 4, 2), (3, 2, 0, 4, 0)]


def test_value_drift(spark, tmp_path):
    """A file in another unit stands out; another order of the same lines doesn't, nor do dates that move with the business date."""
    chance = random.Random(2)
    body = contract_body([{"name": "Amount", "type": "INTEGER"}, {"name": "Due", "type": "DATE", "format": "yyyy-MM-dd"}], ["Amount"])

    def file(day, unit=1):
        dates = [T0.date() + dt.timedelta(days=day + chance.randrange(30)) for _ in range(3000)]
        return ["h", *(f"{chance.randrange(1000) * unit},{d}" for d in dates), "7,2026-01-01,x", "no number,"]

    first = file(0)
    files = {1: first, 2: [first[0], *reversed(first[1:])], 3: file(40), 4: file(0, unit=100)}
    t = _tables(spark, tmp_path, files, {}, {}, body, {3: T0.date() + dt.timedelta(days=40)})
    found = {(r["delivery_id"], r["column_name"]): r for r in value_drift(t).collect()}
    assert {k: (r["value_count"], r["earlier_count"]) for k, r in found.items()} == {(n, c): (3000, 3000 * (n - 1)) for n in (2, 3, 4) for c in ("Amount", "Due")}
    assert found[2, "Amount"]["distance"] < 0.02 and found[2, "Due"]["distance"] < 0.02
    assert [k for k, r in found.items() if r["shifted"]] == [(4, "Amount")]
    assert abs(found[4, "Amount"]["distance"] - 0.99) < 0.03
