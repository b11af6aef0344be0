"""Line ranges changed by re-sends (all files are made up for the tests)."""

import random
from collections import Counter

from landcheck.operators.changed_ranges import changed_ranges
from landcheck.sources.tables import read_tables
from tests.helpers import contract_body, write_folder

BODY = contract_body([{"name": "Id", "type": "STRING"}], ["Id"])


def _ranges(spark, tmp_path, pairs, **sizes):
    """Changed ranges of each (old, new) pair of files; pair n is the re-send 2n + 1 of delivery 2n."""
    files = {2 * n + side: text for n, pair in enumerate(pairs) for side, text in enumerate(pair)}
    deliveries = [{"id": n, "data": f"/in/{n}.csv", "replaces": n - 1 if n % 2 else None} for n in files]
    folder = str(tmp_path / "intake")
    write_folder(spark, folder, [(1, BODY)], deliveries, files, [])
    found = [[] for _ in pairs]
    for r in changed_ranges(read_tables(spark, folder), **sizes).collect():
        assert r["replaces_delivery_id"] == r["delivery_id"] - 1
        found[r["delivery_id"] // 2].append(tuple(r)[2:])
    return [sorted(f, key=repr) for f in found]


def _applied(old, new, ranges):
    """The old file after the changes; only the texts of inserted lines are looked up in the new one."""
    placed, gone = {}, set()
    for change, first, last, old_first, old_last in ranges:
        if change != "inserted":
            gone |= set(range(old_first, old_last + 1))
        if change != "removed":
            source, start = (new, first) if change == "inserted" else (old, old_first)
            placed |= {first + i: source[start + i - 1] for i in range(last - first + 1)}
    rest = iter([text for n, text in enumerate(old, start=1) if n not in gone])
    out = []
    for n in range(1, len(old) - len(gone) + len(placed) + 1):
        out.append(placed[n] if n in placed else next(rest))
    return out


def test_ranges_of_known_changes(spark, tmp_path):
    old = ["h", *(f"row {n}" for n in range(2, 101))]
    pairs = [
        (old, old),
        (old, old[:50] + ["a", "b"] + old[50:]),
        (old, old[:9] + old[12:]),
        (old, old[:9] + ["changed"] + old[10:]),
        (old, old[:1] + old[90:] + old[1:90]),
        (old, ["other"]),
        (old, []),
        ([], ["h"]),
    ]
    assert _ranges(spark, tmp_path, pairs) == [
        [],
        [("inserted", 51, 52, None, None)],
        [("removed", None, None, 10, 12)],
        [("inserted", 10, 10, None, None), ("removed", None, None, 10, 10)],
        [("moved", 2, 11, 91, 100)],
        [("inserted", 1, 1, None, None), ("removed", None, None, 1, 100)],
        [("removed", None, None, 1, 100)],
        [("inserted", 1, 1, None, None)],
    ]


def test_applying_the_ranges_gives_the_new_file(spark, tmp_path):
    """Random edits of files with many equal lines, also where blocks are smaller than the changes."""
    chance = random.Random(5)
    pairs = []
    for _ in range(25):
        kinds = chance.choice([1, 5, 1000])
        old = [f"{chance.randrange(kinds)}" for _ in range(chance.randrange(1, 300))]
        new = list(old)
        for _ in range(chance.randrange(6)):
            a, b, to = (chance.randrange(len(new) + 1) for _ in range(3))
            part = new[a : a + b % 30]
            edit = chance.randrange(3)
            if edit < 2:
                del new[a : a + b % 30]
            if edit > 0:
                new[to:to] = part if edit == 1 else [f"new {to}", ""]
        pairs.append((old, new))
    for n, found in enumerate((_ranges(spark, tmp_path / "small", pairs, block_lines=20, chunk_lines=4), _ranges(spark, tmp_path / "large", pairs))):
        for (old, new), ranges in zip(pairs, found):
            assert _applied(old, new, ranges) == new
            sizes = Counter()
            for change, first, last, old_first, old_last in ranges:
                sizes[change] += (last - first if first else old_last - old_first) + 1
            assert sizes["inserted"] == (Counter(new) - Counter(old)).total()
            assert sizes["removed"] == (Counter(old) - Counter(new)).total()
