"""Records whose quoted values hold line breaks, read from whole and from split files (all texts are made up)."""

import random

import pytest
from pyspark.sql import functions as F

from landcheck.sources.records import file_records

FIXED = {
    "plain": "Id,Note\na,b\n\nc,\"d, e\"\n",
    "breaks in values": 'Id,Note\r\na,"first\r\nsecond\rthird\n"\r\nb,c',
    "only cr": 'Id\ra\r"b\rc"\r\r',
    "never closed": 'Id\n"a\nb\n',
    "never closed, no last break": '﻿Id\n"a\r\nb',
    "byte-order mark, never closed": '﻿"a\nb\n',
    "quotes": 'a"b\nc"d,"e""f"\n"",""""\n',
    "backslashes": '"a\\"\nb\\\\"\n\\"c"\\\nd\\",e"\n"f\\',
    "only a break": "\n",
    "empty": "",
}


def parsed(text, escape):
    """Records of a text as (first line, values), character by character."""
    text = text.removeprefix("﻿")
    records, line, first, values, value, inside, k = [], 1, 1, [], "", False, 0

    def bare(x):
        if len(x) < 2 or x[0] != '"' or x[-1] != '"':
            return x
        x = x[1:-1]
        return x.replace('""', '"') if escape == '"' else x.replace("\\\\", "\0").replace('\\"', '"').replace("\0", "\\")

    while k < len(text):
        c = text[k]
        if inside and c == escape == "\\" and k + 1 < len(text):
            value += c
            k += 1
            c = text[k]
        elif c == '"':
            inside = not inside
        width = 2 if text[k : k + 2] == "\r\n" else 1
        if c in "\r\n":
            line += 1
            if not inside:
                records.append((first, [bare(x) for x in [*values, value]]))
                values, value, first = [], "", line
            else:
                value += text[k : k + width]
            k += width
            continue
        if c == "," and not inside:
            values.append(bare(value))
            value = ""
        else:
            value += c
        k += 1
    if value or values:
        records.append((first, [bare(x) for x in [*values, value]]))
    return records


def made_up(chance):
    """Mostly well-formed rows, with quotes, backslashes and line breaks in odd places."""
    parts = ["a", "bé", ",", ",", "\n", "\n", "\r\n", "\r", '"x, y"', '"p\nq"', '"r""s\r\nt"', '"', "\\", '\\"', "\\\\"]
    return "".join(chance.choices(parts, [9, 5, 9, 9, 5, 5, 3, 1, 3, 3, 3, 0.5, 0.5, 0.5, 0.5], k=chance.randrange(1, 120)))


@pytest.mark.parametrize("escape", ['"', "\\"])
@pytest.mark.parametrize("block", ["7", "40", "134217728"])
def test_records_do_not_depend_on_how_files_are_split(spark, tmp_path, escape, block):
    chance = random.Random(3)
    texts = {**FIXED, **{f"made up {k}": made_up(chance) for k in range(40)}}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = file_records(spark, str(tmp_path), escape).withColumn("name", F.url_decode(F.substring_index("file_path", "/", -1))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {name: [] for name in texts}
    for row in sorted(rows, key=lambda x: x["record_no"]):
        found[row["name"]].append((row["first_line"], row["values"]))
        assert row["record_no"] == len(found[row["name"]])
    for name, text in texts.items():
        assert found[name] == parsed(text, escape), (name, text)


def test_records_equal_those_of_the_csv_reader(spark, tmp_path):
    rows = [[f"{k}", f"note {k},\nsecond line {'é' * (k % 5)}", 'say "hi"' if k % 3 else "plain"] for k in range(200)]
    text = "\n".join(",".join('"' + x.replace('"', '""') + '"' for x in row) for row in rows)
    (tmp_path / "rows.csv").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        found = [row["values"] for row in file_records(spark, str(tmp_path)).orderBy("record_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = spark.read.csv(str(tmp_path), multiLine=True, escape='"', schema="a STRING, b STRING, c STRING")
    assert sorted(found) == sorted(map(list, want.collect())) and found == rows
