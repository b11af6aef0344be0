"""Lines that show at a glance that they break no rule (all rows are made up)."""

from itertools import product

from pyspark.sql import functions as F

from landcheck.functions.csv_text import csv_line
from landcheck.operators.contracts import contract_specs
from landcheck.operators.rows import accepted_lines, checked_lines
from landcheck.sources.tables import read_tables
from tests.helpers import as_multiset, contract_body, write_folder

FORMATS = ["dd/MM/yyyy", "d.M.yyyy", "yyyyMMdd", "dMyyyy", "MM-dd", "yyyy,MM", "d0M"]
DAYS = [
    *("28/02/2023", "29/02/2023", "29/02/2024", "30/02/2024", "31/04/2024", "31/12/2024", "4/6/2024", "01/13/2024", "00/01/2024", "01/01/0000"),
    *("31.4.2024", "1.1.2024", "31.12.2024", "20240230", "20240131", "3122026", "1122026", "02-29", "02-30", "12-31", '"2024,02"', "2024,02", "1005", ""),
]
NUMBERS = ["", "+7", "-0", "1999999999", "2147483647", "2147483648", "-2147483649", "01", "1x", "٣"]
TEXTS = ["a", "", " ", '"q"', '"a,b"', 'x"y', "a\rb", "é"]


def _folder(spark, tmp_path):
    names = {"day": "DATE", "n": "INTEGER", "s": "STRING"}
    lines = [f"{d},7,a" for d in DAYS] + [f"{d},{n},{s}" for d, n, s in product(["31/12/2024", ""], NUMBERS, TEXTS)] + ["1", "1,2,3,4"]
    contracts, deliveries = [], []
    for i, (form, must) in enumerate(product(FORMATS, [True, False]), 1):
        columns = [{"name": n, "type": t, "format": form, "mandatory": must} for n, t in names.items()]
        contracts.append((i, contract_body(columns, ["n", "day"])))
        deliveries.append({"id": i, "contract": i, "data": "/in/x.csv"})
    folder = str(tmp_path / "in")
    write_folder(spark, folder, contracts, deliveries, {d["id"]: ["h", *lines] for d in deliveries}, [("x", "x", 0)])
    return read_tables(spark, folder)


def test_flags_keys_and_texts_are_those_of_judging_every_cell(spark, tmp_path):
    t = _folder(spark, tmp_path)
    columns = ["delivery_id", "line_no", "shape", "malformed", "dirty", "key", "text"]
    judged = accepted_lines(t).withColumn("text", csv_line(F.transform("cells", lambda x: x["raw"])))
    assert as_multiset(checked_lines(t).select(columns).collect()) == as_multiset(judged.select(columns).collect())


def test_formats_whose_digits_can_be_read_in_two_ways_have_no_clean_lines(spark, tmp_path):
    specs = contract_specs(_folder(spark, tmp_path).contracts).orderBy("contract_id").collect()
    assert [r["clean"] is not None for r in specs[::2]] == [True, True, True, False, True, False, False]
    ordinary = spark.createDataFrame([("31/12/2024,-12,a b",), ("31/11/2024,-12,a b",)], "line STRING")
    assert [r[0] for r in ordinary.select(F.regexp_like("line", F.lit(specs[0]["clean"]))).collect()] == [True, False]
