"""Primary keys of one or more columns, proposed from the delivered rows.

A set of columns is a key when its values hardly ever repeat within a file.  Adding a
column never adds repeats, so sets are tried from the smallest on, and those that
contain a key are left out.  If not even all columns together are a key, no set is.
Most sets need no look at the rows: a file can't hold more different combinations
than the product of its columns' numbers of different values.

Each file is packed into one row that numbers every column's values, so that any set is
counted without moving rows again.  Files too large for that are counted by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.operators.contracts import contract_specs, parse_contracts
from landcheck.operators.rows import attach_contracts, evaluate_lines
from landcheck.session import materialize
from landcheck.sources.lines import data_lines
from landcheck.sources.tables import IntakeTables

PROPOSALS = "contract_id BIGINT, key_columns ARRAY<STRING>, repeats BIGINT, declared BOOLEAN"
SETS = "contract_id BIGINT, sets ARRAY<ARRAY<INT>>"
PACKED = "contract_id BIGINT, delivery_id BIGINT, lines BIGINT, codes ARRAY<BINARY>"
FOUND = "contract_id BIGINT, columns ARRAY<INT>, delivery_id BIGINT, found BIGINT"

#: Files with more bytes of lines and cells than this are not packed.
PACKED_BYTES = 16 << 20


def _per_set(rows: DataFrame, sets: dict[int, list[tuple]]) -> DataFrame:
    """Each row once for each column set that is tried for its contract, as ``columns``."""
    tried = rows.sparkSession.createDataFrame([(contract, [list(s) for s in found]) for contract, found in sets.items() if found], SETS)
    # The sets to try depend on the contracts only, not on the amount of data.
    return rows.join(F.broadcast(tried), "contract_id").withColumn("columns", F.explode("sets")).drop("sets")


def _distinct_values(cells: DataFrame, sets: dict[int, list[tuple]]) -> DataFrame:
    """How many different combinations of values each file holds for each column set."""
    values = F.transform("columns", lambda i: F.get("cells", i))
    found = _per_set(cells, sets).select(
        "contract_id", "columns", "delivery_id", F.xxhash64(values).alias("a"), F.xxhash64(F.lit(1), values).alias("b")
    )
    return found.distinct().groupBy("contract_id", "columns", "delivery_id").agg(F.count(F.lit(1)).alias("found"))


def _pack(file: pa.Table) -> pa.Table:
    """One row for a file: for each column, the numbers that stand for its lines' values."""
    cells, lines = file["cells"].combine_chunks().flatten(), file.num_rows
    width, codes = len(cells) // lines, []
    for i in range(width):
        values = cells.take(pa.array(np.arange(i, len(cells), width))).dictionary_encode()
        codes.append(values.indices.to_numpy().astype(np.min_scalar_type(len(values.dictionary))).tobytes())
    ids = [file[name][0].as_py() for name in ("contract_id", "delivery_id")]
    return pa.table([[ids[0]], [ids[1]], [lines], pa.array([codes], pa.list_(pa.binary()))], ["contract_id", "delivery_id", "lines", "codes"])


def _packed_values(packed: DataFrame, sets: dict[int, list[tuple]]) -> DataFrame:
    """The same as ``_distinct_values`` for packed files, without a shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contract, delivery, lines, codes in zip(*(batch.column(i) for i in range(4))):
                tried = sets.get(contract.as_py(), [])
                columns = [np.frombuffer(c, f"u{len(c) // lines.as_py()}").astype(np.int64) for c in codes.as_py()] if tried else []
                found = []
                for own in tried:
                    rows = columns[own[0]]
                    for i in own[1:]:
                        rows = np.unique(rows * (columns[i].max() + 1) + columns[i], return_inverse=True)[1]
                    found.append(int(rows.max()) + 1)
                ids = [pa.array([x.as_py()] * len(tried), pa.int64()) for x in (contract, delivery)]
                yield pa.record_batch([ids[0], pa.array(tried, pa.list_(pa.int32())), ids[1], pa.array(found, pa.int64())], ["contract_id", "columns", "delivery_id", "found"])

    return packed.mapInArrow(count, FOUND)


def _totals(counts: DataFrame) -> dict[tuple, int]:
    totals = counts.groupBy("contract_id", "columns").agg(F.sum("found").alias("found")).collect()
    return {(r["contract_id"], tuple(r["columns"])): int(r["found"]) for r in totals}


def proposed_keys(t: IntakeTables, percent: float = 1, packed_bytes: int = PACKED_BYTES) -> DataFrame:
    """All smallest keys of each contract with data lines: their columns, repeats, and whether the contract names just them.

    A set of columns is a key if at most ``percent`` in a hundred lines repeat a
    combination of values that their file has already; values are typed, and empty ones
    equal each other.  Contracts whose only fault is their key take part.
    """
    spark = t.delivery_lines.sparkSession
    specs = contract_specs(t.contracts, any_key=True)
    joined = attach_contracts(data_lines(t.delivery_lines), t.deliveries, specs).where("n_columns IS NOT NULL")
    sizes = joined.groupBy("delivery_id").agg(F.sum(F.octet_length("line") + 8 * F.col("n_columns")).alias("size"))
    large = materialize(sizes.where(F.col("size") > packed_bytes).select("delivery_id"), "large_files")

    def cells_of(lines: DataFrame) -> DataFrame:
        texts = F.transform("cells", lambda c: F.coalesce(c["key_text"], F.lit("")))  # a present value is never empty
        return evaluate_lines(lines).select("contract_id", "delivery_id", texts.alias("cells"))

    small = cells_of(joined.join(large, "delivery_id", "left_anti")).groupBy("contract_id", "delivery_id")
    packed = materialize(small.applyInArrow(_pack, PACKED), "packed_files")
    per_file = packed.select("contract_id", "delivery_id", "lines")
    cells = None if large.isEmpty() else materialize(cells_of(joined.join(large, "delivery_id", "left_semi")), "cells")
    if cells:
        per_file = per_file.unionByName(cells.groupBy("contract_id", "delivery_id").agg(F.count(F.lit(1)).alias("lines")))

    def distinct_values(sets: dict[int, list[tuple]]) -> DataFrame:
        found = _packed_values(packed, sets)
        return found.unionByName(_distinct_values(cells, sets)) if cells else found

    lines = {r["contract_id"]: r["lines"] for r in per_file.groupBy("contract_id").agg(F.sum("lines").alias("lines")).collect()}
    contracts = {r["contract_id"]: r for r in parse_contracts(t.contracts).collect() if r["contract_id"] in lines and r["columns"]}
    single = {c: [(i,) for i in range(len(r["columns"]))] for c, r in contracts.items()}
    whole = {c: [tuple(range(len(r["columns"])))] for c, r in contracts.items() if len(r["columns"]) > 1}
    counts = materialize(distinct_values({c: single[c] + whole.get(c, []) for c in contracts}), "distinct_values")
    distinct = _totals(counts)

    def is_key(contract: int, found: int) -> bool:
        return 100 * (lines[contract] - found) <= percent * lines[contract]

    keys = {c: [s for s in sets if is_key(c, distinct[c, s])] for c, sets in single.items()}
    searched = [c for c, sets in whole.items() if is_key(c, distinct[c, sets[0]])]
    values = counts.where(F.size("columns") == 1).groupBy("contract_id", "delivery_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.get("columns", F.lit(0)), F.col("found").cast("double")))).alias("values")
    )
    per_file = per_file.withColumn("lines", F.col("lines").cast("double")).join(values, ["contract_id", "delivery_id"])
    per_file = materialize(per_file, "values_per_file")
    size = 2
    while searched:
        sets = {}
        for c in searched:
            free = [i for i in range(len(contracts[c]["columns"])) if (i,) not in keys[c]]
            sets[c] = [s for s in combinations(free, size) if not any(set(k) <= set(s) for k in keys[c])]
        searched = [c for c in searched if sets[c]]
        product = F.aggregate("columns", F.lit(1.0), lambda x, i: x * F.element_at("values", i))
        most = _totals(_per_set(per_file, sets).withColumn("found", F.least("lines", product))) if searched else {}
        hopeful = {c: [s for s in sets[c] if is_key(c, most[c, s])] for c in searched}
        if any(hopeful.values()):
            found = _totals(distinct_values(hopeful))
            distinct |= found
            for c, s in found:
                if is_key(c, found[c, s]):
                    keys[c].append(s)
        size += 1

    rows = []
    for c, found in keys.items():
        names = [x["name"] for x in contracts[c]["columns"]]
        for s in found:
            own = [names[i] for i in s]
            rows.append((c, own, lines[c] - distinct[c, s], set(own) == set(contracts[c]["primary_keys"])))
    return spark.createDataFrame(rows, PROPOSALS)
