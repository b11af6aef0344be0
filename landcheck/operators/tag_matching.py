"""Tag files that were probably meant for deliveries without one, found by their names.

Names are compared by their words and numbers, rare ones counting more.  Deliveries and
tag files whose names have the same parts are handled as one group, so many files of one
name never meet in pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landcheck.operators.numbering import numbered
from landcheck.operators.pairing import delivery_pairing
from landcheck.session import materialize
from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import IntakeTables

NAME_PARTS = r"\p{L}+|[0-9]+"


def _base_name(path: str) -> Column:
    return F.substring_index(path, "/", -1)


def _placed(files: DataFrame, name: Column, since: str, key: str) -> DataFrame:
    """The files with ``parts``, the sorted parts of their names, and their place among files with the same ones."""
    parts = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(NAME_PARTS), F.lit(0))))
    named = materialize(files.withColumn("parts", parts).where(F.size("parts") > 0), "file_names")
    return numbered(named, ["parts"], F.to_date(since), since, key)


def _total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda sum_, x: sum_ + x["weight"])


def _weighted(names: DataFrame) -> DataFrame:
    """Each distinct name's parts with their weights, the heaviest first, and the sum of the weights."""
    words = names.select("parts", F.explode("parts").alias("part"))
    weights = words.groupBy("part").agg(F.log1p(F.lit(names.count()) / F.count(F.lit(1))).alias("weight"))
    items = F.sort_array(F.collect_list(F.struct("weight", "part")), asc=False)
    return words.join(weights, "part").groupBy("parts").agg(items.alias("items")).withColumn("total", _total(F.col("items")))


def _similar_names(deliveries: DataFrame, tags: DataFrame, least: float) -> DataFrame:
    """Pairs of names at least ``least`` similar, with the number of files that have each.

    Two similar names share a part among the heaviest of both: those after which less
    than the needed weight is left.  So only names with such a part in common are compared.
    """
    names = [files.groupBy("parts").agg(F.count(F.lit(1)).alias("free")) for files in (deliveries, tags)]
    weighted = materialize(_weighted(names[0].select("parts").union(names[1].select("parts")).distinct()), "weighted_names")
    items = F.col("items")
    leading = F.filter(items, lambda _, i: _total(F.slice(items, i + 1, F.size(items))) >= least * F.col("total") - 1e-9)
    sides = []
    for side, counts in zip("ab", names):
        known = weighted.join(counts, "parts").withColumn("leading", leading)
        sides.append(known.select(*(F.col(c).alias(f"{side}_{c}") for c in ("parts", "items", "total", "free")), F.explode("leading.part").alias("part")))
    shared = _total(F.array_intersect("a_items", "b_items"))
    numbers = [F.filter(parts, lambda x: x.rlike("^[0-9]")) for parts in ("a_parts", "b_parts")]
    agree = (F.size(F.array_except(*numbers)) == 0) | (F.size(F.array_except(*reversed(numbers))) == 0)
    pairs = sides[0].join(sides[1], "part").where(agree)
    pairs = pairs.withColumn("similarity", F.round(shared / (F.col("a_total") + F.col("b_total") - shared), 6))
    return pairs.where(F.col("similarity") >= least).select("similarity", "a_parts", "b_parts", "a_free", "b_free").distinct()


def _best_matches(pairs: DataFrame) -> DataFrame:
    """Match names one to one, the most similar first, until no pair has files left on both sides.

    In each round every pair that is the best of both its names is matched for as many
    files as both have left; ``a_used`` and ``b_used`` say how many were matched before.
    """
    pairs = materialize(pairs.withColumn("a_used", F.lit(0).cast("long")).withColumn("b_used", F.lit(0).cast("long")), "name_pairs")
    rounds = []
    while not rounds or not pairs.isEmpty():
        best = [pairs.groupBy(side).agg(F.max(F.struct(*pairs.columns)).alias("best")).select("best.*") for side in ("a_parts", "b_parts")]
        matched = materialize(best[0].intersect(best[1]).withColumn("n", F.least("a_free", "b_free")), "matched_names")
        rounds.append(matched)
        for side in "ab":
            taken = matched.select(f"{side}_parts", F.col("n").alias("taken"))
            n = F.coalesce("taken", F.lit(0))
            pairs = pairs.join(taken, f"{side}_parts", "left").withColumns(
                {f"{side}_free": F.col(f"{side}_free") - n, f"{side}_used": F.col(f"{side}_used") + n}
            ).drop("taken")
        pairs = materialize(pairs.where("a_free > 0 AND b_free > 0").select("similarity", "a_parts", "b_parts", "a_free", "b_free", "a_used", "b_used"), "name_pairs")
    return reduce(DataFrame.unionByName, rounds)


def proposed_tags(t: IntakeTables, least: float = 0.6) -> DataFrame:
    """``(delivery_id, tag_path, declared_name, similarity)``: a tag file for deliveries that have none.

    Only tag files that no delivery names are proposed, each for one delivery at most.
    Similarity is the weight of the parts that both names have, as a share of the weight
    of all their parts.  Names whose numbers (dates, sequence numbers) contradict each
    other don't match.  Files of the same name are matched in the order of their times.
    A tag file that declares no name is known by its own.
    """
    pairing = materialize(delivery_pairing(t).where("status != 'paired'").select("delivery_id", "tag_path"), "unpaired")
    without = t.deliveries.select("delivery_id", "data_path", "arrived_at").join(pairing.where("delivery_id IS NOT NULL"), "delivery_id", "left_semi")
    orphans = manifest_scan(t.manifests).join(pairing.where("delivery_id IS NULL"), "tag_path", "left_semi")
    deliveries = materialize(_placed(without, _base_name("data_path"), "arrived_at", "delivery_id"), "placed_deliveries")
    own_name = F.when(F.trim("declared_name") != "", F.col("declared_name")).otherwise(_base_name("tag_path"))
    tags = materialize(_placed(orphans, own_name, "modified_at", "tag_path"), "placed_tags")

    matched = _best_matches(_similar_names(deliveries, tags, least))
    chosen = deliveries.withColumnRenamed("parts", "a_parts").join(matched, "a_parts").where("place > a_used AND place <= a_used + n")
    chosen = chosen.select("delivery_id", "similarity", F.col("b_parts").alias("parts"), (F.col("place") - F.col("a_used") + F.col("b_used")).alias("place"))
    return chosen.join(tags, ["parts", "place"]).select("delivery_id", "tag_path", "declared_name", "similarity")
