"""Spread documents over the shards of a storage tree by weighted hash draws.

Shards hang in racks and racks in regions.  A document descends the tree:
at each level every child draws a number from the document's key and the
child's name, scaled by the child's weight, and the smallest draw wins, so
each child receives keys in proportion to its weight.  A draw depends on
nothing but the key and that child.  When a weight changes, keys therefore
only move into or out of the subtree whose weight changed, and a new region
takes keys without any key moving between the old shards.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.llm.frames import documents, unused_names

#: Ranges of the key's hash in which each shard's rows are counted and numbered.
SLOT_RANGES = 1024


class Shard(NamedTuple):
    shard: int
    rack: str
    region: str
    weight: float = 1.0


def storage_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` shards of equal weight that fill racks and regions in order."""
    per_region = per_rack * racks_per_region
    return [Shard(i, f"region{i // per_region}/rack{i % per_region // per_rack}", f"region{i // per_region}")
            for i in range(shards)]


def _draw(key: Column, children: dict) -> Column:
    """The child, of {name: weight}, that wins the draw for ``key``."""
    draws = []
    for name, weight in sorted(children.items()):
        uniform = (F.xxhash64(key, F.lit(str(name))).bitwiseAND(F.lit((1 << 53) - 1)) + 1) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / float(weight)).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"] if len(draws) > 1 else F.lit(next(iter(children)))


def with_shard(docs: DataFrame, tree: list[Shard], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, which depends on ``key`` and ``tree`` alone.

    Null keys share one shard, as do repeated keys.  A column called ``name`` is replaced.
    """
    weight: dict[str, dict] = defaultdict(lambda: defaultdict(float))
    for s in tree:
        if s.weight > 0:
            weight["regions"][s.region] += s.weight
            weight[s.region][s.rack] += s.weight
            weight[s.rack][s.shard] = s.weight
    if not weight:
        raise ValueError("the tree has no shard with a positive weight")
    region, rack = unused_names(docs, "region_drawn", "rack_drawn")

    def below(parent: str, level: str) -> Column:
        return F.coalesce(*[F.when(F.col(parent) == node, _draw(F.col(key), weight[node]))
                            for node in sorted({getattr(s, level) for s in tree if s.weight > 0})])

    return (docs.withColumn(region, _draw(F.col(key), weight["regions"]))
            .withColumn(rack, below(region, "region"))
            .withColumn(name, below(rack, "rack").cast("int"))
            .drop(region, rack))


def assign_shards(docs: DataFrame, tree: list[Shard], key: str = "doc_id",
                  ranges: int = SLOT_RANGES) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard: 0, 1, 2 and so on.

    Rows are numbered in ranges of the key's hash, each after the rows of all
    earlier ranges, so no task holds a whole shard.  Only the row counts of
    the ranges (shards times ``ranges`` numbers) are broadcast.  Repeated rows
    each get a slot.  Columns called ``shard`` or ``slot`` are replaced.
    """
    part, before = unused_names(docs, "hash_range", "rows_before")
    placed = with_shard(docs.drop("slot"), tree, key).withColumn(
        part, F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(ranges)).cast("int"))
    counts = placed.groupBy("shard", part).count()
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy("shard", part).orderBy(key)
    return (placed.withColumn("slot", F.row_number().over(inside).cast("long") - 1)
            .join(F.broadcast(starts), ["shard", part])
            .withColumn("slot", F.col("slot") + F.col(before))
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Each document's shard and slot, its size and checksum, and its shard once a region with one more shard exists.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has size 1 and checksum 0.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    figures = documents(spark, folder).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(figures, storage_tree(shards))
    grown = [*storage_tree(shards), Shard(shards, "added/rack0", "added")]
    return with_shard(placed, grown, name="grown_shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
