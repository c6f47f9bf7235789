"""Find documents with equal text by naming blocks of it with integers.

Texts are compared without ASCII white space.  Each is cut into blocks of a
fixed size; equal blocks get one integer name, from their place among the
sorted blocks.  Then adjacent pairs of names are named in the same way, and
pairs of those, until one name is left for each document.  Names stand for
the content itself and not for a digest of it, so two documents share a
name (at the same number of blocks) exactly when their texts are equal.

Equal blocks of one Arrow batch are sent once to be named.  The list of their
places (bounded by the batch) stays behind and gets the name by a join on its
first place, so that the places of a text with very many copies do not gather
in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.llm.frames import BATCH_BYTES, documents, unused_names
from lanelens.session import materialize, run_folder, scratch_folder, setting

BLOCK_BYTES = 4096
#: Groups of blocks, by hash, in which names are given out; a name is the group and a rank.
NAME_GROUPS = 4096
WHITE_SPACE = b" \t\n\v\f\r"

_PLACE = pa.struct([("row", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("doc_id", pa.int64()),
                    ("chars", pa.int64()), ("sha256", pa.string())])
_KEYED = "key binary, places array<struct<row:bigint,at:int,n:int,doc_id:bigint,chars:bigint,sha256:string>>"
_SCHEMA = pa.schema([("key", pa.binary()), ("places", pa.list_(_PLACE))])


def _grouped(pairs: dict[bytes, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(pairs), pa.binary()),
                                       pa.array(list(pairs.values()), pa.list_(_PLACE))], schema=_SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct blocks of each batch of (row, doc_id, text).  The first block of a text also carries its figures."""
    for batch in batches:
        found: dict[bytes, list] = {}
        size = 0
        for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            packed = (text or "").encode().translate(None, WHITE_SPACE)
            n = max(1, -(-len(packed) // BLOCK_BYTES))
            size += len(packed)
            first = (row, 0, n, doc_id, len(text or ""), hashlib.sha256(packed).hexdigest())
            for at in range(n):
                place = (row, at, n, None, None, None) if at else first
                found.setdefault(packed[at * BLOCK_BYTES:(at + 1) * BLOCK_BYTES], []).append(
                    dict(zip(("row", "at", "n", "doc_id", "chars", "sha256"), place, strict=True)))
            if size > 1 << 24:
                yield _grouped(found)
                found, size = {}, 0
        if found:
            yield _grouped(found)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each batch of (key, place)."""
    for batch in batches:
        found: dict[bytes, list] = {}
        for key, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found.setdefault(key, []).append(place)
        yield _grouped(found)


def _named(keyed: DataFrame, path: str) -> DataFrame:
    """(name, row, at, n, ...) for every place, written to ``path``: equal keys get one integer, other keys another.

    ``keyed`` is written first, as both sides of the join must see the same lists.  Its keys can be as large as
    all texts, so they go once the names are written.
    """
    first = F.col("places")[0]
    group = F.pmod(F.xxhash64("key"), F.lit(NAME_GROUPS))
    rank = F.dense_rank().over(Window.partitionBy("group").orderBy("key")).cast("long")
    spark = keyed.sparkSession
    with (setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES),
          scratch_folder(spark, "text-keys") as keys):
        keyed = materialize(keyed.select("key", "places", first["row"].alias("first_row"), first["at"].alias("first_at")), keys)
        names = (keyed.select("key", "first_row", "first_at", group.alias("group"))
                 .select((F.col("group") * F.lit(1 << 40) + rank).alias("name"), "first_row", "first_at"))
        return materialize(keyed.drop("key").join(names, ["first_row", "first_at"]).select("name", F.inline("places")), path)


def text_names(docs: DataFrame) -> DataFrame:
    """(doc_id, chars, sha256, n, name) per row: equal texts, and no others, have equal (n, name).

    ``chars`` counts the code points of the whole text, ``sha256`` is the
    digest of the text without white space.  A null text counts as empty.
    """
    work = run_folder(docs.sparkSession, "text-names")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    names = _named(rows.mapInArrow(_blocks, _KEYED), f"{work}/level=0")
    levels = (names.agg(F.max("n")).first()[0] or 1) - 1
    done = names.where("n = 1")
    for level in range(1, levels.bit_length() + 1):
        # Of the texts that still have several names, join those at 2k and 2k + 1; the last may stay alone.
        left, right = (F.max(F.when(F.col("at") % 2 == k, F.col("name"))) for k in (0, 1))
        pairs = (names.where(F.col("n") > F.lit(1 << (level - 1)))
                 .groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at"), "n")
                 .agg(left.alias("left"), right.alias("right"),
                      *[F.max(c).alias(c) for c in ("doc_id", "chars", "sha256")]))
        key = F.concat(F.hex("left"), F.lit(" "), F.coalesce(F.hex("right"), F.lit(""))).cast("binary")
        keyed = pairs.select(key.alias("key"), F.struct("row", "at", "n", "doc_id", "chars", "sha256").alias("place"))
        names = _named(keyed.mapInArrow(_pairs, _KEYED), f"{work}/level={level}")
        done = done.unionByName(names.where(F.col("n").between((1 << (level - 1)) + 1, 1 << level)))
    return done.select("row", "doc_id", "chars", "sha256", "n", "name")


def _longest_first() -> Column:
    return F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))


def find_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), a row for each row of ``docs``.

    Of equal texts the one with the most code points (white space included)
    stays, then the smallest ``doc_id``; null ids come last.  Exactly one row
    of a group is kept, also among repeated rows.  Null and empty texts and
    texts of white space alone are equal.
    """
    names = text_names(docs)
    groups = materialize(
        names.groupBy("n", "name").agg(F.min(_longest_first()).alias("best"), F.count(F.lit(1)).alias("group_size")),
        f"{run_folder(docs.sparkSession, 'copy-groups')}")
    return names.join(groups, ["n", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``find_copies`` does not keep; a repeated row is returned once."""
    digest, kept_id = unused_names(docs, "text_digest", "kept_id")
    packed = F.translate(F.coalesce("text", F.lit("")), " \t\n\v\f\r", "")
    kept = (find_copies(docs).where("kept")
            .select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(digest + "_")))
    return (docs.withColumn(digest, F.sha2(packed, 256))
            .join(kept, (F.col(digest) == F.col(digest + "_")) & F.col("doc_id").eqNullSafe(F.col(kept_id)))
            .dropDuplicates([digest, digest + "_"]).select(*docs.columns))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return find_copies(documents(spark, folder))
