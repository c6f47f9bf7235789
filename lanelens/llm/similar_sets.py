"""Join documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8.

Shingles are ordered from rare to common (any fixed order is right; a good one
is fast).  A small table of counters over all documents gives a first order.
As many shingles share one counter, those that still start many sets in this
order are counted exactly, and come last in the final order.
Similar sets must share shingles near the start of that order, so only those
are compared, and sets are treated by size:

* light sets list all pairs of their first shingles.  Two of them meet only
  if they share such a pair, which few unrelated sets do;
* heavy sets would have too many pairs.  They enter the inverted list of each
  first shingle, and lists are scanned.

The size that divides the two is the one up to which pairs cost less than
scanning.  Sets that meet are compared in full.

Equal sets are one class with the smallest ``doc_id`` as its representative.
Within an inverted list, members are first compared with the one that has
the fewest rare shingles, usually the original of the others.  What this
links needs no further comparison; only members that lie outside the list's
main component are compared with all others.  So a large group of near
copies costs about as many comparisons as it has members, and no link
between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm.frames import BATCH_BYTES, documents, text_slices
from lanelens.llm.words import PLACES, mix, ngrams, word_hashes
from lanelens.plans.graph import connected_components
from lanelens.session import materialize, run_folder, scratch_folder, setting

SHINGLE_WORDS = 5
#: Counters in which shingles are counted; several share one.
COUNTERS = 1 << 17
CHUNK = 1 << 12
#: Shingles that so many sets start with count as common, and places in the table that marks them.
COMMON_SETS = 4
MARKS = 1 << 20
#: Bits that tell which texts are compared; several ids share one.
ID_BITS = 1 << 24
#: Comparing one pair of sets costs as much as shuffling so many list entries.
COMPARE_COST = 1.0


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words has one, of all its words."""
    words, first = word_hashes(data, offsets, lower=True)
    windows = ngrams(words, SHINGLE_WORDS)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(windows[a:b - SHINGLE_WORDS + 1]))
        else:
            out.append(mix(ngrams(words[a:b], b - a) + np.uint64(b - a)) if b > a else windows[:0])
    return out


def least_overlap(size):
    """Shingles that a set of ``size`` shares with any similar set, at least."""
    return -(-4 * size // 5)


def profile(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, set_id), and one row (chunk, counts) per task and chunk of its counters.

    ``set_id`` is a 128-bit digest of the set, null for an empty one.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        names = ["doc_id", "n_shingles", "set_id", "chunk", "counts"]
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                sets = shingle_sets(data, offsets)
                counts += np.bincount(np.concatenate(sets) & np.uint64(COUNTERS - 1), minlength=COUNTERS).astype(np.int32)
                ids = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids, pa.binary()), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        if counts.any():
            n = COUNTERS // CHUNK
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                 pa.array(range(n), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(n, CHUNK)], pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_id binary, chunk int, counts binary")


def shingle_counts(profiled: DataFrame) -> np.ndarray:
    """The counters of all tasks together.  Tasks add up chunk by chunk; COUNTERS numbers reach the driver."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"], strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([t.tobytes() for t in total.values()], pa.binary())], ["chunk", "counts"])

    found = np.zeros((COUNTERS // CHUNK, CHUNK), np.int64)
    parts = profiled.where("chunk IS NOT NULL").select("chunk", "counts").repartition("chunk")
    for chunk, counts in parts.mapInArrow(rows, "chunk int, counts binary").collect():
        found[chunk] = np.frombuffer(counts, np.int64)
    return found.ravel()


def light_limit(counts: np.ndarray) -> int:
    """Largest size at which listing pairs of first shingles costs no more than scanning their lists.

    A set of size s has p = s - least_overlap(s) + 1 first shingles.  Scanning
    costs p entries and a comparison with every other set in their lists; the
    pairs of p + 1 shingles cost p * (p + 1) / 2 entries.  The others in a
    list are estimated from how unevenly the counters are filled, without the
    few full ones, whose common shingles do not come first.
    """
    rare = counts[counts <= counts.mean() + 3 * np.sqrt(counts.mean())].astype(float)
    total = max(rare.sum(), 1.0)
    others = max(0.0, ((rare ** 2).sum() - total - total ** 2 / max(len(rare), 1)) / total)
    firsts = 2 * (1 + COMPARE_COST * others) - 1
    return int(5 * firsts) - 1 if firsts >= 2 else 0


def list_entries(docs: DataFrame, counts: np.ndarray, light: int, common: np.ndarray | None = None) -> DataFrame:
    """(entry, doc_id, size, place): the lists that each set enters, and the place of the entry in its order.

    ``common`` has the order's upper bits for each mark: how common the shingles with that mark are.
    """
    rank = (np.log2(1.0 + counts) * 512).astype(np.uint64) << np.uint64(44)
    upper = (np.zeros(MARKS, np.uint64) if common is None else common.astype(np.uint64)) << np.uint64(59)

    def entries(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(found)
        key = upper[found & np.uint64(MARKS - 1)] | rank[found & np.uint64(COUNTERS - 1)] | (found >> np.uint64(20))
        firsts = size - least_overlap(size) + 1
        ordered = found[np.argsort(key, kind="stable")[:firsts + 1]]
        one, place = ordered[:firsts], np.arange(min(firsts, size))
        if size > light:
            return one, place
        a, b = np.triu_indices(len(ordered), 1)
        pairs = mix(ordered[a] * PLACES[8] + ordered[b] * PLACES[9])
        # Near the limit a light set can be similar to a heavy one.
        near = size >= least_overlap(light + 1)
        return (np.concatenate([pairs, one]), np.concatenate([a, place])) if near else (pairs, a)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                ids = batch["doc_id"].slice(first, end - first).to_numpy(zero_copy_only=False)
                # Sets of fewer than 4 shingles are similar to equal ones only.
                sets = [(i, s) for i, s in zip(ids.tolist(), shingle_sets(data, offsets), strict=True) if len(s) > 3]
                if not sets:
                    continue
                found = [entries(s) for _, s in sets]
                n = [len(e) for e, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([e for e, _ in found]).view(np.int64)),
                     pa.array(np.repeat(np.array([i for i, _ in sets], np.int64), n)),
                     pa.array(np.repeat(np.array([len(s) for _, s in sets], np.int32), n)),
                     pa.array(np.concatenate([p for _, p in found]).astype(np.int32))], ["entry", "doc_id", "size", "place"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "entry long, doc_id long, size int, place int")


def common_shingles(entries: DataFrame) -> np.ndarray:
    """How common the shingles of each mark are, as a logarithm, from ``entries`` of single shingles.

    A rare shingle that shares its mark with a common one is taken for common.  MARKS numbers reach the driver at most.
    """
    long = entries.groupBy("entry").count().where(F.col("count") >= COMMON_SETS)
    found = (long.groupBy(F.col("entry").bitwiseAND(F.lit(MARKS - 1)).alias("mark"))
             .agg(F.least(F.floor(F.log2(F.max("count"))), F.lit(31)).cast("int").alias("level"))).toArrow()
    common = np.zeros(MARKS, np.uint8)
    common[found["mark"].to_numpy()] = found["level"].to_numpy()
    return common


def _starts_pair() -> Column:
    """Whether a set can share this entry, as its first common one, with a similar set that is no smaller."""
    return 9 * (F.col("size") - F.col("place")) >= 8 * F.col("size")


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two entries of a list leave room for enough common shingles, as none come before the first common one."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    room = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return 9 * room >= 4 * (size_a + size_b)


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) without nearly all that are not among ``ids`` (doc_id), found before any text is shuffled.

    A table of ID_BITS bits at most is broadcast, however many ids there are.
    """
    bit = F.xxhash64("doc_id").bitwiseAND(F.lit(ID_BITS - 1))
    bits = (ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits")))
    return (texts.withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(F.broadcast(bits), "word")
            .where("getbit(bits, cast(bit & 63 AS int)) = 1").select("doc_id", "text"))


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, compared in full."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for _, _, data, offsets in text_slices(batch[c]) for s in shingle_sets(data, offsets)]
                    for c in ("text_a", "text_b")]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets, strict=True)])
            union = np.array([len(x) + len(y) for x, y in zip(*sets, strict=True)]) - common
            yield batch.select(["hi", "lo"]).filter(pa.array(100 * common >= 80 * union))

    with_texts = pairs
    for side in ("a", "b"):
        wanted = texts_of(texts, pairs.select(F.col(side).alias("doc_id")))
        with_texts = with_texts.join(wanted.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return with_texts.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"), "text_a", "text_b").mapInArrow(
        rows, "hi long, lo long")


def _representatives(docs: DataFrame, sets: DataFrame, classes: DataFrame, work: str) -> DataFrame:
    """(doc_id, text), one row for each id, without the ids that represent no class.

    Most documents represent one.  So the others are found and left out, and
    repeated ids are treated apart: both are few, and texts seldom move.
    """
    ids = sets.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    others = materialize(ids.join(classes, F.col("doc_id") == F.col("first_id"), "left_anti").select("doc_id"),
                         f"{work}/others")
    repeated = materialize(ids.where("rows > 1").select("doc_id"), f"{work}/repeated")
    left = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .join(others, "doc_id", "left_anti"))
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def find_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: the smallest id that a chain of similar documents leads to.

    A text without words, or null, has no shingles and is linked with
    nothing.  Rows without an id have no component.  Repeated rows are copies
    of each other; of different texts under one id, one is compared.
    """
    spark = docs.sparkSession
    with (setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES),
          scratch_folder(spark, "compared-texts") as texts):
        return _components(docs, texts)


def _components(docs: DataFrame, texts: str) -> DataFrame:
    """The rows of ``find_similar``.  Every step that reads texts is written before this returns.

    ``texts`` is a folder for those that are compared; the result doesn't read it.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "similar-sets")
    profiled = materialize(profile(docs), f"{work}/profile")
    counts = shingle_counts(profiled)
    sets = profiled.where("chunk IS NULL").select("doc_id", "n_shingles", "set_id")
    classes = materialize(sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id")),
                          f"{work}/classes")
    members = sets.join(classes, "set_id", "left")

    representatives = materialize(_representatives(docs, sets, classes, work), texts)

    # Counts and main members are combined before they are shuffled.  Written first, they meet the entries in
    # plain joins, in which adaptive execution can split a long list.
    common = common_shingles(list_entries(representatives, counts, 0))
    entries = list_entries(representatives, counts, light_limit(counts), common)
    # Of two similar sets the smaller one starts with what they share, or the list can't link them.
    shared = materialize(entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), F.max(_starts_pair()).alias("starts"))
                         .where("n > 1 AND starts").select("entry"), f"{work}/shared")
    lists = materialize(entries.join(shared, "entry", "left_semi"), f"{work}/lists")
    main = materialize(lists.groupBy("entry").agg(F.min(F.struct("place", "size", "doc_id")).alias("main")), f"{work}/main")

    me = lists.withColumn("me", F.struct("place", "size", "doc_id"))
    to_main = (me.join(main, "entry").where("doc_id <> main.doc_id").where(_may_be_similar("me", "main"))
               .select(F.col("doc_id").alias("a"), F.col("main.doc_id").alias("b")).distinct())
    to_main = materialize(to_main, f"{work}/to-main")
    links = materialize(linked(to_main, representatives), f"{work}/links-to-main")
    nodes = lists.select(F.col("doc_id").alias("node")).distinct()
    found = materialize(connected_components(nodes, links.distinct()), f"{work}/components")

    # What is not yet in the component of its list's main member meets all members of other components.
    labels = found.select(F.col("account_id").alias("doc_id"), "component")
    labelled = me.select("entry", "doc_id", "me", _starts_pair().alias("starts")).join(labels, "doc_id").drop("doc_id")
    mains = main.select("entry", F.col("main.doc_id").alias("doc_id")).join(
        labels, "doc_id").select("entry", F.col("component").alias("main_component"))
    outside = materialize(labelled.join(mains, "entry").where("component <> main_component").select(
        "entry", "starts", F.col("me").alias("x"), F.col("component").alias("of_x")), f"{work}/outside")
    starting = labelled.where("starts").drop("starts")
    rest = (outside.drop("starts").join(starting, "entry")
            .unionByName(outside.where("starts").drop("starts").join(labelled.where("NOT starts").drop("starts"), "entry"))
            .where((F.col("of_x") != F.col("component")) & _may_be_similar("x", "me"))
            .select(F.greatest("x.doc_id", "me.doc_id").alias("a"), F.least("x.doc_id", "me.doc_id").alias("b")).distinct())
    across = materialize(rest.join(to_main.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                                   ["a", "b"], "left_anti"), f"{work}/across")
    more = materialize(linked(across, representatives), f"{work}/links-across")
    if not more.isEmpty():
        found = connected_components(nodes, links.unionByName(more).distinct())
    labels = found.select(F.col("account_id").alias("first_id"), "component")
    return members.join(labels, "first_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
        .alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest ``doc_id``; rows without an id stay."""
    drop = find_similar(docs).where("doc_id <> component_id").select("doc_id").distinct()
    # Written first, its size is known, and a short list spares the texts a shuffle.
    drop = materialize(drop, f"{run_folder(docs.sparkSession, 'near-copies')}/dropped")
    return docs.join(drop, "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return find_similar(documents(spark, folder))
