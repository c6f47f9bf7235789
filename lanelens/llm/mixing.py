"""Mix sources to target weights under a curriculum that changes over time.

Every source gets a number of words by its weight, at most ``max_repeats``
times what it has.  Its documents stand in a fixed random order and are read
from the start, again from the start when they run out, until the target is
reached.  A source also has a schedule: its relative weight at several
moments of the training, straight between them.  The integral of the
schedule says which share of the source's words is due by any moment; the
inverse of that integral turns a document's place in its source into its
moment in the training, and documents are sorted by it.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.llm.frames import documents, unused_names

#: Ranges of the random order in which each source's words are summed.
ORDER_RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"

#: (moment from 0 to 1, relative weight) by the source's place among the sources, repeating.
CURRICULUM = (
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 2.0), (0.5, 1.0), (1.0, 0.5)),
    ((0.0, 0.5), (0.5, 1.0), (1.0, 2.0)),
)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def moment(share: Column, schedule: tuple[tuple[float, float], ...]) -> Column:
    """The moment by which ``share`` (0 to 1) of the schedule's integral is due."""
    areas = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in pairwise(schedule)]
    due, found, below = share * float(sum(areas)), None, 0.0
    for (start, w0), (end, w1), area in zip(schedule, schedule[1:], areas, strict=False):
        rest = F.greatest(due - F.lit(below), F.lit(0.0))
        slope = (w1 - w0) / (end - start)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        inside = F.least(F.lit(start) + 2 * rest / F.greatest(F.lit(w0) + root, F.lit(1e-12)), F.lit(end))
        found = inside if found is None else F.when(due > F.lit(below), inside).otherwise(found)
        below += area
    return found


def source_targets(sizes: DataFrame, source: str, size: str, weights: tuple[float, ...], total_share: float,
                   max_repeats: int) -> DataFrame:
    """``sizes`` (a row per source) with ``source_rank`` and ``target``.

    Sources take ``weights`` in turn, by code point with null last.  A source
    stops at ``max_repeats`` times its size and the excess goes to the others
    by weight: the shares of all that do not stop are one multiple of their
    weight.  Going through the sources in the order in which they stop, the
    multiple if no further source stopped rises to the right one, then falls.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col(source).asc_nulls_last())
    by_stop = everything.orderBy("stops_at", "source_rank")
    upto = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("wanted") - F.coalesce(F.sum("most").over(upto), F.lit(0.0))) / (
        F.col("all_weight") - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
    return (sizes.withColumn("source_rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("source_rank") % len(weights) + 1).cast("int")))
            .withColumn("most", F.col(size) * float(max_repeats))
            .withColumn("stops_at", F.col("most") / F.col("weight"))
            .withColumn("wanted", F.sum(size).over(everything) * float(min(total_share, max_repeats)))
            .withColumn("all_weight", F.sum("weight").over(everything))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")))
            .select(source, size, "source_rank", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                max_repeats: int = 2, curriculum=CURRICULUM, seed: int = 1) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``moments``.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  ``moments`` holds the
    moments of the training (0 to 1) at which the document is read: none,
    one or up to ``max_repeats``.  Documents are taken whole, the last one of
    a source when at least half of it fits.  Sources without any word are
    read once.  A null size counts as 0; repeated rows are separate documents.
    Columns called as the added ones are replaced.

    A source's words are summed in ranges of its random order, so that no
    task holds all documents of a source.
    """
    added = ("source_size", "target", "moments")
    docs = docs.drop(*added)
    order, part, ahead, rank, place, known, name = unused_names(
        docs, "random_order", "order_range", "words_ahead", "source_rank", "place", "source_known", "source_name")
    # With keys that are never null, the sums and the join below share one shuffle of the documents.
    key = [name, known, part]
    docs_sized = (docs.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
                  .withColumn(order, F.xxhash64(F.lit(seed), F.col("doc_id")))
                  .withColumn(part, F.floor((F.col(order) / float(1 << 63) + 1) / 2 * ORDER_RANGES).cast("int"))
                  .withColumn(name, F.coalesce(F.col("source").cast("string"), F.lit("")))
                  .withColumn(known, F.col("source").isNotNull()))
    in_ranges = docs_sized.groupBy(*key).agg(F.sum("size").alias("range_size"))
    sizes = in_ranges.groupBy(name, known).agg(F.sum("range_size").alias("source_size"))
    sources = source_targets(sizes.withColumn("source", F.when(F.col(known), F.col(name))),
                             "source", "source_size", weights, total_share, max_repeats)
    sources = sources.select(F.coalesce("source", F.lit("")).alias(name), F.col("source").isNotNull().alias(known),
                             "source_size", F.col("source_rank").alias(rank), "target")
    earlier = Window.partitionBy(name, known).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (in_ranges.select(*key, F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias(ahead))
              .join(sources, [name, known]))
    inside = Window.partitionBy(*key).orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (docs_sized.withColumn(place, F.sum("size").over(inside) - F.col("size") / 2)
             .join(ranges, key).withColumn(place, F.col(place) + F.col(ahead)))
    reads = F.least(F.floor((F.col("target") - F.col(place)) / F.col("source_size")) + 1, F.lit(max_repeats))
    share = lambda k: (F.col(place) + k * F.col("source_size")) / F.col("target")
    due = lambda k: F.element_at(F.array(*[moment(share(k), s) for s in curriculum]),
                                 (F.col(rank) % len(curriculum) + 1).cast("int"))
    moments = F.when(F.col("source_size") == 0, F.array(F.lit(0.0))).otherwise(
        F.filter(F.array(*[F.when(reads > k, due(F.lit(k))) for k in range(max_repeats)]), lambda x: x.isNotNull()))
    return found.withColumn("moments", moments).select(*docs.columns, *added)


def in_training_order(mixed: DataFrame, moment_name: str = "moment") -> DataFrame:
    """One row for each time that a document is read, sorted by that moment; without the other columns of the mix.

    Files don't keep the order of rows when they are read again; the column ``moment_name`` does.
    """
    return (mixed.withColumn(moment_name, F.explode("moments")).orderBy(moment_name, "doc_id")
            .drop("source_size", "target", "moments"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those of its source, the source's target and the words that the mix takes of it.

    Sorted by the first moment at which a document is read; those never read come last.
    """
    docs = documents(spark, folder).select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return (mix_sources(docs)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.size("moments")).alias("taken"), F.get("moments", F.lit(0)).alias("first_read"))
            .orderBy(F.col("first_read").asc_nulls_last(), "doc_id"))
