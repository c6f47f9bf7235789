"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.sources.tables import read_table

#: Bytes of text that the vectorised functions handle at a time; one longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Bytes of rows that a task hands to Python at a time, where texts or pairs of them would make wide batches.
BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def unused_names(df: DataFrame, *stems: str) -> list[str]:
    """``stems``, each lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    names = []
    for stem in stems:
        while stem.lower() in taken:
            stem += "_"
        names.append(stem)
        taken.add(stem.lower())
    return names


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets of the rows in them) for runs of about SLICE_BYTES.

    Null texts count as empty.  Python workers live on between tasks, so memory
    that earlier batches have left free goes back to the system each time.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out=None) -> DataFrame:
    """(label, text) of at most ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``held_out`` is a condition on ``doc_id``; documents that meet it are never
    taken.  Label rows without an id or a label are ignored; of several for one
    id the highest label counts.  Only ids and labels are sorted and sent to
    the executors, ``rows`` of them at most; the texts stay where they are read.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if held_out is not None:
        known = known.where(~held_out)
    picked = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")
