"""Ingest raw dump lines as a stream into a typed match table.

Text files arriving in a folder are read as a stream of lines.  Each line
is parsed exactly as the batch ingest does; good lines are de-duplicated
across the whole stream on a SHA-256 key of their text (kept in the state
store), so a line repeated later adds no row.  ``foreachBatch`` writes each
micro-batch's typed rows and quarantined lines in one pass under a folder
named by the micro-batch id, overwriting it on replay, so a restart neither
loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanelens.functions.text import drop_trailing_cr
from lanelens.operators import dump_text as DT
from lanelens.session import run_folder

EPOCH = T.StructType([T.StructField("epoch", T.LongType())])


def stream_match_lines(spark: SparkSession, source: str, root: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all text files in ``source``; return the typed table."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.text(source)
    keyed = (lines.select(drop_trailing_cr("value").alias("value"))
             .withColumn("line_key", F.sha2(F.col("value"), 256))
             .dropDuplicates(["line_key"]))

    def write(batch: DataFrame, epoch: int) -> None:
        DT.write_parsed(DT.parse_lines(batch.select("value")), f"{root}/table/epoch={epoch:012d}")

    query = (keyed.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return DT.read_matches(spark, f"{root}/table", EPOCH)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of every micro-batch so far."""
    return DT.read_quarantine(spark, f"{root}/table", EPOCH)


def streaming_match_lines_ingest(spark: SparkSession, source: str, root: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    return stream_match_lines(spark, source, root or run_folder(spark, "stream_lines"), files_per_trigger)
