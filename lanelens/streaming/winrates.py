"""Keep position win rates current while match rows stream in.

Match rows arrive as a file stream (one folder of Parquet files, processed
oldest first).  Each micro-batch is merged into a ``WinrateStore`` with
``foreachBatch``: the store keys its ledger by the micro-batch id, so a
micro-batch replayed after a restart is recognised and skipped, and late
rows or re-dumps of a match replace its earlier contribution by ingestion
time.  Progress lives in the stream checkpoint, state in the store folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanelens.plans.incremental import WinrateStore
from lanelens.schemas import MATCH_ROW_SCHEMA
from lanelens.session import run_folder
from lanelens.sources import tables


def stream_winrates(spark: SparkSession, source: str, player_stats: DataFrame, root: str,
                    files_per_trigger: int | None = None) -> WinrateStore:
    """Run the stream over everything available in ``source`` and stop.

    ``root`` holds the store and the stream checkpoint; calling again with
    the same ``root`` resumes from the checkpoint.
    """
    store = WinrateStore(spark, f"{root}/store", player_stats)
    reader = spark.readStream.schema(MATCH_ROW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source)

    def merge(batch: DataFrame, epoch: int) -> None:
        store.merge(f"{epoch:012d}", batch)

    query = (rows.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store


def streaming_position_winrates(spark: SparkSession, folder: str, source: str | None = None,
                                root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Win rates after streaming every match row file of ``source``.

    ``source`` defaults to the match_dump table folder itself.
    """
    store = stream_winrates(spark, source or tables.table_path(folder, "match_dump"),
                            tables.player_stats(spark, folder), root or run_folder(spark, "stream_winrates"),
                            files_per_trigger)
    return store.winrates()
