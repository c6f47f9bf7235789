"""The served win-rate table in a relational store, over JDBC.

URL, table and credentials are always arguments.  Writes go through
Spark's JDBC writer, which batches inserts per partition (``batchsize``
rows per round trip, one connection per partition, never one per row).
Reads push filters such as ``user_id = ?`` down to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.sources.served import to_served


def _props(user: str | None, password: str | None, driver: str | None) -> dict[str, str]:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def write_positions_jdbc(winrates: DataFrame, url: str, table: str = "positions", *,
                         user: str | None = None, password: str | None = None,
                         driver: str | None = None, mode: str = "append",
                         batchsize: int = 10000, partitions: int | None = None) -> None:
    """Append (user_id, position, winrate) rows; ``mode='overwrite'`` replaces the table.

    Appending is not an upsert: running twice stores every row twice.
    ``partitions`` caps concurrent connections to the store.
    """
    rows = to_served(winrates).select("user_id", "position", "winrate")
    if partitions is not None:
        rows = rows.coalesce(partitions)
    props = _props(user, password, driver)
    props["batchsize"] = str(batchsize)
    rows.write.mode(mode).jdbc(url, table, properties=props)


def read_positions_jdbc(spark: SparkSession, url: str, table: str = "positions", *,
                        user: str | None = None, password: str | None = None,
                        driver: str | None = None, user_id: int | None = None) -> DataFrame:
    """The served table; with ``user_id`` only that user's rows, filtered by the store."""
    df = spark.read.jdbc(url, table, properties=_props(user, password, driver))
    if user_id is not None:
        df = df.where(F.col("user_id") == F.lit(int(user_id)))
    return df.select("user_id", "position", "winrate")
