"""Where jobs keep the files they write: checkpoints, exports and state.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
(a laptop, a test) falls back to a fresh temporary folder; on a cluster an
unset checkpoint folder is an error, because a machine-local folder is not
visible to the other executors and does not survive losing them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_uuid_dir(current) else current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="lanelens-")
    sc.setCheckpointDir(local)
    return local


def _is_spark_uuid_dir(path: str) -> bool:
    name = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(name)
    except ValueError:
        return False
    return True


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/lanelens/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for files that only steps inside the block read; it is removed when the block ends."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, path: str):
    """Write ``df`` to ``path`` as Parquet and return a scan of it.

    Cuts the lineage of iterative jobs with one computation of ``df`` (a
    ``checkpoint()`` of an unpersisted frame computes it twice), and leaves
    a file a restarted job can read.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """The session with ``key`` set to ``value``, for what runs or starts inside the block."""
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def limit_batches(spark: SparkSession, size: int) -> None:
    """Let the session hand rows to Python in batches of at most ``size`` bytes, or one row.

    The setting stays, as it must hold when a frame is computed, which is after the function that built it returned.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def completed_parts(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Values ``v`` of the ``key=v`` sub-folders of ``folder`` that were written completely.

    A sub-folder counts once Spark's output committer wrote its ``_SUCCESS``
    marker.  Listing goes through the Hadoop file system of the path (local,
    HDFS or an object store), without a Spark job.  Values come back sorted
    as text.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    prefix = f"{key}="
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(name[len(prefix):])
    return sorted(found)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
