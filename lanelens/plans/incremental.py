"""Keep the served win-rate table current by merging batches of new matches.

A batch is a set of newly dumped match rows (a UTC day of ingestion, or
one micro-batch of a stream).  Merging a batch:

1. takes the latest row of each match in the batch;
2. looks up the match's current record among applied batches; a batch row
   replaces it only if it is newer, and a replaced match's old ranked rows
   are subtracted;
3. ranks the new current records against the player statistics and adds
   their ranked rows;
4. writes the batch's match index and ranked rows, and finally its changes
   to the served table, whose completed write commits the batch.

The store lives in one folder:

* ``batches/batch=<b>/bucket=<k>/``  the matches batch b made current (kind
  'match': match_id, ingested_at, the batch it replaced), their ranked rows
  (kind 'rank': match_id, account_id, position, win) and the ranked rows of the
  records they replace (kind 'unrank'), by ranges of match ids
* ``versions/v=<b>/``  by how much batch b, and often some batches before it,
  changed the games and wins of each key

Match ids grow with time, so a batch of new matches touches few ranges of ids.
Only these are read, of earlier batches and of the statistics.  Version n sums
the changes of as many batches as the greatest power of two that divides n.
The served table is thus a sum of log n versions at most, and a merge seldom
rewrites more than its own changes.  What a merge costs follows its batch, not
the history.

The committed versions are the ledger of applied batches.  Only committed
batches are ever read, so a stop at any point leaves the store consistent:
an uncommitted batch is simply merged again and its partial files
overwritten.  Merging a committed batch again is a no-op.  Batch ids sort
in merge order (UTC dates, zero-padded micro-batch ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.operators.matches import full_lobby, ranked_mode
from lanelens.schemas import SECONDS_PER_DAY
from lanelens.session import completed_parts, run_folder
from lanelens.sources import served as SV
from lanelens.sources import tables

MATCH_COLUMNS = ("radiant_win", "human_players", "game_mode", "pgroup")
CHANGES_SCHEMA = "user_id bigint, position int, games bigint, wins bigint"
#: Match ids in one range of the index.
BUCKET_IDS = 1 << 20


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Batch ids whose served version was written completely, in batch order."""
    return completed_parts(spark, f"{root}/versions", "v")


def _summed(n: int) -> list[int]:
    """The versions (counting from 1) that together hold the changes of the first ``n`` batches."""
    found = []
    while n:
        found.append(n)
        n -= n & -n
    return found


class WinrateStore:
    """A served win-rate table maintained batch by batch in ``root``.

    The committed batch list is read once when the store is opened and kept
    up to date by ``merge``.
    """

    def __init__(self, spark: SparkSession, root: str, player_stats: DataFrame, bucket_ids: int = BUCKET_IDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.player_stats = player_stats
        self.bucket_ids = bucket_ids
        self._done: list[str] | None = None

    # -- state -------------------------------------------------------------
    def applied(self) -> list[str]:
        """Committed batch ids in order; batch ids sort in the order they are merged."""
        if self._done is None:
            self._done = _committed_versions(self.spark, self.root)
        return list(self._done)

    def _changes(self, versions: list[int]) -> DataFrame:
        """The summed changes of some versions, by their number in the order of the batches."""
        if not versions:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        done = self.applied()
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(*[f"{self.root}/versions/v={done[n - 1]}" for n in versions])

    def _served_after(self, n: int) -> DataFrame:
        """Games and wins of every key after the first ``n`` batches."""
        return (self._changes(_summed(n)).groupBy("user_id", "position")
                .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
                .withColumn("winrate", F.when(F.col("games") > 0, F.col("wins") / F.col("games"))))

    def served(self) -> DataFrame:
        """The served table after the last committed batch."""
        return self._served_after(len(self.applied())).where(F.col("games") > 0).select(*SV.SERVED_COLUMNS)

    def changes(self, batch: str) -> DataFrame:
        """Served rows whose counts ``batch`` changed (games 0 marks a removed key)."""
        served = self._served_after(self.applied().index(batch) + 1)
        keys = self._delta(batch).select("user_id", "position")
        return keys.join(served, ["user_id", "position"], "left").withColumns(
            {c: F.coalesce(c, F.lit(0)) for c in ("games", "wins")}).select(*SV.SERVED_COLUMNS)

    def winrates(self) -> DataFrame:
        return SV.from_served(self.served())

    def _bucket(self) -> F.Column:
        return F.floor(F.col("match_id") / self.bucket_ids)

    def _statistics(self, buckets: list[int]) -> DataFrame:
        """Collapsed statistics of matches in some ranges of ids; the ranges reach the scan."""
        ranges = []
        for bucket in sorted(buckets):
            if ranges and ranges[-1][1] == bucket:
                ranges[-1][1] = bucket + 1
            else:
                ranges.append([bucket, bucket + 1])
        wanted = F.lit(False)
        for first, end in ranges:
            wanted = wanted | ((F.col("match_id") >= first * self.bucket_ids) & (F.col("match_id") < end * self.bucket_ids))
        return TM.collapsed_stats(self.player_stats.where(wanted))

    def _entries(self, current: DataFrame, committed: DataFrame | None, stats: DataFrame) -> DataFrame:
        """Index, ranked rows and retractions of the records that become current.

        ``current`` has one row per (batch, match) record that becomes the
        match's current record, with the batch it replaces (prior_batch).
        Retractions (kind 'unrank') are the ranked rows of the replaced
        record, filed under the replacing batch, so committing a batch reads
        only its own partition.
        """
        matches = ranked_mode(full_lobby(current)).select("batch", "match_id", "radiant_win", "pgroup")
        seats = R.roster_seats(matches, carry=("batch",))
        roster = seats.select("batch", *R.ROSTER_COLUMNS).distinct()
        pairs = roster.join(stats, ["match_id", "account_id"], "inner")
        team = ("batch", "match_id", "side")
        ranked = (TM.rank_teams(TM.complete_pairs(pairs, team=team), team=team)
                  .select("batch", "match_id", "account_id", "position", "win"))
        prior_ranks = ranked
        if committed is not None:
            prior_ranks = ranked.unionByName(committed.where(F.col("kind") == "rank")
                                             .select("batch", "match_id", "account_id", "position", "win"))
        replaced = current.where(F.col("prior_batch").isNotNull()).select(
            "match_id", F.col("batch").alias("by_batch"), F.col("prior_batch").alias("batch"))
        retracted = prior_ranks.join(replaced, ["match_id", "batch"]).select(
            F.col("by_batch").alias("batch"), "match_id", "account_id", "position", "win")

        def entry(df: DataFrame, kind: str) -> DataFrame:
            return df.select(
                "batch", F.lit(kind).alias("kind"), "match_id",
                F.lit(None).cast("timestamp").alias("ingested_at"), F.lit(None).cast("string").alias("prior_batch"),
                "account_id", "position", "win")

        index = current.select(
            "batch", F.lit("match").alias("kind"), "match_id", "ingested_at", "prior_batch",
            F.lit(None).cast("bigint").alias("account_id"), F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("boolean").alias("win"))
        return index.unionByName(entry(ranked, "rank")).unionByName(entry(retracted, "unrank"))

    def prepare(self, rows: DataFrame) -> None:
        """Rank the records of many pending batches in one distributed job.

        ``rows`` are match rows with a ``batch`` column (all batches after
        the last committed one).  A window over each match, ordered by
        batch, decides which batch rows become the match's current record
        and which earlier batch each one replaces; the index entries, ranked
        rows and retractions of every pending batch are then written at
        once, partitioned by batch and range of match ids.  Only the batches'
        partitions are replaced.
        """
        # One number for each range of ids that the new rows touch.
        buckets = [r[0] for r in rows.where("match_id IS NOT NULL").select(self._bucket()).distinct().collect()]
        candidates = (rows.groupBy("match_id", "batch")
                      .agg(F.max(F.struct("ingested_at", *MATCH_COLUMNS)).alias("r"))
                      .select("match_id", "batch", "r.*"))
        committed = self._committed_batches(buckets)
        if committed is not None:
            prior = (committed.where(F.col("kind") == "match")
                     .groupBy("match_id")
                     .agg(F.max(F.struct("ingested_at", "batch")).alias("p"))
                     .select("match_id", F.col("p.ingested_at").alias("prior_at"),
                             F.col("p.batch").alias("committed_batch")))
            candidates = candidates.join(prior, "match_id", "left")
        else:
            candidates = (candidates.withColumn("prior_at", F.lit(None).cast("timestamp"))
                          .withColumn("committed_batch", F.lit(None).cast("string")))
        before = Window.partitionBy("match_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
        best_before = F.greatest(F.max("ingested_at").over(before), F.col("prior_at"))
        marked = candidates.withColumn(
            "becomes_current", best_before.isNull() | (F.col("ingested_at") > best_before))
        replaced = F.coalesce(
            F.last(F.when(F.col("becomes_current"), F.col("batch")), ignorenulls=True).over(before),
            F.col("committed_batch"))
        current = (marked.withColumn("prior_batch", replaced)
                   .where("becomes_current")
                   .select("batch", "match_id", "ingested_at", *MATCH_COLUMNS, "prior_batch"))
        # Gathered by folder first, or every task would write a file into every folder.
        (self._entries(current, committed, self._statistics(buckets)).withColumn("bucket", self._bucket())
         .hint("rebalance", "batch", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "bucket").parquet(f"{self.root}/batches"))

    def commit_pending(self, batches: list[str]) -> int:
        """Commit prepared batches in order; returns how many were committed."""
        count = 0
        for batch in batches:
            done = self.applied()
            if batch in done:
                continue
            if done and batch < done[-1]:
                raise ValueError(f"batch {batch} sorts before the last committed batch {done[-1]}")
            self._commit(batch, done)
            count += 1
        return count

    def _committed_batches(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Entries of the committed batches, of all matches or of those in some ranges of ids."""
        done = self.applied()
        if not done:
            return None
        # Batches are names: without a declared type Spark reads those like dates or numbers as such.
        path = f"{self.root}/batches"
        fields = ", ".join(f"{name} {'string' if name == 'batch' else kind}"
                           for name, kind in self.spark.read.parquet(path).dtypes)
        found = self.spark.read.schema(fields).parquet(path).where(F.col("batch").isin(done))
        return found if buckets is None else found.where(F.col("bucket").isin(buckets))

    def current_records(self) -> DataFrame:
        """(match_id, ingested_at) of the record that each merged match has now."""
        return (self._committed_batches().where(F.col("kind") == "match")
                .groupBy("match_id").agg(F.max("ingested_at").alias("ingested_at")))

    # -- merge -------------------------------------------------------------
    def merge(self, batch: str, rows: DataFrame) -> bool:
        """Merge one batch of match rows; False when it was already committed."""
        if batch in self.applied():
            return False
        self.prepare(rows.withColumn("batch", F.lit(batch)))
        return self.commit_pending([batch]) == 1

    def _delta(self, batch: str) -> DataFrame:
        """By how much ``batch`` changes the games and wins of each key it touches."""
        path = f"{self.root}/batches/batch={batch}"
        if not _path_exists(self.spark, path):
            # Every row of the batch was older than the match's current record.
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        mine = self.spark.read.parquet(path).where(F.col("kind").isin("rank", "unrank"))
        sign = F.when(F.col("kind") == "rank", F.lit(1)).otherwise(F.lit(-1))
        return (mine.groupBy(F.col("account_id").alias("user_id"), "position")
                .agg(F.sum(sign).cast("bigint").alias("games"),
                     F.sum(sign * F.col("win").cast("int")).cast("bigint").alias("wins")))

    def _commit(self, batch: str, done: list[str]) -> None:
        """Write the changes of ``batch``, with those of earlier batches where its version sums them, and so commit it."""
        n = len(done) + 1
        earlier = [k for k in _summed(n - 1) if k > n - (n & -n)]
        changes = self._delta(batch)
        if earlier:
            changes = (changes.unionByName(self._changes(earlier)).groupBy("user_id", "position")
                       .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")))
        # Writing the version is the commit: its _SUCCESS marker records the batch.
        changes.where("games <> 0 OR wins <> 0").write.mode("overwrite").parquet(f"{self.root}/versions/v={batch}")
        self._done = done + [batch]


def utc_day_start(ts: F.Column) -> F.Column:
    """Epoch second at which the UTC day of a timestamp starts."""
    secs = F.unix_seconds(ts)
    return secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))


def daily_batches(match_dump: DataFrame) -> list[int]:
    """Start (epoch seconds) of each UTC ingestion day, oldest first.

    One value per day: the list grows with the time span, not the data.
    """
    days = match_dump.select(utc_day_start(F.col("ingested_at")).alias("d")).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


def batch_id(day_start: int) -> str:
    import datetime as dt
    return dt.datetime.fromtimestamp(day_start, dt.timezone.utc).strftime("%Y-%m-%d")


def day_rows(match_dump: DataFrame, day_start: int) -> DataFrame:
    """Rows ingested on one UTC day; the range filter reaches the Parquet scan."""
    lo = F.timestamp_seconds(F.lit(day_start))
    hi = F.timestamp_seconds(F.lit(day_start + SECONDS_PER_DAY))
    return match_dump.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))


def day_id(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp as 'yyyy-MM-dd', independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")).cast("string")


def late_rows(store: WinrateStore, match_dump: DataFrame) -> DataFrame | None:
    """Rows of already merged days that the store has not seen and that change a match's current record.

    None when there are none.  Only ids and times are read to find out.
    """
    done = store.applied()
    if not done:
        return None
    merged = store.current_records().select("match_id", F.col("ingested_at").alias("merged_at"))
    unseen = (match_dump.where(day_id(F.col("ingested_at")) <= done[-1][:10]).join(merged, "match_id", "left")
              .where(F.col("merged_at").isNull() | (F.col("ingested_at") > F.col("merged_at"))).drop("merged_at"))
    return None if unseen.select("match_id").isEmpty() else unseen


def merge_daily_batches(store: WinrateStore, match_dump: DataFrame, limit: int | None = None) -> int:
    """Merge every not-yet-committed day, oldest first; returns how many were merged.

    All pending days are ranked together in one job (``prepare``); each day
    is then committed in order, so the served table still passes through
    the state after every day and a stop leaves a resumable store.

    Rows that reached an already merged day since then are merged first, as
    a further batch named after the last one.
    """
    late = late_rows(store, match_dump)
    extra = 0
    if late is not None:
        last, _, number = store.applied()[-1].partition("_late")
        extra = int(store.merge(f"{last}_late{int(number or 0) + 1:06d}", late))
    done = store.applied()
    days = [d for d in daily_batches(match_dump) if not done or batch_id(d) > done[-1][:10]]
    if limit is not None:
        days = days[:limit]
    if not days:
        return extra
    lo = F.timestamp_seconds(F.lit(days[0]))
    hi = F.timestamp_seconds(F.lit(days[-1] + SECONDS_PER_DAY))
    pending = (match_dump.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
               .withColumn("batch", day_id(F.col("ingested_at"))))
    store.prepare(pending)
    return extra + store.commit_pending([batch_id(d) for d in days])


def incremental_position_winrates(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Merge all daily batches of match_dump into a store; return the served win rates.

    Calling it again with the same ``store_root`` resumes after the last
    committed batch.
    """
    root = store_root or run_folder(spark, "served_store")
    store = WinrateStore(spark, root, tables.player_stats(spark, folder))
    merge_daily_batches(store, tables.match_dump(spark, folder))
    return store.winrates()

