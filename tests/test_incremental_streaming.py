"""The served table maintained by batches and by streams equals the batch job."""

import datetime as dt

from pyspark.sql import functions as F

from lanelens.plans import flagship as FL
from lanelens.plans import incremental as INC
from lanelens.sources import tables
from lanelens.streaming import hourly, lines, winrates
from lanelens.schemas import DIRE_SLOTS, RADIANT_SLOTS
from tests.support import as_multiset, duckdb_rows, match_row, spark_rows, team_stats, write_tables

START = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
RADIANT, DIRE = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]


def _season(spark):
    """Four days of matches: a copy, a late re-dump flipping an outcome, a broken re-dump."""
    day = dt.timedelta(days=1)
    m1 = match_row(1, RADIANT + DIRE, "t", ingested_at=START)
    m2 = match_row(2, RADIANT + DIRE, "f", ingested_at=START + day)
    m3 = match_row(3, DIRE + RADIANT, "t", ingested_at=START + day)
    m1_redump = match_row(1, RADIANT + DIRE, "f", ingested_at=START + 2 * day, parse_status=2)
    m3_broken = match_row(3, DIRE + RADIANT, "t", ingested_at=START + 3 * day, pgroup='{"0":')
    stats = []
    for m, (r, d) in ((1, (RADIANT, DIRE)), (2, (RADIANT, DIRE)), (3, (DIRE, RADIANT))):
        stats += team_stats(m, r, RADIANT_SLOTS) + team_stats(m, d, DIRE_SLOTS, base=3)
    return write_tables(spark, [m1, m1, m2, m3, m1_redump, m3_broken], stats)


def _batch_answer(spark, folder):
    return as_multiset(spark_rows(FL.compute_position_winrates(spark, folder)))


def test_daily_merges_resume_and_are_idempotent(spark, tmp_path):
    folder = _season(spark)
    md = tables.match_dump(spark, folder)
    root = str(tmp_path / "store")
    store = INC.WinrateStore(spark, root, tables.player_stats(spark, folder))
    assert INC.merge_daily_batches(store, md, limit=2) == 2
    reopened = INC.WinrateStore(spark, root, tables.player_stats(spark, folder))
    assert reopened.applied() == ["2026-01-05", "2026-01-06"]
    assert INC.merge_daily_batches(reopened, md) == 2
    assert as_multiset(spark_rows(reopened.winrates())) == _batch_answer(spark, folder)
    first = INC.daily_batches(md)[0]
    assert reopened.merge(INC.batch_id(first), INC.day_rows(md, first)) is False
    assert as_multiset(spark_rows(reopened.winrates())) == _batch_answer(spark, folder)
    assert reopened.changes("2026-01-08").count() > 0


def test_rows_that_reach_a_merged_day_later_are_merged(spark, tmp_path):
    folder = _season(spark)
    md = tables.match_dump(spark, folder)
    store = INC.WinrateStore(spark, str(tmp_path / "store"), tables.player_stats(spark, folder))
    assert INC.merge_daily_batches(store, md.where("match_id % 2 = 0"), limit=2) > 0
    assert INC.merge_daily_batches(store, md) > 0
    assert as_multiset(spark_rows(store.winrates())) == _batch_answer(spark, folder)
    assert INC.merge_daily_batches(store, md) == 0
    assert as_multiset(spark_rows(store.winrates())) == _batch_answer(spark, folder)


def test_prepared_but_uncommitted_batches_are_redone(spark, tmp_path):
    folder = _season(spark)
    md = tables.match_dump(spark, folder)
    root = str(tmp_path / "store")
    store = INC.WinrateStore(spark, root, tables.player_stats(spark, folder))
    INC.merge_daily_batches(store, md, limit=1)
    # Stop after ranking the pending days but before committing any of them.
    pending = md.withColumn("batch", INC.day_id(md["ingested_at"])).where("batch > '2026-01-05'")
    store.prepare(pending)
    reopened = INC.WinrateStore(spark, root, tables.player_stats(spark, folder))
    assert reopened.applied() == ["2026-01-05"]
    assert INC.merge_daily_batches(reopened, md) == 3
    assert as_multiset(spark_rows(reopened.winrates())) == _batch_answer(spark, folder)


def test_a_batch_writes_one_file_for_a_small_range_of_ids(spark, tmp_path):
    matches = [match_row(m, RADIANT + DIRE, "t", ingested_at=START + dt.timedelta(days=m % 2)) for m in range(1, 41)]
    stats = [s for m in range(1, 41) for s in team_stats(m, RADIANT, RADIANT_SLOTS)]
    folder = write_tables(spark, matches, stats)
    store = INC.WinrateStore(spark, str(tmp_path / "store"), tables.player_stats(spark, folder), bucket_ids=20)
    assert INC.merge_daily_batches(store, tables.match_dump(spark, folder)) == 2
    folders = list((tmp_path / "store" / "batches").glob("batch=*/bucket=*"))
    assert len(folders) == 5 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)


def test_stream_of_match_files_equals_batch_and_restarts(spark, tmp_path):
    folder = _season(spark)
    md = tables.match_dump(spark, folder)
    landing = str(tmp_path / "landing")
    days = INC.daily_batches(md)
    for day in days[:2]:
        INC.day_rows(md, day).coalesce(1).write.mode("append").parquet(landing)
    root = str(tmp_path / "stream")
    stats = tables.player_stats(spark, folder)
    first = winrates.stream_winrates(spark, landing, stats, root, files_per_trigger=1)
    assert first.winrates().count() > 0
    # More files arrive; the restarted stream continues from its checkpoint.
    for day in days[2:]:
        INC.day_rows(md, day).coalesce(1).write.mode("append").parquet(landing)
    again = winrates.stream_winrates(spark, landing, stats, root, files_per_trigger=1)
    assert as_multiset(spark_rows(again.winrates())) == _batch_answer(spark, folder)
    assert len(again.applied()) == len(days)
    counts = hourly.hourly_match_counts(spark, landing, root=str(tmp_path / "hourly"), files_per_trigger=1)
    assert as_multiset(spark_rows(counts)) == as_multiset(duckdb_rows(folder, hourly.HOURLY_MATCH_COUNTS_SQL))


def test_stream_of_lines_adds_no_row_for_a_repeat(spark, tmp_path):
    good = ('2300000001,2040000001,t,1767586073,3982,1546,704,63,33,112,167,0,10,0,2,0,1,1,,0,,,,,,,'
            '"{""0"":{""account_id"":1,""hero_id"":2,""player_slot"":0}}"')
    source = tmp_path / "lines"
    source.mkdir()
    (source / "a.txt").write_text(good + "\nheader,line\n", encoding="utf-8")
    (source / "b.txt").write_text(good + "\r\n" + good.replace("2300000001", "2300000002", 1) + "\n",
                                  encoding="utf-8")
    typed = lines.stream_match_lines(spark, str(source), str(tmp_path / "out"), files_per_trigger=1)
    assert sorted(r.match_id for r in typed.collect()) == [2300000001, 2300000002]
    quarantine = lines.stream_quarantine(spark, str(tmp_path / "out")).collect()
    assert [r.reason for r in quarantine] == ["field_count"]


def test_hourly_counts_stream_counts_each_match_once(spark, tmp_path):
    folder = _season(spark)
    md = tables.match_dump(spark, folder)
    landing = str(tmp_path / "landing")
    for day in INC.daily_batches(md):
        INC.day_rows(md, day).coalesce(1).write.mode("append").parquet(landing)
    counts = hourly.hourly_match_counts(spark, landing, root=str(tmp_path / "hourly"), files_per_trigger=1)
    assert as_multiset(spark_rows(counts)) == as_multiset(duckdb_rows(folder, hourly.HOURLY_MATCH_COUNTS_SQL))


def test_hourly_counts_emit_the_windows_that_each_batch_changes(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    first, later = START.replace(minute=0), START + 9 * 24 * hour
    landing, root = str(tmp_path / "landing"), str(tmp_path / "hourly")

    def arrive(*rows):
        folder = write_tables(spark, rows)
        tables.match_dump(spark, folder).coalesce(1).write.mode("append").parquet(landing)
        hourly.stream_hourly_counts(spark, landing, root)

    def emitted(epoch):
        rows = hourly.changed_counts(spark, root).where(F.col("epoch") == epoch)
        return sorted((r.hour, r.game_mode, r.matches) for r in rows.select(
            ((F.unix_seconds("window_start") - int(first.timestamp())) / 3600).cast("int").alias("hour"), "game_mode", "matches").collect())

    def match(match_id, hours, arrives=first, **over):
        return match_row(match_id, RADIANT + DIRE, ingested_at=arrives, start_time=int((first + hours * hour).timestamp()), **over)

    arrive(match(1, 0), match(1, 0), match(2, 0), match(3, 1))
    assert emitted(0) == [(0, 1, 2), (1, 1, 1)]
    # After a restart: a match in a new window, a late one in the first, and one that is dumped again.
    arrive(match(4, 2, game_mode=22), match(5, 0, arrives=later), match(3, 1, arrives=later, parse_status=2))
    assert emitted(1) == [(0, 1, 3), (2, 22, 1)]
    served = {(r.game_mode, r.matches) for r in hourly.served_counts(spark, root).collect()}
    assert served == {(1, 3), (1, 1), (22, 1)}


def test_hourly_counts_keep_their_state_in_a_bounded_number_of_partitions(spark, tmp_path):
    folder, root = _season(spark), tmp_path / "hourly"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        counts = hourly.hourly_match_counts(spark, tables.table_path(folder, "match_dump"), root=str(root))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for state in ("0", "1"):
        assert len([p for p in (root / "checkpoint" / "state" / state).iterdir() if p.name.isdigit()]) == 48
    assert as_multiset(spark_rows(counts)) == as_multiset(duckdb_rows(folder, hourly.HOURLY_MATCH_COUNTS_SQL))


def test_a_merge_reads_the_ranges_of_ids_that_it_touches(spark, tmp_path):
    """Eight batches, each of new matches and, twice, of a match that was dumped before."""
    hour, size = dt.timedelta(hours=1), 100
    batches, stats = [], []
    for k in range(8):
        match_id = 1000 + size * k
        batches.append([match_row(match_id, RADIANT + DIRE, "t", ingested_at=START + k * hour)])
        stats += team_stats(match_id, RADIANT, RADIANT_SLOTS) + team_stats(match_id, DIRE, DIRE_SLOTS)
    for k in (4, 7):
        batches[k].append(match_row(1000, RADIANT + DIRE, "f" if k == 4 else "t", ingested_at=START + k * hour))
    folder = write_tables(spark, [row for rows in batches for row in rows], stats)
    md = tables.match_dump(spark, folder)
    store = INC.WinrateStore(spark, str(tmp_path / "store"), tables.player_stats(spark, folder), bucket_ids=size)
    read = []
    committed = store._committed_batches

    def recorded(buckets=None):
        found = committed(buckets)
        if found is not None:
            read.append(found.count())
        return found

    store._committed_batches = recorded
    for k in range(8):
        at = F.lit((START + k * hour).isoformat()).cast("timestamp")
        assert store.merge(f"{k:03d}", md.where(F.col("ingested_at") == at))
        expected = FL.compute_position_winrates(spark, write_tables(
            spark, [row for rows in batches[:k + 1] for row in rows], stats)) if k in (4, 7) else None
        if expected:
            assert as_multiset(spark_rows(store.winrates())) == as_multiset(spark_rows(expected))
    # Only the two batches with the old match read anything: its record, ten ranked rows, and once those replaced.
    assert read == [0] * 3 + [11] + [0] * 2 + [11 + 21]
    changed = {(r.user_id, r.position): (r.games, r.wins) for r in store.changes("004").collect()}
    assert changed == {(a, p + 1): (5, 4 if team is RADIANT else 1) for team in (RADIANT, DIRE) for p, a in enumerate(team)}
    assert [len(INC._summed(n)) for n in (1, 2, 3, 8, 12)] == [1, 1, 2, 1, 2]
