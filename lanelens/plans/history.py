"""What was known at an earlier time: a player's record before a match, and the answer to a lookup when it was asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.functions.text import account_ref
from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.operators.matches import FULL_LOBBY, RANKED_MODE, full_lobby, ranked_mode
from lanelens.plans import flagship as FL
from lanelens.schemas import ANONYMOUS_ACCOUNT, SECONDS_PER_DAY, TEAM_SIZE
from lanelens.session import materialize, run_folder
from lanelens.sources import tables


def form(seats: DataFrame) -> DataFrame:
    """Each seat with its account's record over other matches that had ended when this one began.

    ``seats`` are roster seats with start_time and duration.  Every match
    gives an account two moments: at its end it adds to the record, at its
    start the record is read.  An account's matches are put in order in one
    task; one player can't play more than some ten thousand.  The anonymous
    account, which is many players, is left out.
    """
    played = (seats.where(F.col("account_id") != ANONYMOUS_ACCOUNT)
              .withColumn("ended_at", F.col("start_time") + F.col("duration"))
              .groupBy("match_id", "account_id", "start_time", "ended_at")
              .agg(F.collect_list(F.struct("player_slot", "hero_id", "win")).alias("own"))
              .withColumn("ended_before", F.lag("ended_at").over(Window.partitionBy("account_id").orderBy("ended_at", "match_id"))))
    ended = F.struct("ended_at", "match_id", "ended_before")
    moments = F.array(F.struct(F.col("ended_at").alias("at"), F.lit(1).alias("adds"), ended.alias("ended")),
                      F.struct(F.col("start_time").alias("at"), F.lit(0).alias("adds"), F.lit(None).alias("ended")))
    rows = (played.select("match_id", "account_id", "start_time", "ended_at", "own", F.inline(moments))
            .select("*", F.inline("own")))
    # Ranges take in all rows of the same moment: a match that ends as this one starts counts.
    account = Window.partitionBy("account_id").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    hero = Window.partitionBy("account_id", "hero_id").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    won = F.col("adds") * F.col("win").cast("int")
    known = (rows.withColumn("earlier_games", F.sum("adds").over(account)).withColumn("earlier_wins", F.sum(won).over(account))
             .withColumn("latest", F.max("ended").over(account))
             .withColumn("hero_games", F.sum("adds").over(hero)).withColumn("hero_wins", F.sum(won).over(hero))
             .where("adds = 0"))
    # A match without any length has ended when it starts, but is no earlier match of its own.
    own = F.filter("own", lambda s: F.col("ended_at") <= F.col("start_time"))
    own_hero = F.filter(own, lambda s: s.hero_id == F.col("hero_id"))
    wins = lambda seats: F.size(F.filter(seats, lambda s: s.win))
    on_hero = lambda count: F.when(F.col("hero_id").isNull(), F.lit(0)).otherwise(count).cast("bigint")
    rested_from = F.when(F.col("latest.match_id") == F.col("match_id"), F.col("latest.ended_before")).otherwise(F.col("latest.ended_at"))
    return known.select(
        "match_id", "player_slot", "account_id", "win",
        (F.col("earlier_games") - F.size(own)).alias("earlier_games"), (F.col("earlier_wins") - wins(own)).alias("earlier_wins"),
        on_hero(F.col("hero_games") - F.size(own_hero)).alias("hero_games"),
        on_hero(F.col("hero_wins") - wins(own_hero)).alias("hero_wins"),
        (F.col("start_time") - rested_from).alias("rest_seconds"))


def player_form_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every named seat with its player's record as it stood before the match began."""
    times = ("start_time", "duration")
    return form(R.roster_seats(R.ranked_matches(tables.match_dump(spark, folder), times), times))


def rank_changes(match_dump: DataFrame, player_stats: DataFrame) -> DataFrame:
    """(account_id, position, at, games, wins): what each arrival of a match record changed in the win rates.

    A record counts from its ``ingested_at`` until a later one of its match arrives.
    """
    counts = (F.col("human_players") == FULL_LOBBY) & (F.col("game_mode") == RANKED_MODE)
    keep = ("radiant_win", "human_players", "game_mode")
    compact = R.with_compact_roster(match_dump.withColumn("pgroup", F.when(counts, F.col("pgroup"))), ("match_id", "ingested_at", *keep))
    records = (compact.groupBy("match_id", "ingested_at").agg(F.max(F.struct(*keep, "roster")).alias("r"))
               .select("match_id", "ingested_at", "r.*")
               .withColumn("replaced_at", F.lead("ingested_at").over(Window.partitionBy("match_id").orderBy("ingested_at"))))
    span = ("ingested_at", "replaced_at")
    roster = R.roster_seats(ranked_mode(full_lobby(records)), span).select(*span, *R.ROSTER_COLUMNS).distinct()
    team = (*span, *TM.TEAM)
    pairs = roster.join(TM.collapsed_stats(player_stats), ["match_id", "account_id"])
    ranked = TM.rank_teams(TM.complete_pairs(pairs, team=team), team=team)
    won = F.col("win").cast("int")
    changes = F.array(F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("games"), won.alias("wins")),
                      F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("games"), (-won).alias("wins")))
    return (ranked.select("account_id", "position", F.inline(changes)).where("at IS NOT NULL")
            .groupBy("account_id", "position", "at").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")))


def answers_then_and_now(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Win rates by position for each (request_id, account_id, at): by the changes until then, and by all.

    Changes are summed by day and, within the day of a request, in order, so
    an account with very many games or requests is spread over its days.
    """
    asked = requests.select("account_id", F.explode(F.sequence(F.lit(1), F.lit(TEAM_SIZE))).alias("position"), "at",
                            F.lit(0).cast("bigint").alias("games"), F.lit(0).cast("bigint").alias("wins"), "request_id")
    rows = (asked.unionByName(changes, allowMissingColumns=True)
            .withColumn("day", F.floor(F.unix_seconds("at") / SECONDS_PER_DAY)))
    key = ["account_id", "position"]
    whole = Window.partitionBy(*key)
    days_before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "day").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")).select(
        *key, "day", *[F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(f"{c}_before") for c in ("games", "wins")],
        *[F.sum(c).over(whole).alias(f"{c}_now") for c in ("games", "wins")])
    same_day = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    that_day = rows.select("request_id", *key, "day", *[F.sum(c).over(same_day).alias(f"{c}_that_day") for c in ("games", "wins")])
    return (that_day.where("request_id IS NOT NULL").join(days, [*key, "day"])
            .select("request_id", *key, (F.col("games_before") + F.col("games_that_day")).alias("games_then"),
                    (F.col("wins_before") + F.col("wins_that_day")).alias("wins_then"), "games_now", "wins_now")
            .where("games_then > 0 OR games_now > 0")
            .select("request_id", *key, "games_then", F.try_divide("wins_then", "games_then").alias("winrate_then"),
                    "games_now", F.try_divide("wins_now", "games_now").alias("winrate_now")))


def lookup_answer_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For each logged lookup, the win rates known when it was asked beside those known now."""
    requests = (tables.winrate_requests(spark, folder)
                .select("request_id", account_ref("user_ref").alias("account_id"), F.col("requested_at").alias("at"))
                .where("account_id IS NOT NULL"))
    changes = rank_changes(tables.match_dump(spark, folder), tables.player_stats(spark, folder))
    return answers_then_and_now(requests, materialize(changes, run_folder(spark, "rank_changes")))


PLAYER_FORM_FEATURES_SQL = f"""
WITH {FL.RANKED_ROWS_SQL_CTE},
times AS (SELECT match_id, max_by(start_time, ingested_at) AS start_time,
                 max_by(start_time + duration, ingested_at) AS ended_at FROM match_dump GROUP BY match_id),
played AS (SELECT * FROM seats JOIN times USING (match_id) WHERE account_id <> {ANONYMOUS_ACCOUNT})
SELECT s.match_id, s.player_slot, s.account_id, s.win, count(e.match_id) AS earlier_games, count(*) FILTER (e.win) AS earlier_wins,
       count(*) FILTER (e.hero_id = s.hero_id) AS hero_games, count(*) FILTER (e.hero_id = s.hero_id AND e.win) AS hero_wins,
       any_value(s.start_time) - max(e.ended_at) AS rest_seconds
FROM played s LEFT JOIN played e ON e.account_id = s.account_id AND e.match_id <> s.match_id AND e.ended_at <= s.start_time
GROUP BY s.match_id, s.player_slot, s.account_id, s.win
"""
