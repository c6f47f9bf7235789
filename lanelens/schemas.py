"""Fixed names, constants and declared schemas of the game data."""

from __future__ import annotations

from pyspark.sql import types as T

# Account id the game uses for players who hide their identity.  It can hold
# several seats of one match, so (match_id, account_id) is not a key.
ANONYMOUS_ACCOUNT = 4294967295

# Roster slot keys: 0-4 play for radiant ('r'), 128-132 for dire ('d').
RADIANT_SLOTS = (0, 1, 2, 3, 4)
DIRE_SLOTS = (128, 129, 130, 131, 132)
ROSTER_SLOTS = RADIANT_SLOTS + DIRE_SLOTS

# Weights of the performance score, in the order of the statistics they
# multiply: kills, deaths, assists, gold per minute, experience per minute.
# Deaths raise the score; position 1 is the lowest score of a team.
SCORE_WEIGHTS = (
    ("kills", 3),
    ("deaths", 5),
    ("assists", 1),
    ("gold_per_min", 3),
    ("xp_per_min", 5),
)
STAT_COLUMNS = tuple(name for name, _ in SCORE_WEIGHTS)

TEAM_SIZE = 5

# The 27 columns of a match record, in dump order.
MATCH_FIELDS = (
    ("match_id", T.LongType()),
    ("match_seq_num", T.LongType()),
    ("radiant_win", T.StringType()),
    ("start_time", T.LongType()),
    ("duration", T.IntegerType()),
    ("tower_status_radiant", T.IntegerType()),
    ("tower_status_dire", T.IntegerType()),
    ("barracks_status_radiant", T.IntegerType()),
    ("barracks_status_dire", T.IntegerType()),
    ("cluster", T.IntegerType()),
    ("first_blood_time", T.IntegerType()),
    ("lobby_type", T.IntegerType()),
    ("human_players", T.IntegerType()),
    ("leagueid", T.IntegerType()),
    ("positive_votes", T.IntegerType()),
    ("negative_votes", T.IntegerType()),
    ("game_mode", T.IntegerType()),
    ("engine", T.IntegerType()),
    ("picks_bans", T.StringType()),
    ("parse_status", T.IntegerType()),
    ("chat", T.StringType()),
    ("objectives", T.StringType()),
    ("radiant_gold_adv", T.StringType()),
    ("radiant_xp_adv", T.StringType()),
    ("teamfights", T.StringType()),
    ("version", T.StringType()),
    ("pgroup", T.StringType()),
)
MATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MATCH_FIELDS])
# A row of the typed match dump: the 27 columns and when the row was loaded.
MATCH_ROW_SCHEMA = T.StructType(MATCH_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType(), True)])

SECONDS_PER_DAY = 86400

# The 56 columns of the player statistics dump, in dump order.
_PLAYER_INT_COLUMNS = (
    "player_slot", "hero_id", "item_0", "item_1", "item_2", "item_3", "item_4",
    "item_5", "kills", "deaths", "assists", "leaver_status", "gold", "last_hits",
    "denies", "gold_per_min", "xp_per_min", "gold_spent", "hero_damage",
    "tower_damage", "hero_healing", "level",
)
_PLAYER_TEXT_COLUMNS = (
    "additional_units", "stuns", "max_hero_hit", "times", "gold_t", "lh_t", "xp_t",
    "obs_log", "sen_log", "purchase_log", "kills_log", "buyback_log", "lane_pos",
    "obs", "sen", "actions", "pings", "purchase", "gold_reasons", "xp_reasons",
    "killed", "item_uses", "ability_uses", "hero_hits", "damage", "damage_taken",
    "damage_inflictor", "runes", "killed_by", "kill_streaks", "multi_kills",
    "life_state",
)
PLAYER_FIELDS = (
    (("match_id", T.LongType()), ("account_id", T.LongType()))
    + tuple((n, T.IntegerType()) for n in _PLAYER_INT_COLUMNS)
    + tuple((n, T.StringType()) for n in _PLAYER_TEXT_COLUMNS)
)
PLAYER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PLAYER_FIELDS])

# One roster entry of the pgroup JSON document.
SEAT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("hero_id", T.IntegerType()),
    T.StructField("player_slot", T.IntegerType()),
])

# pgroup read as a record with one field per fixed slot.  Field access is
# order-free, ignores extra keys and never fails on repeated keys.  Text that
# is not a JSON object lands in the corrupt-record field instead of yielding
# a partially filled record.
PGROUP_CORRUPT_FIELD = "_corrupt_pgroup"
PGROUP_SCHEMA = T.StructType(
    [T.StructField(str(s), SEAT_SCHEMA) for s in ROSTER_SLOTS]
    + [T.StructField(PGROUP_CORRUPT_FIELD, T.StringType())])

# The table served to users: one row per (user, position).
POSITIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("winrate", T.DoubleType()),
])
