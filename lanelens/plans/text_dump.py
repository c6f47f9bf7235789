"""Jobs over the raw text dump: ingest, legacy width test, field cutting.

The raw dump is a table of text lines (``match_lines``) or a text file read
with ``lanelens.sources.text.scan_text_lines``.  Ingest parses each line
into the 27 typed match columns and quarantines every other line with the
reason it was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.operators import dump_text as DT
from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.operators import winrates as W
from lanelens.operators.matches import full_lobby, ranked_mode
from lanelens.plans.flagship import RANKED_FROM_CURRENT_SQL_CTE, WINRATE_COLUMNS
from lanelens.session import run_folder
from lanelens.sources import tables
from lanelens.sources.text import scan_player_stats, scan_text_lines


def parsed_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return DT.parse_lines(DT.distinct_lines(tables.match_lines(spark, folder)))


def ingest_lines(lines: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Parse distinct lines into ``target``: typed rows and a quarantine.

    One write produces both, partitioned by outcome (see
    ``dump_text.write_parsed``).  Returns the typed match table as written.
    """
    DT.write_parsed(DT.parse_lines(DT.distinct_lines(lines)), target, mode)
    return DT.read_matches(lines.sparkSession, target)


def ingest_match_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed match rows of the distinct lines of the text dump (quarantine beside)."""
    return ingest_lines(tables.match_lines(spark, folder), target or run_folder(spark, "ingest"))


def scan_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed match rows of every match line, repeated lines kept."""
    return DT.matches_from_lines(DT.parse_lines(tables.match_lines(spark, folder)))


def text_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the distinct match lines (no quarantine written)."""
    return DT.matches_from_lines(parsed_distinct_lines(spark, folder))


def winrates_from_lines(lines: DataFrame, player_stats: DataFrame, target: str | None = None) -> DataFrame:
    """The flagship computed from match lines.

    The lines are ingested first (typed matches and the quarantine of
    rejected lines are written under ``target``), then every distinct match
    line counts as a match record: the text carries no ingestion time to
    pick a latest record per match.
    """
    typed = ingest_lines(lines, target or run_folder(lines.sparkSession, "text_positions"))
    matches = ranked_mode(full_lobby(typed)).select("match_id", "radiant_win", "pgroup")
    roster = R.distinct_roster(R.roster_seats(matches))
    return W.position_winrates(TM.ranked_rows(roster, player_stats)).select(*WINRATE_COLUMNS)


def position_winrates_from_text(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """``winrates_from_lines`` of the table of match lines and the statistics table."""
    return winrates_from_lines(tables.match_lines(spark, folder), tables.player_stats(spark, folder), target)


def position_winrates_from_dumps(spark: SparkSession, matches_path: str, players_path: str,
                                 target: str | None = None) -> DataFrame:
    """``winrates_from_lines`` of two text dumps: match lines and the 56-column statistics."""
    return winrates_from_lines(
        scan_text_lines(spark, matches_path), scan_player_stats(spark, players_path), target)


def filter_field_count(spark: SparkSession, folder: str) -> DataFrame:
    return DT.filter_field_count(tables.match_lines(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    return DT.split_fields(tables.match_lines(spark, folder))


def slice_join_fields(spark: SparkSession, folder: str) -> DataFrame:
    return DT.slice_join_fields(tables.match_lines(spark, folder))


def unquote_json(spark: SparkSession, folder: str) -> DataFrame:
    return DT.unquote_json(slice_join_fields(spark, folder))


# Reference SQL (DuckDB).  PARSED_LINES_SQL_CTE parses every line with RE2
# regular expressions: a full-match grammar test, then field extraction.
_FIELD_RE = '("(?:[^"]|"")*"|[^,"]*)'
_INT_COLUMNS = [
    ("match_seq_num", "BIGINT"), ("start_time", "BIGINT"), ("duration", "INTEGER"),
    ("tower_status_radiant", "INTEGER"), ("tower_status_dire", "INTEGER"),
    ("barracks_status_radiant", "INTEGER"), ("barracks_status_dire", "INTEGER"),
    ("cluster", "INTEGER"), ("first_blood_time", "INTEGER"), ("lobby_type", "INTEGER"),
    ("human_players", "INTEGER"), ("leagueid", "INTEGER"), ("positive_votes", "INTEGER"),
    ("negative_votes", "INTEGER"), ("game_mode", "INTEGER"), ("engine", "INTEGER"),
    ("parse_status", "INTEGER"),
]
_POSITIONS = {n: i + 1 for i, n in enumerate(DT.MATCH_FIELD_NAMES)}


def _field(name: str) -> str:
    return f"f[{_POSITIONS[name]}]"


def _typed_select() -> str:
    ints = dict(_INT_COLUMNS)
    cols = []
    for n in DT.MATCH_FIELD_NAMES:
        if n == "match_id":
            cols.append(f"CAST({_field(n)} AS BIGINT) AS match_id")
        elif n in ints:
            cols.append(f"TRY_CAST({_field(n)} AS {ints[n]}) AS {n}")
        else:
            cols.append(f"{_field(n)} AS {n}")
    return ", ".join(cols)


def _int_checks() -> str:
    checks = [f"regexp_full_match(coalesce({_field('match_id')}, ''), '-?[0-9]+') "
              f"AND TRY_CAST({_field('match_id')} AS BIGINT) IS NOT NULL"]
    for n, t in _INT_COLUMNS:
        f = _field(n)
        checks.append(f"({f} IS NULL OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL))")
    return "\n      AND ".join(checks)


PARSED_LINES_SQL_CTE = f"""
stripped AS (
  SELECT CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS line FROM match_lines
),
cut AS (
  SELECT line,
         list_transform(regexp_extract_all(line, '(?:^|,){_FIELD_RE}', 1),
                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM stripped
  WHERE regexp_full_match(line, '{_FIELD_RE}(,{_FIELD_RE})*') AND length(line) > 0
),
parsed_line AS (
  SELECT line, {_typed_select()}
  FROM cut
  WHERE len(f) = 27
      AND {_int_checks()}
)"""

SCAN_MATCHES_SQL = f"""
WITH {PARSED_LINES_SQL_CTE}
SELECT * EXCLUDE (line) FROM parsed_line
"""

INGEST_MATCH_LINES_SQL = f"""
WITH {PARSED_LINES_SQL_CTE}
SELECT DISTINCT * EXCLUDE (line) FROM parsed_line
"""

POSITION_WINRATES_FROM_TEXT_SQL = f"""
WITH {PARSED_LINES_SQL_CTE},
current_match AS (SELECT DISTINCT * EXCLUDE (line) FROM parsed_line),{RANKED_FROM_CURRENT_SQL_CTE}
SELECT account_id, position, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(win) AS BIGINT) AS wins,
       CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
FROM ranked GROUP BY account_id, position
"""

FILTER_FIELD_COUNT_SQL = """
SELECT value FROM match_lines WHERE length(value) - length(replace(value, ',', '')) = 55
"""

SPLIT_FIELDS_SQL = """
SELECT p[1] AS f0, p[3] AS f2, p[13] AS f12, p[17] AS f16
FROM (SELECT string_split(value, ',') AS p FROM match_lines) WHERE len(p) >= 17
"""

SLICE_JOIN_FIELDS_SQL = """
SELECT p[1] AS f0, array_to_string(p[27:56], ',') AS roster_text
FROM (SELECT string_split(value, ',') AS p FROM match_lines) WHERE len(p) = 56
"""

UNQUOTE_JSON_SQL = """
SELECT f0, CASE WHEN length(r) >= 2 THEN r[2:-2] ELSE '' END AS pgroup_json
FROM (SELECT p[1] AS f0, replace(array_to_string(p[27:56], ','), '""', '"') AS r
      FROM (SELECT string_split(value, ',') AS p FROM match_lines) WHERE len(p) = 56)
"""
