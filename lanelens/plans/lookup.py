"""Answer logged win-rate requests from the served positions table.

A request names an account when its typed text, trimmed of spaces and tabs,
is an optional minus sign and ASCII digits.  Requests are joined with the
served table as data: request text is never spliced into query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.text import account_ref
from lanelens.plans.flagship import RANKED_ROWS_SQL_CTE, position_winrates
from lanelens.sources import served as SV
from lanelens.sources import tables


def answer_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """(request_id, account_id, position, winrate) per request and served position.

    Ordered by request, then position.  A hot account (many requests for
    one id) is a skewed join key that adaptive execution splits.
    """
    named = (requests.select("request_id", account_ref("user_ref").alias("account_id"))
             .where(F.col("account_id").isNotNull()))
    rates = served.select(F.col("user_id").alias("account_id"), "position", "winrate")
    return (named.join(rates, "account_id", "inner")
            .select("request_id", "account_id", "position", "winrate")
            .orderBy("request_id", "position"))


def player_winrate_lookup(spark: SparkSession, folder: str, served_path: str | None = None) -> DataFrame:
    """Answer every logged request; publishes the flagship first unless given a served table."""
    if served_path is None:
        served = SV.to_served(position_winrates(spark, folder))
    else:
        served = SV.read_served(spark, served_path)
    return answer_requests(tables.winrate_requests(spark, folder), served)


PLAYER_WINRATE_LOOKUP_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
rates AS (SELECT account_id, position, CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
          FROM ranked GROUP BY ALL),
req AS (SELECT request_id, regexp_replace(user_ref, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM winrate_requests),
named AS (SELECT request_id, TRY_CAST(t AS BIGINT) AS account_id FROM req
          WHERE regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)
SELECT n.request_id, n.account_id, CAST(r.position AS INTEGER) AS position, r.winrate
FROM named n JOIN rates r ON r.account_id = n.account_id
"""
