"""The weighted performance score that orders a team into positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanelens.schemas import SCORE_WEIGHTS


def weighted_score(weights=SCORE_WEIGHTS) -> Column:
    """sum(weight * statistic) as BIGINT; null when any statistic is null."""
    terms = [F.col(name).cast("bigint") * F.lit(w).cast("bigint") for name, w in weights]
    return reduce(lambda a, b: a + b, terms)


def stats_present(weights=SCORE_WEIGHTS) -> Column:
    return reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name, _ in weights])
