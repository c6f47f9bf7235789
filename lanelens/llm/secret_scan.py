"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Two character models say how likely each character follows another: one for
random strings, one for ordinary identifiers.  A string whose log-likelihood
ratio between the two is high enough is reported as ``random``.  The models
are counted from labelled samples made from the documents themselves: hex,
base64 and plain alphanumeric forms of the texts' digests are random by
construction, while their words, joined and numbered as programmers do, are
ordinary.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm.frames import documents

#: Documents from which the character models are counted, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 500
#: Log-likelihood ratio from which a string is reported.
RANDOM_FROM = 12.0

#: kind, pattern, group that must have a least length, that length.  The look-ahead only saves time.
PATTERNS = (
    ("assign", r"""(?=[PSTApsta])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)
#: Whole runs of at least 16 characters, not all of them signs; scored by the character models.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*+[A-Za-z0-9])[A-Za-z0-9+/_=-]{16,}+"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """array of (start, kind, end, value) of the pattern's matches, in code points.

    What stands between the matches gives their places.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    steps = F.arrays_zip(between.alias("gap"), matches.alias("found"), values.alias("value"))
    walked = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end"),
                x["value"].alias("value"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(value, random): sample strings made from ``docs``, labelled by how they were made."""
    text = F.coalesce("text", F.lit(""))
    base64 = F.base64(F.unhex("digest"))
    random = F.array("digest", base64, F.translate(base64, "+/=", ""), F.upper(F.translate(base64, "+/=", "")))
    joints = F.lit(["_", "-", "=", "/", ""])
    # Columns of their own, so that no lambda below finds a text's words again for each word.
    parts = docs.select(F.sha2(text, 512).alias("digest"), (F.length(text) % 1000).cast("string").alias("number"),
                        F.regexp_extract_all(text, F.lit(r"\b[A-Za-z]{2,20}\b"), F.lit(0)).alias("words"))
    joined = F.transform("words", lambda w, i: F.concat(
        w, F.get(joints, i % 5), F.coalesce(F.get("words", i + 1), F.lit("")),
        F.when(i % 3 == 0, F.col("number")).otherwise("")))
    return parts.select(F.explode(F.concat(
        F.transform(random, lambda v: F.struct(v.alias("value"), F.lit(True).alias("random"))),
        F.transform(joined, lambda v: F.struct(v.alias("value"), F.lit(False).alias("random")))))).select("col.*")


def _codes(value: Column) -> Column:
    return F.filter(F.transform(F.split(value, ""), F.ascii), lambda c: c.between(1, 127))


def fit_character_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each character after another, at 128 * first + second.

    ``samples`` has ``value`` and ``random``.  Only the counts of character
    pairs, 2 * 128 * 128 at most, reach the driver.  Every pair counts half
    an occurrence more than seen, so an empty sample gives ratios of 0.
    """
    codes = samples.select("random", _codes(F.col("value")).alias("codes"))
    pairs = codes.select("random", F.explode(F.transform(
        F.slice("codes", 2, F.greatest(F.size("codes") - 1, F.lit(0))),
        lambda c, i: F.get(F.col("codes"), i) * 128 + c)).alias("pair"))
    seen: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():
        seen[random][pair] = n
    # Characters outside the candidates' alphabet never occur, so 66 can follow each.
    after = {k: [0.0] * 128 for k in seen}
    for k, counts in seen.items():
        for pair, n in counts.items():
            after[k][pair // 128] += n
    chance = lambda k, pair: (seen[k].get(pair, 0) + 0.5) / (after[k][pair // 128] + 33)
    return [round(math.log(chance(True, p) / chance(False, p)), 3) for p in range(128 * 128)]


def random_score(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of all adjacent characters of ``value``.

    A character repeated more than twice counts as twice, so that drawn lines
    and fillers do not add up to a random string.
    """
    table = F.lit(np.asarray(ratios, float))
    return F.aggregate(
        _codes(F.regexp_replace(value, r"(.)\1{2,}", "$1$1")), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.when(
            acc["last"] >= 0, F.get(table, acc["last"] * 128 + c)).otherwise(0.0)).alias("sum")),
        lambda acc: acc["sum"])


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = RANDOM_FROM) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind, end, value), sorted; end is exclusive.

    Kinds 0 to 2 are those of PATTERNS, 3 is a random-looking string that no
    pattern covers.  A null or empty text has none.  A column called
    ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(*[_spans(text, kind, pattern, group, least)
                       for kind, (_, pattern, group, least) in enumerate(PATTERNS)])
    found = docs.withColumn("secrets", F.array_sort(fixed))
    free = lambda c: ~F.exists("secrets", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    extra = F.filter(_spans(text, len(PATTERNS), CANDIDATE, 0, 16),
                     lambda c: free(c) & (random_score(c["value"], ratios) >= threshold))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", extra)))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: matches of each pattern, a digest of their places, and the places of all secrets."""
    docs = documents(spark, folder)
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = docs.join(F.broadcast(picked), "doc_id", "left_semi")
    names = F.array(*[F.lit(kind) for kind, *_ in PATTERNS], F.lit("random"))
    place = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    fixed = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    of_kind = lambda k: F.filter("secrets", lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{kind}") for k, (kind, *_) in enumerate(PATTERNS)]
    return find_secrets(docs.select("doc_id", "text"), fit_character_ratios(labelled_strings(sample))).select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform(fixed, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"))
