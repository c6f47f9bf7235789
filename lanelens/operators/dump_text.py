"""Parse raw dump lines into typed match rows, with a quarantine of rejects.

A line is a match when, after dropping one trailing carriage return, it is
well-formed comma-separated text with double-quote quoting, has exactly 27
fields in the dump's column order, its match_id is a base-10 integer and
every other integer field is empty or an integer of its type.  Empty fields
are null.  The quoting is undone by Spark's own CSV parser (``from_csv``)
once the grammar check has passed, so every field keeps its exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanelens.functions import text as TX
from lanelens.schemas import MATCH_FIELDS

MATCH_FIELD_NAMES = tuple(n for n, _ in MATCH_FIELDS)
_RAW_DDL = ", ".join(f"`{n}` STRING" for n in MATCH_FIELD_NAMES)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _integer_ok(raw: Column, dtype: T.DataType, required: bool) -> Column:
    cast = raw.try_cast(dtype)
    good = TX.is_integer_text(raw) & cast.isNotNull()
    return good if required else (raw.isNull() | good)


def parse_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines -> (line, reason, typed 27 fields); reason is null for a match.

    ``line`` is the text after dropping one trailing carriage return.
    """
    line = TX.drop_trailing_cr(column)
    staged = lines.select(line.alias("line"))
    # The parser has a limit of columns, so it only gets lines that have a match's.
    fits = TX.csv_field_count("line") == len(MATCH_FIELDS)
    fields = F.from_csv(F.when(fits, F.col("line")), _RAW_DDL, _CSV_OPTIONS)
    checked = staged.select(
        "line",
        (TX.char_count("line", '"') % 2 == 0).alias("balanced"),
        TX.csv_well_formed("line").alias("well_formed"),
        TX.csv_field_count("line").alias("n_fields"),
        fields.alias("raw"))
    raw = {n: F.nullif(F.col(f"raw.{n}"), F.lit("")) for n in MATCH_FIELD_NAMES}
    int_checks = [
        _integer_ok(raw[n], t, required=(n == "match_id"))
        for n, t in MATCH_FIELDS if not isinstance(t, T.StringType)
    ]
    ints_ok = int_checks[0]
    for c in int_checks[1:]:
        ints_ok = ints_ok & c
    reason = (F.when(F.length("line") == 0, F.lit("empty"))
               .when(~F.col("balanced") | ~F.col("well_formed"), F.lit("malformed_quoting"))
               .when(F.col("n_fields") != len(MATCH_FIELDS), F.lit("field_count"))
               .when(~_integer_ok(raw["match_id"], T.LongType(), True), F.lit("bad_match_id"))
               .when(~ints_ok, F.lit("bad_integer")))
    typed = [(raw[n] if isinstance(t, T.StringType) else raw[n].try_cast(t)).alias(n)
             for n, t in MATCH_FIELDS]
    # The rejection reason and typed fields come from a one-element generator:
    # filters on them stay above it, so the optimizer cannot copy the parse
    # and its 27 checks into a pushed-down filter and evaluate them twice.
    return checked.select("line", F.inline(F.array(F.struct(reason.alias("reason"), *typed))))


PARSED_SCHEMA = T.StructType(
    [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
    + [T.StructField(n, t) for n, t in MATCH_FIELDS]
    + [T.StructField("outcome", T.StringType())])


def write_parsed(parsed: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write typed matches and rejected lines in one pass, partitioned by outcome.

    ``target/outcome=matches`` holds the typed rows, ``target/outcome=quarantine``
    the rejected lines with their reason.  The raw text is kept only for
    rejected lines.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("matches")).otherwise(F.lit("quarantine"))
    line = F.when(F.col("reason").isNotNull(), F.col("line"))
    (parsed.select(line.alias("line"), "reason", *MATCH_FIELD_NAMES, outcome.alias("outcome"))
     .write.mode(mode).partitionBy("outcome").parquet(target))


def read_parsed(spark, target: str, extra: T.StructType | None = None) -> DataFrame:
    schema = PARSED_SCHEMA if extra is None else T.StructType(PARSED_SCHEMA.fields + extra.fields)
    return spark.read.schema(schema).parquet(target)


def read_matches(spark, target: str, extra: T.StructType | None = None) -> DataFrame:
    """The typed match table written by ``write_parsed`` (27 match columns)."""
    return read_parsed(spark, target, extra).where(F.col("outcome") == "matches").select(*MATCH_FIELD_NAMES)


def read_quarantine(spark, target: str, extra: T.StructType | None = None) -> DataFrame:
    """The rejected lines written by ``write_parsed``: line and reason."""
    return read_parsed(spark, target, extra).where(F.col("outcome") == "quarantine").select("line", "reason")


def matches_from_lines(parsed: DataFrame) -> DataFrame:
    """Typed match rows of the lines that parsed."""
    return parsed.where(F.col("reason").isNull()).select(*MATCH_FIELD_NAMES)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")


def distinct_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Distinct lines after dropping one trailing carriage return.

    Repeated lines collapse map-side before the shuffle.
    """
    return lines.select(TX.drop_trailing_cr(column).alias(column)).distinct()


def filter_field_count(lines: DataFrame, pieces: int = 56) -> DataFrame:
    """Lines that give exactly ``pieces`` pieces when cut at every comma."""
    return lines.where(TX.char_count("value", ",") == pieces - 1).select("value")


def split_fields(lines: DataFrame) -> DataFrame:
    """Pieces 0, 2, 12 and 16 of lines with at least 17 comma pieces."""
    p = TX.comma_pieces("value")
    return (lines.select(p.alias("p")).where(F.size("p") >= 17)
            .select(*[F.col("p")[i].alias(f"f{i}") for i in (0, 2, 12, 16)]))


def slice_join_fields(lines: DataFrame) -> DataFrame:
    """For 56-piece lines: piece 0 and pieces 26-55 joined back with commas."""
    p = TX.comma_pieces("value")
    return (lines.select(p.alias("p")).where(F.size("p") == 56)
            .select(F.col("p")[0].alias("f0"),
                    F.array_join(F.slice("p", 27, 30), ",").alias("roster_text")))


def unquote_json(sliced: DataFrame) -> DataFrame:
    return sliced.select("f0", TX.unquote_csv_text("roster_text").alias("pgroup_json"))
