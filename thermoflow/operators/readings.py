"""Parsing raw telemetry lines into typed readings, and setting bad lines aside.

A line is split into fields (quotes ignored, trailing empty fields dropped).
Fewer than 17 fields is a `short_record`.  Otherwise the reading takes the
date from field 0 (lenient, NULL kept), the device id from field 2 exactly as
written, coordinates from fields 3 and 4, current from 6, runtime from 7
(truncated), delta-T from 14 and the efficiency figure from 16; if any number
is unreadable the line is a `bad_number`.  Header lines fail that way too.
The reason is an ordinary column, so accepted and rejected rows come from one
pass and always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import schemas as S
from ..functions import field, field_count, parse_date, parse_measure, split_fields
from ..functions.numbers import truncate_toward_zero
from ..sources.history import csv_record

READING_NUMBERS = ["runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "lat", "lon"]


_TEXTS = {"_t_date": S.FIELD_RUN_DATE, "icdid": S.FIELD_ICDID, "_t_lat": S.FIELD_LAT, "_t_lon": S.FIELD_LON,
          "_t_cur": S.FIELD_CURRENT_USED, "_t_run": S.FIELD_RUNTIME, "_t_dt": S.FIELD_DELTAT, "_t_kw": S.FIELD_KW}


def parse_lines(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Add the parsed reading and a `reason` column (NULL when accepted).

    `keep` columns are carried through (default: all columns of `df`).  A NULL
    line counts as an empty line.  Each field is parsed once, in its own
    projection, so generated code stays small.
    """
    keep = list(df.columns) if keep is None else keep
    fields = split_fields(F.coalesce(F.col(line_col), F.lit("")))
    staged = df.select(*keep, fields.alias("_fields"))
    f = F.col("_fields")
    return _typed(staged.select(*keep, field_count(f).alias("_n_fields"),
                                *[field(f, i).alias(name) for name, i in _TEXTS.items()]), keep)


def parse_quoted(df: DataFrame, line_col: str, keep: list[str] | None = None) -> DataFrame:
    """Like `parse_lines`, but read `line_col` as a CSV record, minding quotes.

    In a line without any comma, tabs separate the fields.  Fields past the 17th are ignored;
    missing ones are unreadable numbers, so a short record is a `bad_number`.
    """
    keep = list(df.columns) if keep is None else keep
    record = F.when(F.col(line_col).contains(","), csv_record(F.col(line_col))).otherwise(csv_record(F.col(line_col), sep="\t"))
    staged = df.select(*keep, F.inline(F.array(record)))
    return _typed(staged.select(*keep, F.lit(S.MIN_FIELDS).alias("_n_fields"),
                                *[F.col(f"_c{i}").alias(name) for name, i in _TEXTS.items()]), keep)


def _typed(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Readings and reasons from the fields' texts."""
    values = texts.select(
        *keep, "_n_fields", "icdid",
        parse_date(F.col("_t_date")).alias("rundate"),
        parse_measure(F.col("_t_run")).alias("_runtime_value"),
        parse_measure(F.col("_t_cur")).alias("current_used"),
        parse_measure(F.col("_t_dt")).alias("deltat"),
        parse_measure(F.col("_t_kw")).alias("kw_dt_seer_by_dd_sqft"),
        parse_measure(F.col("_t_lat")).alias("lat"),
        parse_measure(F.col("_t_lon")).alias("lon"))
    typed = values.select(*keep, "_n_fields", "rundate", "icdid",
                          truncate_toward_zero(F.col("_runtime_value")).alias("runtime"),
                          "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "lat", "lon")
    any_null = F.lit(False)
    for c in READING_NUMBERS:
        any_null = any_null | F.col(c).isNull()
    reason = (F.when(F.col("_n_fields") < S.MIN_FIELDS, F.lit(S.SHORT_RECORD))
               .when(any_null, F.lit(S.BAD_NUMBER)))
    out = [c for c in typed.columns if c != "_n_fields"]
    # The one-row generator keeps the optimizer from copying the parse into
    # filters on `reason` below it, so every line is parsed exactly once.
    row = F.struct(*[F.col(c) for c in out], reason.alias("reason"))
    return typed.select(F.inline(F.array(row)))


def with_key_check(parsed: DataFrame) -> DataFrame:
    """Mark accepted readings without a usable key (empty device id or no date) as `missing_key`."""
    missing = F.col("reason").isNull() & (F.col("icdid").isNull() | (F.col("icdid") == "") | F.col("rundate").isNull())
    return parsed.withColumn("reason", F.when(missing, F.lit(S.MISSING_KEY)).otherwise(F.col("reason")))


def outcome_counts(parsed: DataFrame, outcomes: list[str], count_name: str) -> DataFrame:
    """Rows per outcome ('accepted' or a reason), one row per listed outcome, 0 when absent.

    The listed outcomes are a tiny fixed table joined after a global partial
    aggregation, so every outcome appears even when no row has it.
    """
    spark = parsed.sparkSession
    counted = (parsed.select(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
                     .groupBy("outcome").agg(F.count(F.lit(1)).alias(count_name)))
    wanted = spark.createDataFrame([(o, i) for i, o in enumerate(outcomes)], "outcome string, _pos int")
    return (F.broadcast(wanted).join(counted, "outcome", "left")
             .select("outcome", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))


def field_profile(lines: DataFrame, line_col: str = "line", minimum: int = S.MIN_FIELDS) -> DataFrame:
    """`(n_fields, accepted)` per line: the field count and whether it reaches `minimum`."""
    n = field_count(split_fields(F.col(line_col)))
    return lines.withColumn("n_fields", n).withColumn("accepted", F.col("n_fields") >= F.lit(minimum))


def enumerate_fields(lines: DataFrame, line_col: str = "line", minimum: int = S.MIN_FIELDS,
                     keep: list[str] | None = None) -> DataFrame:
    """One row per field `(pos, field)` of every line with at least `minimum` fields."""
    keep = ["line_no"] if keep is None else keep
    fields = split_fields(F.col(line_col))
    return (lines.select(*keep, fields.alias("_f"))
                 .where(F.size("_f") >= minimum)
                 .select(*keep, F.posexplode("_f").alias("pos", "field"))
                 .withColumn("pos", F.col("pos").cast("int")))
