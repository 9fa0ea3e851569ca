"""The flagship ingest: topic records to a keyed table of typed, located readings.

Shared by the batch jobs and the micro-batches of the streaming jobs:

1. parse each record's value (a NULL value is an empty line) and give every
   record an outcome: accepted, `short_record`, `bad_number` or `missing_key`;
2. reduce the accepted readings to the newest per (icdid, rundate), by topic
   partition and offset;
3. look up the nearest place of the surviving readings only (the address
   depends on the reading's own coordinates, so locating after the reduction
   gives the same table while locating far fewer rows);
4. merge into the keyed table, where the highest order per key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import schemas as S
from ..operators.geocode import PlaceIndex
from ..operators.readings import parse_lines, with_key_check
from ..operators.upsert import latest_per_key
from ..sources.keyed_table import KeyedTable

STORED_COLUMNS = [f.name for f in S.STORED_READINGS.fields]
INGEST_OUTCOMES = ["accepted", S.SHORT_RECORD, S.BAD_NUMBER, S.MISSING_KEY]


def parse_records(records: DataFrame, check_key: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records `(partition, offset, value, ...)` parsed, with `reason` NULL when accepted.

    With `check_key` a reading without a device id or date is a `missing_key`
    reject, as the upsert needs; without it such readings stay accepted.  `keep` names
    further columns of the records to carry along.
    """
    staged = records.select("partition", "offset", "value", *keep)
    parsed = parse_lines(staged, line_col="value")
    return with_key_check(parsed) if check_key else parsed


def readings_of(parsed: DataFrame) -> DataFrame:
    """Accepted readings with their record position."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "value")


def parsed_readings(parsed: DataFrame) -> DataFrame:
    """Accepted readings with the columns a stateless parse delivers."""
    return readings_of(parsed).select(*S.PARSED_READINGS.names)


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected records: partition, offset, value and the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def distinct_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected records, one per (partition, offset) however often it was delivered."""
    return rejects_of(parsed).dropDuplicates(["partition", "offset"])


def locate_batch(readings: DataFrame, places: PlaceIndex | None, region: bool = False) -> DataFrame:
    """Newest reading per key of a batch of accepted readings, located, in the stored schema.

    With `region`, the column `region` follows.
    """
    newest = latest_per_key(
        readings.select(*S.READING_KEY, "runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "lat", "lon",
                        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")),
        S.READING_KEY, S.TOPIC_ORDER)
    if places is None:
        located = newest.withColumn("state", F.lit(None).cast("string"))
    else:
        located = places.nearest(newest, region=region)
    return located.select(*STORED_COLUMNS, *(["region"] if region else []))


def ingest_records(records: DataFrame, table: KeyedTable, places: PlaceIndex | None, out: str) -> None:
    """Ingest a batch of topic records into `table` and write its rejects to `<out>/rejects`.

    The records are parsed once, into `<out>/parsed` with a folder per outcome; the
    rejects and the upsert each read their folders there.
    """
    spark = records.sparkSession
    parsed = parse_records(records)
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    (parsed.select(*[c for c in parsed.columns if c != "value"], value, outcome)
           .write.mode("errorifexists").partitionBy("outcome").parquet(f"{out}/parsed"))
    layout = parsed.schema.add("outcome", "string")
    stored = spark.read.schema(layout).parquet(f"{out}/parsed")
    (distinct_rejects(stored.where(F.col("outcome") != "accepted"))
        .write.mode("errorifexists").parquet(f"{out}/rejects"))
    table.upsert(locate_batch(readings_of(stored.where(F.col("outcome") == "accepted")), places))
