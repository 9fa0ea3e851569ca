"""Named jobs over a folder of telemetry tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(`history_lines`, `topic_messages`, `device_file_lines`, `places`,
`stored_readings`) and returns a DataFrame.  Jobs that write (split folders,
topics, keyed tables, stream outputs) write below a fresh folder in the
session's shared folder (`spark.checkpoint.dir`) and return what they wrote,
read back.  The parameters below are the defaults of the jobs.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import schemas as S
from ..functions import (date_parts, epoch_millis, epoch_seconds, epoch_text_to_timestamp, field,
                         field_count, format_date, parse_date, parse_date_strict, parse_measure,
                         split_fields, truncate_runtime)
from ..functions.geo import finite
from ..operators import history as H
from ..operators.addresses import nearest_addresses
from ..operators.alarms import consumption_alarms
from ..operators.erase import is_listed, line_names, path_names
from ..operators.geocode import PlaceIndex
from ..operators.medians import medians
from ..operators.outages import device_outages
from ..operators.readings import (enumerate_fields, field_profile, outcome_counts, parse_lines, parse_quoted,
                                  with_key_check)
from ..operators.ranking import descending_ranks
from ..operators.reconcile import differences
from ..operators.split import directory_counts, write_split
from ..operators.upsert import latest_per_key
from ..operators.versions import table_versions
from ..session import fresh_dir, read_table, stored
from ..sources.files import part_file_lines, part_file_sizes
from ..sources.history import parse_csv_lines
from ..sources.keyed_table import KeyedTable
from ..sources.topic import TELEMETRY_TOPIC, Topic, dedupe_records, message_payload, publish, read_messages
from .ingest import (INGEST_OUTCOMES, STORED_COLUMNS, distinct_rejects, ingest_records, locate_batch, parse_records,
                     readings_of)

# Defaults: the day split out of the history, the device looked up, the split
# folder replayed, the search radius of the place lookup, and the last day on which
# outages count.
DAY = "5/1/2014"
DEVICE = "0000000042"
SPLIT_ROOT = "/landing/split/2014-05-01"
MAX_KM = 25.0
AS_OF = datetime.date(2014, 8, 31)
# The device to erase, as written with and without padding.
ERASED_DEVICES = ("0000000042", " 0000000042 ")

READING_COLUMNS = ["line_no", "rundate", "icdid", "runtime", "current_used", "deltat",
                   "kw_dt_seer_by_dd_sqft", "lat", "lon"]
CSV_COLUMNS = [f"_c{i}" for i in range(S.HISTORY_WIDTH)]


# -- inputs ------------------------------------------------------------------
def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_lines")


def telemetry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages").where(F.col("topic") == TELEMETRY_TOPIC)


def topic_of_table(data_dir: str) -> Topic:
    """The table of topic records, one file or a folder of part files, as a topic to stream from."""
    return Topic(name=TELEMETRY_TOPIC, path=f"{data_dir.rstrip('/')}/topic_messages.parquet")


def place_index(spark: SparkSession, data_dir: str, max_km: float = MAX_KM) -> PlaceIndex:
    return PlaceIndex(read_table(spark, data_dir, "places"), max_km)


def history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines read as 17-column all-string CSV records with their line number."""
    return parse_csv_lines(history(spark, data_dir), S.HISTORY_WIDTH)


# -- history CSV records ------------------------------------------------------
def csv_scan(spark, data_dir):
    return history_records(spark, data_dir)


def drop_header_rows(spark, data_dir):
    return H.drop_header_rows(history_records(spark, data_dir))


def filter_day(spark, data_dir, day: str = DAY):
    return H.filter_day(history_records(spark, data_dir), day)


def filter_device(spark, data_dir, device: str = DEVICE):
    return H.filter_device(history_records(spark, data_dir), device)


def project_device(spark, data_dir):
    return H.project_device(history_records(spark, data_dir))


def distinct_devices(spark, data_dir, day: str = DAY):
    return H.distinct_devices(H.filter_day(H.drop_header_rows(history_records(spark, data_dir)), day))


def day_device_counts(spark, data_dir):
    return H.day_device_counts(H.drop_header_rows(history_records(spark, data_dir)))


# -- fields and scalar conversions -------------------------------------------
def split_history_fields(spark, data_dir):
    return history(spark, data_dir).select("line_no", split_fields(F.col("line")).alias("fields"))


def field_count_guard(spark, data_dir, minimum: int = S.MIN_FIELDS):
    return field_profile(history(spark, data_dir), minimum=minimum).select("line_no", "n_fields", "accepted")


def field_count_profile(spark, data_dir):
    return (field_profile(history(spark, data_dir)).groupBy("n_fields")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def _date_texts(spark, data_dir):
    return history(spark, data_dir).select(
        "line_no", field(split_fields(F.col("line")), S.FIELD_RUN_DATE).alias("date_text"))


def parse_date_lenient(spark, data_dir):
    return _date_texts(spark, data_dir).withColumn("rundate", parse_date(F.col("date_text")))


def parse_date_exact(spark, data_dir):
    return _date_texts(spark, data_dir).withColumn("rundate", parse_date_strict(F.col("date_text")))


def _dated(spark, data_dir):
    return parse_date_lenient(spark, data_dir).where(F.col("rundate").isNotNull())


def format_reading_dates(spark, data_dir):
    return _dated(spark, data_dir).select("line_no", "rundate", format_date(F.col("rundate")).alias("formatted"))


def reading_date_parts(spark, data_dir):
    parts = date_parts(F.col("rundate"))
    return _dated(spark, data_dir).select("line_no", *[c.alias(n) for n, c in parts.items()])


def _field_at(spark, data_dir, position: int):
    fields = split_fields(F.col("line"))
    return (history(spark, data_dir).select("line_no", fields.alias("_f"))
            .where(field_count(F.col("_f")) > position)
            .select("line_no", field(F.col("_f"), position).alias("text")))


def parse_current_used(spark, data_dir):
    return _field_at(spark, data_dir, S.FIELD_CURRENT_USED).withColumn("value", parse_measure(F.col("text")))


def truncate_runtime_field(spark, data_dir):
    return _field_at(spark, data_dir, S.FIELD_RUNTIME).withColumn("runtime", truncate_runtime(F.col("text")))


def record_epochs(spark, data_dir):
    records = dedupe_records(read_table(spark, data_dir, "topic_messages"))
    ms, s = epoch_millis(F.col("timestamp")), epoch_seconds(F.col("timestamp"))
    return records.select(
        "topic", "partition", "offset", ms.alias("epoch_ms"), s.alias("epoch_s"),
        epoch_text_to_timestamp(ms.cast("string"), "ms").alias("ts_from_ms"),
        epoch_text_to_timestamp(s.cast("string"), "s").alias("ts_from_s"))


def enumerate_history_fields(spark, data_dir):
    return enumerate_fields(history(spark, data_dir))


# -- parsing readings ---------------------------------------------------------
def _parsed_history(spark, data_dir):
    return parse_lines(history(spark, data_dir).select("line_no", "line"))


def parse_history_readings(spark, data_dir):
    return _parsed_history(spark, data_dir).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def history_rejects(spark, data_dir):
    return _parsed_history(spark, data_dir).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def history_outcome_counts(spark, data_dir):
    return outcome_counts(_parsed_history(spark, data_dir), ["accepted", S.SHORT_RECORD, S.BAD_NUMBER], "n_lines")


# -- places -------------------------------------------------------------------
def locate_history_readings(spark, data_dir, max_km: float = MAX_KM):
    readings = parse_history_readings(spark, data_dir).select("line_no", "lat", "lon")
    return place_index(spark, data_dir, max_km).nearest(readings)


def history_geocode_candidates(spark, data_dir, max_km: float = MAX_KM):
    points = parse_history_readings(spark, data_dir).select("lat", "lon").distinct()
    found = place_index(spark, data_dir, max_km).candidates(points)
    nearest_first = Window.partitionBy("lat", "lon").orderBy("distance_km", "place_id")
    return found.select("lat", "lon", F.row_number().over(nearest_first).cast("int").alias("rank"),
                        "place_id", "formatted_address", "distance_km")


# -- topic records ------------------------------------------------------------
def telemetry_payload(spark, data_dir):
    return message_payload(telemetry_records(spark, data_dir))


def dedupe_messages(spark, data_dir):
    return dedupe_records(read_table(spark, data_dir, "topic_messages")).select(*[f.name for f in S.TOPIC_RECORD.fields])


def ingest_outcome_counts(spark, data_dir):
    parsed = parse_records(dedupe_records(telemetry_records(spark, data_dir)))
    return outcome_counts(parsed, INGEST_OUTCOMES, "n_records")


def rejects_by_day_and_reason(spark, data_dir):
    """Rejected telemetry records per date text and reason, to spot days whose feed is broken.

    Records are counted once per (partition, offset); the date text is the
    first field as written (NULL when the line has no fields).
    """
    parsed = parse_records(dedupe_records(telemetry_records(spark, data_dir)))
    rejected = parsed.where(F.col("reason").isNotNull())
    day_text = field(split_fields(F.coalesce(F.col("value"), F.lit(""))), S.FIELD_RUN_DATE)
    return (rejected.select(day_text.alias("day_text"), "reason")
            .groupBy("day_text", "reason").agg(F.count(F.lit(1)).alias("n_records")))


def latest_reading_per_device_day(spark, data_dir, max_km: float = MAX_KM):
    readings = readings_of(parse_records(telemetry_records(spark, data_dir)))
    return locate_batch(readings, place_index(spark, data_dir, max_km))


# -- keyed readings table -----------------------------------------------------
def stored_readings(spark, data_dir):
    return read_table(spark, data_dir, "stored_readings")


def device_readings_lookup(spark, data_dir, device: str = DEVICE):
    return stored_readings(spark, data_dir).where(F.col("icdid") == F.lit(device))


def outages(spark, data_dir, as_of: datetime.date = AS_OF):
    """Every period in which a device sent no reading, up to `as_of`."""
    return device_outages(stored_readings(spark, data_dir), as_of)


def readings_table(path: str) -> KeyedTable:
    """The keyed readings table at `path`, one row per device and day."""
    return KeyedTable(path, S.STORED_READINGS, tuple(S.READING_KEY), tuple(S.TOPIC_ORDER), partition="rundate")


def table_from_stored(spark, data_dir, path: str) -> KeyedTable:
    """A keyed table at `path` that starts with the stored readings."""
    table = readings_table(path)
    table.create(latest_per_key(stored_readings(spark, data_dir), S.READING_KEY, S.TOPIC_ORDER))
    return table


def _ingested(spark, data_dir, label: str, places: PlaceIndex | None) -> DataFrame:
    work = fresh_dir(spark, label)
    table = table_from_stored(spark, data_dir, f"{work}/table")
    ingest_records(telemetry_records(spark, data_dir), table, places, work)
    return table.scan(spark)


def keyed_upsert(spark, data_dir):
    return _ingested(spark, data_dir, "keyed-upsert", None)


def ingest_readings(spark, data_dir, max_km: float = MAX_KM):
    return _ingested(spark, data_dir, "ingest", place_index(spark, data_dir, max_km))


def keyed_table_versions(spark, data_dir):
    """Rows and changed rows per date, if each day's records were upserted as one batch."""
    parsed = parse_records(telemetry_records(spark, data_dir), keep=("timestamp",))
    epoch_day = F.floor(F.unix_seconds("timestamp") / 86400).cast("int")
    incoming = readings_of(parsed).select(*S.READING_KEY, F.date_from_unix_date(epoch_day).alias("batch_day"),
                                          F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    return table_versions(stored_readings(spark, data_dir), incoming, S.READING_KEY, S.TOPIC_ORDER, "batch_day", "rundate")


def recover_rejects(spark, data_dir, max_km: float = MAX_KM):
    """Read the ingest's rejects again, minding quotes and tabs, and upsert those that are readings after all.

    The rejects that remain are written with their value and reason.  Returns every
    reject with the reading found in it, if any.
    """
    work = fresh_dir(spark, "recover")
    rejects = distinct_rejects(parse_records(telemetry_records(spark, data_dir)))
    reread = with_key_check(parse_quoted(rejects.withColumnRenamed("reason", "first_reason"), "value"))
    found = F.col("reason").isNull()
    reading = ["icdid", "rundate", "runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "lat", "lon"]
    read = reread.select("partition", "offset", "value", F.col("first_reason").alias("reason"), found.alias("recovered"),
                         *[F.when(found, F.col(c)).alias(c) for c in reading])
    place_index(spark, data_dir, max_km).nearest(read).write.parquet(f"{work}/reread")
    located = spark.read.parquet(f"{work}/reread")
    (located.where(~F.col("recovered")).select("partition", "offset", "value", "reason")
            .write.mode("errorifexists").parquet(f"{work}/rejects"))
    recovered = located.where("recovered").select(
        *[c for c in STORED_COLUMNS if not c.startswith("src_")],
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    table_from_stored(spark, data_dir, f"{work}/table").upsert(latest_per_key(recovered, S.READING_KEY, S.TOPIC_ORDER))
    return located.select("partition", "offset", "reason", "recovered",
                          *[c for c in STORED_COLUMNS if not c.startswith("src_")])


def _readings_with_region(spark, data_dir, max_km: float) -> DataFrame:
    readings = locate_batch(readings_of(parse_records(telemetry_records(spark, data_dir))),
                            place_index(spark, data_dir, max_km), region=True)
    return stored(readings, "regions")


def region_day_usage(spark, data_dir, max_km: float = MAX_KM):
    """Devices, total runtime and median consumption per region and day.

    Readings without a place in range and places without a region form the NULL region.
    """
    located = _readings_with_region(spark, data_dir, max_km)
    group = ["region", "rundate"]
    totals = located.groupBy(*group).agg(F.count("*").alias("n_devices"),
                                         F.sum(F.col("runtime").cast("decimal(28,0)")).alias("total_runtime"))
    middles = medians(located, group, ["current_used", "kw_dt_seer_by_dd_sqft"])
    same = totals["region"].eqNullSafe(middles["region"]) & (totals["rundate"] == middles["rundate"])
    return totals.join(middles, same, "left").select(
        totals["region"], totals["rundate"], "n_devices", "total_runtime",
        F.col("current_used").alias("median_current_used"), F.col("kw_dt_seer_by_dd_sqft").alias("median_kw_index"))


def device_peer_ranking(spark, data_dir, max_km: float = MAX_KM):
    """Rank the devices of each region by their median normalised consumption, highest first.

    A device belongs to the region of its latest reading that has one; devices without
    any are ranked together.  `region_index` is the median over the region's devices.
    """
    located = _readings_with_region(spark, data_dir, max_km)
    kw = F.col("kw_dt_seer_by_dd_sqft")
    region_day = F.when(F.col("region").isNotNull(), F.col("rundate"))
    known = located.groupBy("icdid").agg(F.max_by("region", region_day).alias("region"),
                                         F.count_if(finite(kw)).alias("n_readings"))
    middles = medians(located, ["icdid"], ["kw_dt_seer_by_dd_sqft"]).withColumnRenamed("kw_dt_seer_by_dd_sqft", "kw_index")
    devices = stored(known.join(middles, "icdid"), "devices")
    peers = medians(devices, ["region"], ["kw_index"]).select(F.col("region").alias("_of"), F.col("kw_index").alias("region_index"))
    ranks = descending_ranks(devices, "region", "kw_index").select(F.col("region").alias("_in"), F.col("kw_index").alias("_value"), "rank")
    return (devices.join(peers, F.col("region").eqNullSafe(F.col("_of")))
                   .join(ranks, F.col("region").eqNullSafe(F.col("_in")) & (F.col("kw_index") == F.col("_value")))
                   .select("icdid", "region", "n_readings", "kw_index", "region_index", "rank"))


def fill_missing_addresses(spark, data_dir):
    """Give stored readings without an address that of the device's nearest day, and update the table.

    Returns every reading that had none, with the address found and the day it comes from.
    """
    work = fresh_dir(spark, "addresses")
    table = table_from_stored(spark, data_dir, f"{work}/table")
    found = stored(nearest_addresses(table.scan(spark)), "found")
    table.upsert(found.where(F.col("source_rundate").isNotNull()))
    return found.select(*S.READING_KEY, "state", "source_rundate")


def _keyed_history(spark, data_dir):
    return with_key_check(parse_lines(history(spark, data_dir).select("line_no", "line")))


def _newest_of_history(spark, data_dir):
    readings = _keyed_history(spark, data_dir).where(F.col("reason").isNull()).select(
        *S.READING_KEY, "runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "lat", "lon", "line_no")
    return latest_per_key(readings, S.READING_KEY, ["line_no"])


def alarms(spark, data_dir):
    """Days on which a device consumed far more than in the month before, from the history."""
    return consumption_alarms(_newest_of_history(spark, data_dir))


def newest_history_readings(spark, data_dir, max_km: float = MAX_KM):
    """Located readings of the history, from the last line of each device and day."""
    located = place_index(spark, data_dir, max_km).nearest(_newest_of_history(spark, data_dir))
    return located.select(*[c for c in STORED_COLUMNS if not c.startswith("src_")], "line_no")


def backfill_from_history(spark, data_dir, max_km: float = MAX_KM):
    """Keyed readings straight from the history: newest line per key wins, rejects written aside."""
    out = fresh_dir(spark, "backfill")
    (_keyed_history(spark, data_dir).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
        .write.mode("errorifexists").parquet(f"{out}/rejects"))
    newest_history_readings(spark, data_dir, max_km).write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def reconcile_table_with_history(spark, data_dir, max_km: float = MAX_KM):
    """Device days on which the stored readings disagree with the history export."""
    stored_rows = latest_per_key(stored_readings(spark, data_dir), S.READING_KEY, S.TOPIC_ORDER)
    return differences(newest_history_readings(spark, data_dir, max_km), stored_rows, S.READING_KEY,
                       ["runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "state"])


def keyed_table_scan(spark, data_dir):
    return stored_readings(spark, data_dir)


# -- files ----------------------------------------------------------------------
def part_file_listing(spark, data_dir, root: str = SPLIT_ROOT):
    return part_file_sizes(read_table(spark, data_dir, "device_file_lines"), root)


def line_scan(spark, data_dir, root: str = SPLIT_ROOT):
    return part_file_lines(read_table(spark, data_dir, "device_file_lines"), root)


def _split_and_count(spark, records: DataFrame, dirs: dict[str, str], label: str) -> DataFrame:
    root = fresh_dir(spark, label)
    files = write_split(records, root, dirs)
    return directory_counts(spark, root, list(dirs), files=files)


def split_by_device(spark, data_dir):
    return _split_and_count(spark, history_records(spark, data_dir), {"device": "_c2"}, "split-device")


def day_records(spark, data_dir, day: str = DAY):
    """The history's records of one day, without header rows."""
    return H.filter_day(H.drop_header_rows(history_records(spark, data_dir)), day)


def prepare_day(spark, data_dir, day: str = DAY):
    return _split_and_count(spark, day_records(spark, data_dir, day), {"device": "_c2"}, "prepare-day")


def split_history_by_day(spark, data_dir):
    kept = H.drop_header_rows(history_records(spark, data_dir))
    return _split_and_count(spark, kept, {"day_text": "_c0", "device": "_c2"}, "split-days")


# -- publishing -----------------------------------------------------------------
def _published(spark, data_dir, label: str, key) -> DataFrame:
    topic = Topic(path=fresh_dir(spark, label))
    publish(history(spark, data_dir).select(key.alias("key"), F.col("line").alias("value"),
                                            F.col("src_file").alias("source"), "line_no"), topic)
    return read_messages(spark, topic).select("key", "value")


def topic_publish(spark, data_dir):
    return _published(spark, data_dir, "topic", F.lit(None).cast("string"))


def topic_publish_keyed(spark, data_dir):
    return _published(spark, data_dir, "topic-keyed", field(split_fields(F.col("line")), S.FIELD_ICDID))


# -- erasure --------------------------------------------------------------------
def tables_without(spark, data_dir, out: str, devices: tuple[str, ...] = ERASED_DEVICES) -> None:
    """Write the four tables that hold device data to `out`, without the rows that name one of `devices`.

    The tables read are left as they are until the caller has the complete new ones.
    """
    listed = list(devices)
    named = {
        "history_lines": line_names(F.col("line"), listed),
        "topic_messages": is_listed(F.col("key"), listed) | line_names(F.col("value"), listed),
        "device_file_lines": path_names(F.col("path"), listed) | line_names(F.col("line"), listed),
        "stored_readings": is_listed(F.col("icdid"), listed),
    }
    for table, names_one in named.items():
        read_table(spark, data_dir, table).where(~names_one).write.mode("errorifexists").parquet(f"{out}/{table}.parquet")


def erase_device(spark, data_dir, devices: tuple[str, ...] = ERASED_DEVICES):
    """Remove every row that names one of `devices`; returns rows before and rows removed per table."""
    out = fresh_dir(spark, "erased")
    tables_without(spark, data_dir, out, devices)
    rows = lambda folder, table, name: read_table(spark, folder, table).agg(F.count("*").alias(name))
    counts = [rows(data_dir, t, "n_rows").crossJoin(rows(out, t, "n_left"))
              .select(F.lit(t).alias("store"), "n_rows", (F.col("n_rows") - F.col("n_left")).alias("n_removed"))
              for t in ("history_lines", "topic_messages", "device_file_lines", "stored_readings")]
    return reduce(DataFrame.unionAll, counts)
