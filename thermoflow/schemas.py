"""Schemas of the telemetry data model."""

from pyspark.sql import types as T

# Positions of the fields the ingest reads from a telemetry line.
FIELD_RUN_DATE = 0
FIELD_ICDID = 2
FIELD_LAT = 3
FIELD_LON = 4
FIELD_CURRENT_USED = 6
FIELD_RUNTIME = 7
FIELD_DELTAT = 14
FIELD_KW = 16
# A line must have this many fields to be parsed as a reading.
MIN_FIELDS = 17
# Width of the history CSV export.
HISTORY_WIDTH = 17
# First field of a header line of the history export.
HEADER_MARKER = "run_date"

# Reasons a record is set aside, in the order they are checked.
SHORT_RECORD = "short_record"
BAD_NUMBER = "bad_number"
MISSING_KEY = "missing_key"


def csv_schema(width: int = HISTORY_WIDTH) -> T.StructType:
    """All-string schema `_c0.._c{width-1}`: no type inference, ever."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])


# What a text scan gives.
TEXT = T.StructType([T.StructField("value", T.StringType())])

HISTORY_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A message to publish: the place of its line, (source, line_no), gives the order within a key.
MESSAGE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

FILE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("formatted_address", T.StringType()),
    T.StructField("region", T.StringType()),
])

# Typed readings as a stateless parse delivers them, with the position of their record.
PARSED_READINGS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("rundate", T.DateType()),
    T.StructField("icdid", T.StringType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("current_used", T.DoubleType()),
    T.StructField("deltat", T.DoubleType()),
    T.StructField("kw_dt_seer_by_dd_sqft", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Previewed messages of a stream with the number of their micro-batch.
PREVIEW = T.StructType([T.StructField("batch_id", T.LongType()), *[TOPIC_RECORD[c] for c in ("partition", "offset", "key", "value")]])

# The keyed readings table: key (icdid, rundate), order (src_partition, src_offset).
STORED_READINGS = T.StructType([
    T.StructField("icdid", T.StringType()),
    T.StructField("rundate", T.DateType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("current_used", T.DoubleType()),
    T.StructField("deltat", T.DoubleType()),
    T.StructField("kw_dt_seer_by_dd_sqft", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])
READING_KEY = ["icdid", "rundate"]
TOPIC_ORDER = ["src_partition", "src_offset"]
