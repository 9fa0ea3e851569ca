"""A live status row per device, kept by two chained streams.

The first stream parses the topic's records and passes each (partition, offset) on once,
however often and in whichever micro-batch it is delivered.  The second keeps the status per
device in its state and writes the devices that a micro-batch changed.  No watermark is used, so
late records count like any others and the first stream remembers every record position;
on a large topic, let Spark keep that state in RocksDB (`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.upsert import latest_per_key
from ..plans.ingest import parse_records
from ..schemas import HEADER_MARKER, STORED_READINGS, TOPIC_RECORD
from ..session import read_output
from ..sources.history import csv_record
from .ingest import Trigger, require_checkpoint, write_batch

READING = ["rundate", "runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft"]

# A record of a device: its position, whether the ingest rejects it, and its reading if not.
_READING = [STORED_READINGS[c] for c in READING]
OUTCOMES = T.StructType([*[TOPIC_RECORD[c] for c in ("partition", "offset", "timestamp")], T.StructField("device", T.StringType()),
                         T.StructField("rejected", T.BooleanType()), *_READING])
STATUS = T.StructType([STORED_READINGS["icdid"], T.StructField("n_records", T.LongType()), T.StructField("n_rejected", T.LongType()),
                       T.StructField("last_seen", T.TimestampType()), *_READING])
_WRITTEN = T.StructType([*STATUS.fields, T.StructField("batch", T.LongType())])


def device_outcomes(records: DataFrame) -> DataFrame:
    """Records that name a device, parsed; headers and records without a device are left out."""
    record = csv_record(F.col("value"))
    named = (records.select("partition", "offset", "value", "timestamp",
                            F.inline(F.array(F.struct(record["_c0"].alias("_first"), record["_c2"].alias("device")))))
             .where(F.col("device").isNotNull() & (F.lower(F.coalesce("_first", F.lit(""))) != HEADER_MARKER)))
    parsed = parse_records(named, keep=("timestamp", "device"))
    return parsed.withColumn("rejected", F.col("reason").isNotNull()).select(*OUTCOMES.names)


def outcome_stream(records: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write the outcome of every record of a device to `out`, each record once."""
    once = device_outcomes(records).dropDuplicates(["partition", "offset"])
    return trigger.apply(once.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", require_checkpoint(checkpoint))).start(out)


def status_stream(spark: SparkSession, outcomes: str, out: str, checkpoint: str,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the status per device of the outcomes written to `outcomes`; `device_status` reads it from `out`."""
    accepted = F.when(~F.col("rejected"), F.struct("timestamp", "partition", "offset"))
    status = (spark.readStream.schema(OUTCOMES).parquet(outcomes).groupBy(F.col("device").alias("icdid"))
              .agg(F.count("*").alias("n_records"), F.count_if("rejected").alias("n_rejected"),
                   F.max("timestamp").alias("last_seen"), F.max_by(F.struct(*READING), accepted).alias("_reading"))
              .select("icdid", "n_records", "n_rejected", "last_seen", "_reading.*"))

    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.withColumn("batch", F.lit(batch_id).cast("long")), out, batch_id)

    return trigger.apply(status.writeStream.outputMode("update").foreachBatch(write)
                         .option("checkpointLocation", require_checkpoint(checkpoint))).start()


def device_status(spark: SparkSession, out: str) -> DataFrame:
    """The newest status of every device."""
    written = read_output(spark, f"{out.rstrip('/')}/*", _WRITTEN)
    return latest_per_key(written, ["icdid"], ["batch"]).select(*STATUS.names)
