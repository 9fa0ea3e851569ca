"""Replaying per-device split files to the telemetry topic.

A streaming file source discovers part files one directory below the split
root, a few files per trigger.  Each micro-batch numbers its lines per file and
publishes them keyed by device.  Progress is checkpointed; a restarted job
continues with the next files, and a repeated batch is written once.

With a broker, a device's messages are sent in the order of its file names and
lines as long as its files are in one trigger; files in later triggers follow in
the order in which they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import folder_size, shared_listing
from ..sources.files import (device_dir, file_name, is_part_file, located_lines, number_lines, partition_value,
                             plain_root)
from ..sources.topic import Topic, publish
from .ingest import Trigger, require_checkpoint, run_to_end

# Replayed readings count as newer than all that came from the topic: they are stored under
# partition numbers from here up, which no broker hands out.
REPLAY_PARTITIONS = 1_000_000

# Every trigger has a fixed cost, so a large folder is replayed in about this many, however many devices it has.
MOST_TRIGGERS = 50


def replay_stream(spark: SparkSession, root: str, topic: Topic, checkpoint: str, files_per_trigger: int = 8,
                  trigger: Trigger = Trigger(), suffix: str = ".csv") -> StreamingQuery:
    """Publish every line of the part files below `root` to `topic`, keyed by device."""
    checkpoint = require_checkpoint(checkpoint)
    base = plain_root(root)
    lines = located_lines(spark.readStream.format("text").option("lineSep", "\n")
                               .option("maxFilesPerTrigger", str(files_per_trigger))
                               .option("pathGlobFilter", f"part*{suffix}")
                               .load(root.rstrip("/") + "/*/"))
    device = partition_value(device_dir(F.col("path"), base, suffix), "device")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        found = batch.where(is_part_file(F.col("path"), base, suffix)).withColumn("_seq", F.monotonically_increasing_id())
        publish(number_lines(found).select(device.alias("key"), F.col("line").alias("value"),
                                           file_name(F.col("path")).alias("source"), "line_no"),
                topic, batch=batch_id)

    return trigger.apply(lines.writeStream.foreachBatch(publish_batch)
                         .option("checkpointLocation", checkpoint)).start()


def replay_folder(spark: SparkSession, root: str, topic: Topic, checkpoint: str, files_per_trigger: int,
                  suffix: str = ".csv") -> None:
    """Publish a complete split folder as `replay_stream` does, and return when all is sent.

    A trigger takes `files_per_trigger` files, or more if the folder would need over `MOST_TRIGGERS` triggers.
    """
    per_trigger = max(files_per_trigger, folder_size(spark, root) // MOST_TRIGGERS)
    with shared_listing(spark):
        run_to_end(replay_stream(spark, root, topic, checkpoint, per_trigger, Trigger(available_now=True), suffix))


def replayed_records(messages: DataFrame) -> DataFrame:
    """Replayed messages as records to ingest: the file's part number and the line number give their order."""
    part = F.regexp_extract("source", r"^part-(\d{1,9})", 1).try_cast("int")
    return messages.select((F.lit(REPLAY_PARTITIONS) + F.coalesce(part, F.lit(0))).cast("int").alias("partition"),
                           F.col("line_no").alias("offset"), "value")
