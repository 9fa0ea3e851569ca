"""Named streaming jobs over a folder of telemetry tables.

The topic records table is read as a stream of files, so each job runs its real
Structured Streaming query: checkpointed, restartable, with a processing-time
trigger by default.  The named jobs run once to the end of the available
records (`availableNow`) and return what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas as S
from ..operators.split import read_split, write_split
from ..session import fresh_dir, read_output, read_table, written_once
from ..sources.files import part_file_lines, device_dir, partition_value, write_text_files
from ..sources.topic import TELEMETRY_TOPIC, Topic, read_messages, stream_messages, stream_records
from ..streaming.exports import split_exports_stream
from ..streaming.ingest import Trigger, parse_stream, preview_stream, run_to_end, subscribe_stream, upsert_stream
from ..streaming.replay import replay_folder, replayed_records
from ..streaming.status import device_status, outcome_stream, status_stream
from .jobs import (DAY, MAX_KM, SPLIT_ROOT, day_records, history, place_index, readings_table, table_from_stored,
                   topic_of_table)

RUN_ONCE = Trigger(available_now=True)


def micro_batch_stream(spark: SparkSession, data_dir: str, trigger: Trigger = RUN_ONCE) -> DataFrame:
    """Typed readings (with partition and offset) written by the stateless parse stream."""
    work = fresh_dir(spark, "parse-stream")
    records = stream_records(spark, topic_of_table(data_dir))
    run_to_end(parse_stream(records, f"{work}/readings", f"{work}/rejects", f"{work}/checkpoint", trigger))
    return read_output(spark, f"{work}/readings", S.PARSED_READINGS)


def _upserted(spark, data_dir, label, with_places: bool, trigger: Trigger) -> DataFrame:
    work = fresh_dir(spark, label)
    table = table_from_stored(spark, data_dir, f"{work}/table")
    places = place_index(spark, data_dir, MAX_KM) if with_places else None
    records = stream_records(spark, topic_of_table(data_dir))
    run_to_end(upsert_stream(records, table, f"{work}/checkpoint", rejects_out=f"{work}/rejects",
                             places=places, trigger=trigger))
    return table.scan(spark)


def stream_upsert(spark: SparkSession, data_dir: str, trigger: Trigger = RUN_ONCE) -> DataFrame:
    """The keyed table after upserting every micro-batch of the topic (no place lookup)."""
    return _upserted(spark, data_dir, "stream-upsert", False, trigger)


def ingest_readings_stream(spark: SparkSession, data_dir: str, trigger: Trigger = RUN_ONCE) -> DataFrame:
    """The keyed table after the flagship ingest ran as a stream over the topic."""
    return _upserted(spark, data_dir, "ingest-stream", True, trigger)


def topic_source(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
                 trigger: Trigger = RUN_ONCE) -> DataFrame:
    """Records of the subscribed topics delivered by a checkpointed stream."""
    work = fresh_dir(spark, "subscribe")
    records = stream_records(spark, topic_of_table(data_dir), topics or [TELEMETRY_TOPIC])
    run_to_end(subscribe_stream(records, f"{work}/records", f"{work}/checkpoint", trigger))
    return read_output(spark, f"{work}/records", S.TOPIC_RECORD)


def stream_preview(spark: SparkSession, data_dir: str, n: int = 10, trigger: Trigger = RUN_ONCE) -> DataFrame:
    """The first `n` messages of each micro-batch, as shown while the stream ran."""
    work = fresh_dir(spark, "preview")
    records = stream_records(spark, topic_of_table(data_dir))
    run_to_end(preview_stream(records, f"{work}/preview", f"{work}/checkpoint", n, trigger, show=False))
    return read_output(spark, f"{work}/preview", S.PREVIEW)


def live_device_status(spark: SparkSession, data_dir: str, trigger: Trigger = RUN_ONCE) -> DataFrame:
    """One row per device: records and rejects so far, when it was last heard, and its latest reading."""
    work = fresh_dir(spark, "status")
    records = stream_records(spark, topic_of_table(data_dir))
    run_to_end(outcome_stream(records, f"{work}/outcomes", f"{work}/checkpoint/outcomes", trigger))
    run_to_end(status_stream(spark, f"{work}/outcomes", f"{work}/status", f"{work}/checkpoint/status", trigger))
    return device_status(spark, f"{work}/status")


def replay_files(spark: SparkSession, data_dir: str, root: str = SPLIT_ROOT, files_per_trigger: int = 200) -> DataFrame:
    """Publish the lines of one day's split files, keyed by device; returns the messages.

    The files are first restored from the table of file lines: a folder per device with
    its lines in the order of their files.
    """
    work = fresh_dir(spark, "replay")
    lines = part_file_lines(read_table(spark, data_dir, "device_file_lines").dropDuplicates(["path", "line_no"]), root)
    device = partition_value(device_dir(F.col("path"), root), "device")
    write_text_files(lines.withColumn("device", device), f"{work}/files", "device", ["path", "line_no"])
    topic = Topic(path=f"{work}/topic")
    replay_folder(spark, f"{work}/files", topic, f"{work}/checkpoint", files_per_trigger, suffix=".txt")
    return read_messages(spark, topic).select("key", "value")


def split_arriving_exports(spark: SparkSession, data_dir: str, day: str = DAY, files_per_trigger: int = 8) -> DataFrame:
    """Split one day out of the export files as they arrive; returns records per file and device.

    The export files are first restored from the table of history lines, one text file each.
    """
    work = fresh_dir(spark, "exports")
    write_text_files(history(spark, data_dir), f"{work}/files", "src_file", ["line_no"], whole=True)
    restored = lambda path: partition_value(F.regexp_extract(path, r"/(src_file=[^/]+)/[^/]+\z", 1), "src_file")
    run_to_end(split_exports_stream(spark, f"{work}/files", day, f"{work}/split", f"{work}/checkpoint",
                                    files_per_trigger, RUN_ONCE, name=restored))
    return (read_split(spark, f"{work}/split", ["device", "src_file"]).groupBy("src_file", "device")
            .agg(F.count("*").alias("n_records")))


def history_to_table(spark: SparkSession, data_dir: str, day: str = DAY, max_km: float = MAX_KM,
                     files_per_trigger: int = 200, work: str | None = None) -> DataFrame:
    """Split one history day by device, replay the files as messages, ingest them into the keyed table.

    Each stage has its own output below `work`.  Called again with the same `work`, it skips
    what is complete and carries on from the checkpoints, so any stage can be restarted.
    The replayed day counts as newer than the stored readings.
    """
    work = (work or fresh_dir(spark, "history-to-table")).rstrip("/")
    split = written_once(spark, f"{work}/split", lambda path: write_split(day_records(spark, data_dir, day), path, {"device": "_c2"}))
    topic = Topic(path=f"{work}/topic")
    replay_folder(spark, split, topic, f"{work}/checkpoint/replay", files_per_trigger)
    table = readings_table(written_once(spark, f"{work}/table", lambda path: table_from_stored(spark, data_dir, path)))
    run_to_end(upsert_stream(replayed_records(stream_messages(spark, topic)), table, f"{work}/checkpoint/ingest",
                             rejects_out=f"{work}/rejects", places=place_index(spark, data_dir, max_km), trigger=RUN_ONCE))
    return table.scan(spark)
