"""Streaming ingest of topic records.

Every job is a Structured Streaming query with a checkpoint, so a stopped job
restarts where it left off.  Parsed readings, rejects and previews go to one
folder per micro-batch, which a repeated batch replaces; upserts keep the newest
row per key, so a repeated batch changes nothing.  No watermark is used: a late
reading is written like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.geocode import PlaceIndex
from ..plans.ingest import distinct_rejects, locate_batch, parse_records, parsed_readings, readings_of, rejects_of
from ..sources.keyed_table import KeyedTable

DEFAULT_TRIGGER = "20 seconds"


@dataclass
class Trigger:
    """A processing-time interval, or run-once (`available_now`) for backfills and tests."""

    interval: str = DEFAULT_TRIGGER
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def require_checkpoint(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    return checkpoint.rstrip("/")


def write_batch(rows: DataFrame, out: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder below `out`, replacing an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")


def parse_stream(records: DataFrame, out: str, rejects_out: str, checkpoint: str,
                 trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write typed readings of a record stream to `out` and its rejects to `rejects_out`.

    Each micro-batch is parsed once.  Readings without a device id or date are kept:
    only the upsert needs a key.
    """
    checkpoint = require_checkpoint(checkpoint)

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, check_key=False).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed_readings(parsed), out, batch_id)
            write_batch(rejects_of(parsed), rejects_out, batch_id)
        finally:
            parsed.unpersist()

    return trigger.apply(records.writeStream.foreachBatch(parse_batch)
                         .option("checkpointLocation", checkpoint)).start()


def upsert_stream(records: DataFrame, table: KeyedTable, checkpoint: str, rejects_out: str | None = None,
                  places: PlaceIndex | None = None, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Upsert every micro-batch of a record stream into `table`.

    Each batch is parsed once, reduced to its newest reading per key, located when
    `places` is given (otherwise `state` is NULL), and merged into the table.
    Rejects, when `rejects_out` is given, go to a folder per batch there. A record
    delivered twice within a batch is one reject.
    """
    checkpoint = require_checkpoint(checkpoint)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rejects_out:
                write_batch(distinct_rejects(parsed), rejects_out, batch_id)
            table.upsert(locate_batch(readings_of(parsed), places), staging=f"{checkpoint}/merged/{batch_id}")
        finally:
            parsed.unpersist()

    return trigger.apply(records.writeStream.foreachBatch(apply_batch)
                         .option("checkpointLocation", checkpoint)).start()


def subscribe_stream(records: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Deliver subscribed records (key and value as text) to a Parquet folder, exactly once."""
    checkpoint = require_checkpoint(checkpoint)
    return trigger.apply(records.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", checkpoint)).start(out)


def preview_stream(records: DataFrame, out: str, checkpoint: str, n: int = 10,
                   trigger: Trigger = Trigger(), show: bool = True) -> StreamingQuery:
    """Show the first `n` messages (by partition and offset) of every micro-batch.

    The preview rows are also written to `out` with their batch id.  The
    limit is the point of the operator: it is taken per batch after a
    per-partition top-n, so no batch is gathered whole.
    """
    checkpoint = require_checkpoint(checkpoint)

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        first = (batch.select("partition", "offset", "key", "value")
                      .orderBy("partition", "offset").limit(n)
                      .withColumn("batch_id", F.lit(batch_id).cast("long"))).persist()
        try:
            if show:
                first.show(n, truncate=80)
            write_batch(first, out, batch_id)
        finally:
            first.unpersist()

    return trigger.apply(records.writeStream.foreachBatch(show_batch)
                         .option("checkpointLocation", checkpoint)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a run-once query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
