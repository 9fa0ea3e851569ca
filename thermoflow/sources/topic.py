"""The telemetry topic: subscribing, payloads, de-duplication and publishing.

With a broker the topic is Spark's Kafka source and sink.  Without one,
records `(key, value, topic, partition, offset, timestamp)` are read from
Parquet files, and messages are written as Parquet files that keep the place
each line came from, `(source, line_no)`, as plain columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..schemas import MESSAGE, TOPIC_RECORD
from ..session import read_output

TELEMETRY_TOPIC = "hvac-raw"
# Producer settings: every send acknowledged by all replicas, failures not retried silently.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "0", "kafka.request.timeout.ms": "50000"}


@dataclass(frozen=True)
class Topic:
    """Where messages live: a Kafka cluster (`servers`) or Parquet files (`path`)."""

    name: str = TELEMETRY_TOPIC
    servers: str | None = None
    path: str | None = None
    options: dict = dc_field(default_factory=dict)

    def __post_init__(self):
        if (self.servers is None) == (self.path is None):
            raise ValueError("give exactly one of servers and path")


def file_stream(spark: SparkSession, fmt: str, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """A stream of the files at `path`: a single file, or all files below a folder.

    `path` goes in as a pattern that matches only itself, because a plain path must be an
    existing folder.  Names of subfolders are not read as columns.
    """
    path = path.rstrip("/")
    return (spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
                 .options(**options).load(f"{path[:-1]}[{path[-1]}]"))


def stream_records(spark: SparkSession, topic: Topic, topics: list[str] | None = None,
                   max_per_trigger: int | None = None) -> DataFrame:
    """The subscribed topics as a streaming DataFrame with the record schema.

    `max_per_trigger` caps offsets (Kafka) or files (Parquet) per micro-batch.
    """
    topics = topics or [topic.name]
    if topic.servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                       .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
                       .option("failOnDataLoss", "true"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**topic.options).load().select(
            F.col("key").cast("string"), F.col("value").cast("string"), "topic",
            F.col("partition").cast("int"), F.col("offset").cast("long"), F.col("timestamp").cast("timestamp"))
    per_trigger = {"maxFilesPerTrigger": str(max_per_trigger)} if max_per_trigger else {}
    records = file_stream(spark, "parquet", topic.path, TOPIC_RECORD, **per_trigger, **topic.options)
    return records.where(F.col("topic").isin(topics))


def message_payload(records: DataFrame) -> DataFrame:
    """`(line, partition, offset)`: the value as text, the key ignored, NULL kept."""
    return records.select(F.col("value").cast("string").alias("line"), "partition", "offset")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries are equal copies."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def publish(messages: DataFrame, topic: Topic, batch: int | None = None) -> None:
    """Send the rows of `messages(key, value, source, line_no)`; a failed send fails the job.

    With a broker, one task sends all messages of a key, ordered by source and line
    number, so they land in one partition in that order; messages without a key are
    spread.  Parquet files keep the order as columns.  A micro-batch gives its number as
    `batch` and then replaces what an earlier attempt at the same batch wrote.
    """
    rows = messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE.fields])
    if topic.servers:
        sender = F.coalesce("key", F.concat_ws(":", "source", "line_no"))
        (rows.repartition(sender).sortWithinPartitions("source", "line_no").select("key", "value")
             .write.format("kafka").option("kafka.bootstrap.servers", topic.servers)
             .option("topic", topic.name).options(**PRODUCER_OPTIONS).options(**topic.options).save())
    elif batch is None:
        rows.write.mode("errorifexists").parquet(topic.path)
    else:
        rows.write.mode("overwrite").parquet(f"{topic.path.rstrip('/')}/batch={batch}")


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message written to the Parquet files of `topic`; none if there are no files."""
    return read_output(spark, topic.path, MESSAGE)


def stream_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """The messages written to the Parquet files of `topic`, as a stream."""
    return file_stream(spark, "parquet", topic.path, MESSAGE)
