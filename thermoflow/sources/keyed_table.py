"""The keyed readings table: Parquet files in one folder per partition value.

An upsert reads only the partitions that its batch touches, keeps the row with
the highest order of every key (see `operators.upsert`), writes the merged rows
aside and then lets Spark overwrite just those partitions.  Since the order
columns stay with each row, applying a batch again changes nothing.  There may
be one writer at a time.

A deployment with a Cassandra cluster writes through the connector instead
(`upsert_to_connector`), where an insert is itself an upsert by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.upsert import merge_keyed
from ..session import complete_below, fresh_dir, read_output, remove_dir


@dataclass(frozen=True)
class KeyedTable:
    """Table at `path`: `keys` identify a row, `order` says which row is newest.

    `partition` is the key column whose values name the folders.  It must have few
    values per batch, such as reading dates.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]
    partition: str

    def scan(self, spark: SparkSession) -> DataFrame:
        """Every row of the table once; none before the first write."""
        return read_output(spark, self.path, self.schema)

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Ranges of keys keep a partition in few files, sorted so that lookups by key skip row groups.
        others = [k for k in self.keys if k != self.partition]
        (rows.repartitionByRange(self.partition, *others).sortWithinPartitions(self.partition, *others)
             .write.mode(mode).option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition).parquet(self.path))

    def create(self, rows: DataFrame) -> None:
        """Write `rows` (one per key) as a new table; fails if there is one."""
        self._write(rows.select(*self.schema.names), "errorifexists")

    def upsert(self, batch: DataFrame, staging: str | None = None) -> None:
        """Merge `batch` into the table; on an exact tie of the order the batch row wins.

        `staging` names the folder below which the merged rows are written first.  A
        caller that may have to repeat a batch gives the same folder again: if an attempt
        stopped while partitions were being replaced, its merged rows are complete there
        and are used.
        """
        spark = batch.sparkSession
        merged = complete_below(spark, staging) if staging else None
        made = None
        if merged is None:
            made = merged = fresh_dir(spark, "merged", below=staging)
            # The batch is read twice, for its partition values and for the merge.
            batch = batch.select(*self.schema.names).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched = [r[0] for r in batch.select(self.partition).distinct().collect()]
                current = self.scan(spark).where(F.col(self.partition).isin(touched))
                merge_keyed(current, batch, list(self.keys), list(self.order)).write.parquet(merged)
            finally:
                batch.unpersist()
        self._write(spark.read.schema(self.schema).parquet(merged), "overwrite")
        if made:
            remove_dir(spark, made)


def upsert_to_connector(batch: DataFrame, fmt: str, options: dict) -> None:
    """Append a batch of winning rows through a connector whose inserts are upserts by key.

    With Cassandra (`fmt='org.apache.spark.sql.cassandra'`, options keyspace and
    table) a row replaces any row with its key, NULL columns included.
    """
    batch.write.format(fmt).options(**options).mode("append").save()
