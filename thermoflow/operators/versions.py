"""How a keyed table would grow and change if readings were upserted batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def table_versions(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list[str],
                   batch: str, partition: str) -> DataFrame:
    """Rows and changed rows per version and partition, without building any version.

    Version 0 is `existing`; every value of `incoming`'s `batch` column makes the next
    version, in ascending order.  A batch's newest row of a key is inserted if the key is
    new, and replaces the current row unless that has a higher `order`.  The result has the
    partitions in which a batch inserted or replaced rows: version, batch, partition,
    n_rows (all rows of the partition by then) and n_changed.

    Rows are reduced to one per key and batch before they are compared, so the windows hold
    at most one row per batch.
    """
    rank = F.max(F.struct(*order)).alias("_rank")
    none = F.lit(None).cast(incoming.schema[batch].dataType)
    newest = (existing.groupBy(*keys).agg(rank).withColumn(batch, none)
              .unionByName(incoming.groupBy(*keys, batch).agg(rank)))
    earlier = Window.partitionBy(*keys).orderBy(F.col(batch).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max("_rank").over(earlier)
    changes = (newest.select(partition, batch, best.isNull().alias("_new"), (F.col("_rank") >= best).alias("_newer"))
                     .groupBy(partition, batch)
                     .agg(F.count_if("_new").alias("_inserted"), F.count_if(F.col("_new") | F.col("_newer")).alias("n_changed")))
    so_far = Window.partitionBy(partition).orderBy(F.col(batch).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    numbered = (incoming.select(F.col(batch).alias("_batch")).distinct()
                        .select("_batch", F.row_number().over(Window.orderBy("_batch")).alias("_version")))
    return (changes.withColumn("n_rows", F.sum("_inserted").over(so_far)).where(F.col("n_changed") > 0)
                   .join(numbered, F.col(batch) == F.col("_batch"), "left")
                   .select(F.coalesce("_version", F.lit(0)).alias("version"), batch, partition, "n_rows", "n_changed"))
