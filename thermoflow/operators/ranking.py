"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import stored


def descending_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    """`(group, value, rank)`: 1 plus the number of rows of the group with a higher value.

    One row per distinct value, which must not be NULL; NULL is a group like any other.  The values are
    spread over tasks by range, so a group that holds most rows is ranked by many tasks; only
    one count per group and task is added up in one place.
    """
    counts = df.groupBy(group, value).agg(F.count("*").alias("_n"))
    spread = stored(counts.repartitionByRange(F.col(group), F.desc(value)).withColumn("_part", F.spark_partition_id()), "ranks")
    earlier = (Window.unboundedPreceding, -1)
    totals = (spread.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum("_n").alias("_total"))
              .withColumn("_ahead", F.sum("_total").over(Window.partitionBy("_group").orderBy("_of").rowsBetween(*earlier))))
    within = F.sum("_n").over(Window.partitionBy(group, "_part").orderBy(F.desc(value)).rowsBetween(*earlier))
    higher = F.coalesce("_ahead", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return (spread.withColumn("_within", within)
            .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .select(group, value, (higher + 1).cast("int").alias("rank")))
