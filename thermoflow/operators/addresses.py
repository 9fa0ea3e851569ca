"""Addresses for readings without one, taken from the same device's nearest day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def nearest_addresses(readings: DataFrame) -> DataFrame:
    """The rows of `readings` without `state`, with that of the device's nearest day in time.

    `readings` has one row per device and day.  `source_rundate` is the day the address comes
    from; of two equally near days it is the earlier.  Both are NULL when the device has no
    address on any day.  Only NULL counts as missing.
    """
    by_day = Window.partitionBy("icdid").orderBy("rundate")
    known = F.when(F.col("state").isNotNull(), F.struct("rundate", "state"))
    before = F.last(known, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    # The next known day is the last one seen when reading the days backwards.
    backwards = Window.partitionBy("icdid").orderBy(F.desc("rundate"))
    after = F.last(known, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))

    def away(source: Column) -> Column:
        return F.abs(F.date_diff(source["rundate"], F.col("rundate")))

    b, a = F.col("_before"), F.col("_after")
    nearest = F.when(a.isNull() | (away(b) <= away(a)), b).otherwise(a)
    return (readings.withColumn("_before", before).withColumn("_after", after)
            .where(F.col("state").isNull())
            .withColumn("_source", nearest)
            .select(*[c for c in readings.columns if c != "state"], F.col("_source.state").alias("state"),
                    F.col("_source.rundate").alias("source_rundate")))
