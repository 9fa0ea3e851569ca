"""Days on which a device consumed far more than it had done lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.geo import finite


def consumption_alarms(readings: DataFrame, days: int = 30, minimum: int = 5, factor: float = 4.0,
                       index: str = "kw_dt_seer_by_dd_sqft") -> DataFrame:
    """Readings whose `index` is above `factor` times the median of the device's previous `days` days.

    `readings` has one row per device and day.  Only finite values count.  A reading needs at
    least `minimum` earlier ones and a median above 0 to raise an alarm.  The window holds
    at most `days` values per row, however long the device has been in use.
    """
    earlier = Window.partitionBy("icdid").orderBy(F.unix_date("rundate")).rangeBetween(-days, -1)
    known = readings.select("icdid", "rundate", F.col(index).alias("_index")).where(finite(F.col("_index")))
    sorted_before = known.withColumn("_before", F.sort_array(F.collect_list("_index").over(earlier)))
    n = F.size("_before")
    middle = lambda at: F.get("_before", F.floor(at).cast("int")) / 2
    return (sorted_before.where(n >= minimum)
            .select("icdid", "rundate", F.col("_index").alias(index),
                    (middle((n - 1) / 2) + middle(n / 2)).alias("baseline"), n.alias("n_earlier"))
            .where((F.col("baseline") > 0) & (F.col(index) > factor * F.col("baseline"))))
