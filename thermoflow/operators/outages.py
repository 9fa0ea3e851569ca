"""Periods in which a device sent no reading."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window, functions as F

from ..schemas import TOPIC_ORDER


def device_outages(readings: DataFrame, as_of: datetime.date) -> DataFrame:
    """One row per unbroken run of days without a reading, up to `as_of`.

    Days count from the device's first reading on.  A run that reaches `as_of` is
    `ongoing`.  `state` is the address on the last reading before the run.  Readings after
    `as_of` are ignored, and a repeated device day counts once.  A device has at most one
    reading per day, so its rows in the window are few.
    """
    by_day = Window.partitionBy("icdid").orderBy("rundate", *TOPIC_ORDER)
    today = F.lit(as_of)
    following = F.lead("rundate").over(by_day)
    gaps = (readings.where(F.col("rundate") <= today)
                    .select("icdid", "state", F.date_add("rundate", 1).alias("first_missing"),
                            F.coalesce(F.date_sub(following, 1), today).alias("last_missing"),
                            following.isNull().alias("ongoing")))
    return (gaps.where(F.col("last_missing") >= F.col("first_missing"))
                .select("icdid", "first_missing", "last_missing",
                        (F.date_diff("last_missing", "first_missing") + 1).alias("n_days"), "ongoing", "state"))
