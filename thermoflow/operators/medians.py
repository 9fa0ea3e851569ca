"""Exact medians per group, however large a group is.

A first pass sketches each group and gives two values that surely enclose its
median.  A second pass counts what lies below them and how often each value
between them occurs, so only that narrow middle of a group is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.geo import finite

# Shares of a group between which its median lies, and the sketch's relative accuracy, 1 / 10,000.
# The sketch's error is a hundredth of the distance from either share to one half.
_ENCLOSING = [0.49, 0.51]
_ACCURACY = 10_000


def medians(df: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """The median of each of `columns` per `group`, one row per group with any finite value.

    Only finite values count.  An even count gives the mean of the two middle values; a
    column without finite values gives NULL.  NULL is a group value like any other.
    `df` is read twice.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value"))
                                for c in columns]))
    values = df.select(*group, named.alias("_pair")).select(*group, "_pair.*").where(finite(F.col("_value")))
    each = [*group, "_column"]
    spans = (values.groupBy(*each)
                   .agg(F.count("*").alias("_total"),
                        F.percentile_approx("_value", _ENCLOSING, _ACCURACY).alias("_near"))
                   .select(*[F.col(c).alias(f"_of_{c}") for c in each], "_total", "_near"))
    same = F.lit(True)
    for c in each:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    low, high = F.col("_near")[0], F.col("_near")[1]
    place = F.when(F.col("_value") < low, F.lit(float("-inf"))).otherwise(F.col("_value"))
    counted = (values.join(spans, same).where(F.col("_value") <= high)
                     .groupBy(*each, place.alias("_value")).agg(F.count("*").alias("_n"), F.first("_total").alias("_total")))
    up_to = F.sum("_n").over(Window.partitionBy(*each).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    first, second = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    covers = lambda rank: (F.col("_up_to") - F.col("_n") < rank) & (rank <= F.col("_up_to"))
    middle = counted.withColumn("_up_to", up_to).where(covers(first) | covers(second))
    median = {c: F.when(F.col("_column") == c, F.col("_value")) for c in columns}
    return middle.groupBy(*group).agg(*[(F.min(v) / 2 + F.max(v) / 2).alias(c) for c, v in median.items()])
