"""Comparing a keyed table with what it should contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MISSING, SURPLUS, DIFFERENT = "missing", "surplus", "different"


def differences(expected: DataFrame, actual: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys on which two keyed tables disagree, with a `status` and the `differing` columns.

    A key is `missing` from `actual`, `surplus` there, or `different` in some of `columns`,
    which are listed in the order given.  NULL equals NULL, NaN equals NaN and 0.0 equals
    -0.0; all else is compared exactly.  Both tables hold one row per key.
    """
    side = lambda df, name: df.select(*keys, F.struct(*columns).alias(name))
    both = side(expected, "_expected").join(side(actual, "_actual"), keys, "full_outer")
    absent = F.col("_actual").isNull() | F.col("_expected").isNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_expected.{c}").eqNullSafe(F.col(f"_actual.{c}")), F.lit(c)) for c in columns]))
    status = (F.when(F.col("_actual").isNull(), MISSING).when(F.col("_expected").isNull(), SURPLUS)
               .when(F.size("differing") > 0, DIFFERENT))
    return (both.withColumn("differing", F.when(absent, F.array().cast("array<string>")).otherwise(changed))
                .select(*keys, status.alias("status"), "differing").where(F.col("status").isNotNull()))
