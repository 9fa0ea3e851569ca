"""Keyed reduction: keep the newest row per key.

"Newest" is the highest value of the order columns compared lexicographically
(a topic record's partition and offset, or a history line number).  The
reduction is one hash-partitioned aggregation on the key with a partial
aggregation before the shuffle, so a hot key costs one row per map task, not
one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_TIE = "_from_batch"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key of `df`: the row with the highest `order` (lexicographic).

    Rows equal in key and order must be equal copies (repeated deliveries).
    """
    values = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c) for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in values]), ranked).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values]) \
             .select(*df.columns)


def merge_keyed(existing: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge `batch` into `existing`: per key the row with the highest order wins whole.

    On an exact tie the batch row wins.
    """
    columns = existing.columns
    both = (existing.select(*columns, F.lit(0).alias(_TIE))
                    .unionByName(batch.select(*columns, F.lit(1).alias(_TIE))))
    return latest_per_key(both, keys, [*order, _TIE]).select(*columns)
