"""Steps that the corpus operators share: stored intermediate tables, words, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from thermoflow.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Later steps then read the written rows instead of computing them again, also
    after executors were lost, and rows keep the partition numbers they were given.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """`names`, each with underscores put before it until `df` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; none for null."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    """The runs of characters between ASCII white space (space and \\t to \\r)."""
    return utf8(text).split()


def running_offsets(rows: DataFrame, part: str, size: str, group: list[str] = ()) -> DataFrame:
    """Per `group` and partition number `part`, the sum of `size` over all earlier partitions.

    `rows` must be stored. The result has one row per partition (and group), so the
    window over it stays small however many rows there are. It is stored too, which lets Spark see
    its size and join it without shuffling the rows.
    """
    totals = rows.groupBy(*group, part).agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return stored(totals.select(*group, part, F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("long").alias("before")), "offsets")
