"""Splitting history export files by device as they arrive.

A streaming file source takes each new export file once.  The chosen day's
records go to `device=<id>/src_file=<name>` folders of headerless CSV files, so a
device's folder grows with every file that brings records of it, in whatever
order the files come.  A file's records always replace what the same file brought
before, so neither a repeated batch nor a second run adds anything twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import history as H
from ..operators.split import write_split
from ..schemas import TEXT
from ..sources.files import file_name, located_lines, number_lines
from ..sources.history import parse_csv_lines
from ..sources.topic import file_stream
from .ingest import Trigger, require_checkpoint

# A device's records of one export file are spread over several files by their place among the
# day's records in it, so that a repeated run writes the same files again.
RECORDS_PER_PART = 1_000_000


def split_exports_stream(spark: SparkSession, exports: str, day: str, root: str, checkpoint: str,
                         files_per_trigger: int = 8, trigger: Trigger = Trigger(),
                         name: Callable[[Column], Column] = file_name) -> StreamingQuery:
    """Add the records of `day` in every export file below `exports` to their device's folder in `root`.

    `name` gives a file's name from its path; the names of all files must differ.  Header
    rows, records without a device and other days are left out, as in a split of the whole history.
    """
    checkpoint = require_checkpoint(checkpoint)
    lines = located_lines(file_stream(spark, "text", exports, TEXT, lineSep="\n", maxFilesPerTrigger=str(files_per_trigger)))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        records = parse_csv_lines(batch, keep=("path", "_block", "line"))
        kept = (H.filter_day(H.drop_header_rows(records), day).select("path", "_block", "line")
                .withColumn("_seq", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            numbered = number_lines(kept).select(name(F.col("path")).alias("src_file"), "line_no", "line")
            part = F.floor((F.col("line_no") - 1) / RECORDS_PER_PART).cast("int")
            write_split(parse_csv_lines(numbered, keep=("src_file", "line_no")), root,
                        {"device": H.DEVICE_COL, "src_file": "src_file"}, mode="overwrite", part=part)
        finally:
            kept.unpersist()

    return trigger.apply(lines.writeStream.foreachBatch(add_batch)
                         .option("checkpointLocation", checkpoint)).start()
