"""Split folders, part-file discovery and line reading on real files."""

import pytest
from thermoflow.plans import jobs
from thermoflow.session import fresh_dir


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, "f", line) for i, line in enumerate(lines)], "line_no long, src_file string, line string")


def record(device, day="5/1/2014", site="s"):
    return ",".join([day, site, device] + [str(i) for i in range(3, 17)])


def test_split_by_device_counts_a_record_with_a_carriage_return_once(spark):
    data = fresh_dir(spark, "split-tables")
    lines_df(spark, [record("7", site="a\rb"), record("7"), record("8")]).write.parquet(f"{data}/history_lines.parquet")
    assert sorted(tuple(r) for r in jobs.split_by_device(spark, data).collect()) == [("7", 2), ("8", 1)]
