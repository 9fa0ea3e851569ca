"""Keyed upsert laws on a table of Parquet files."""

import datetime

import pytest
from pyspark.errors import AnalysisException

from thermoflow import schemas as S
from thermoflow.operators.upsert import merge_keyed
from thermoflow.plans.jobs import readings_table
from thermoflow.session import fresh_dir

D1, D2, D3 = datetime.date(2014, 5, 1), datetime.date(2014, 5, 2), datetime.date(2014, 5, 3)


def rows(spark, data):
    return spark.createDataFrame(data, S.STORED_READINGS)


def stored(spark):
    return rows(spark, [("A", D1, 1, 1.0, 1.0, 1.0, "old A", 3, 10),
                        ("B", D1, 2, 2.0, 2.0, 2.0, "old B", 0, 900),
                        ("C", D2, 3, 3.0, 3.0, 3.0, None, 1, 5),
                        ("E", D3, 4, 4.0, 4.0, 4.0, "old E", 1, 6)])


BATCH = [("A", D1, 10, 1.5, 1.5, 1.5, None, 3, 11),     # newer in the same partition: wins
         ("A", D1, 11, 1.6, 1.6, 1.6, "x", 3, 9),       # older than both
         ("B", D1, 12, 2.5, 2.5, 2.5, "new B", 0, 900),  # exact tie: the batch wins
         ("D", D2, 13, 4.0, 4.0, 4.0, "new D", 2, 1),
         ("C", D2, 14, 3.5, 3.5, 3.5, "older C", 0, 99)]  # lower partition: loses


def table_rows(spark, table):
    return sorted(tuple(r) for r in table.scan(spark).collect())


def new_table(spark):
    table = readings_table(fresh_dir(spark, "table-test"))
    table.create(stored(spark))
    return table


def test_upsert_newest_wins_whole_row(spark):
    table = new_table(spark)
    table.upsert(rows(spark, BATCH))
    got = {r[0]: r for r in table_rows(spark, table)}
    assert got["A"][2] == 10 and got["A"][6] is None          # NULL state overwrites the address
    assert got["B"][6] == "new B"
    assert got["C"][6] is None and got["C"][2] == 3
    assert got["D"][6] == "new D"
    assert got["E"][6] == "old E"                              # the batch has no row of this date
    assert len(got) == 5


def test_upsert_is_idempotent_and_order_free(spark):
    once, twice, parts = new_table(spark), new_table(spark), new_table(spark)
    once.upsert(rows(spark, BATCH))
    for _ in range(2):
        twice.upsert(rows(spark, BATCH))
    for piece in (BATCH[3:], BATCH[:1], BATCH[1:3], []):
        parts.upsert(rows(spark, piece))
    assert table_rows(spark, once) == table_rows(spark, twice) == table_rows(spark, parts)


def test_upsert_leaves_files_of_other_dates_alone(spark):
    table = new_table(spark)
    files = lambda: {r[0] for r in table.scan(spark).where("rundate = '2014-05-03'").select("_metadata.file_path").collect()}
    before = files()
    table.upsert(rows(spark, BATCH))
    assert files() == before


def test_repeated_batch_uses_the_rows_merged_before_it_was_interrupted(spark):
    table, staging = new_table(spark), fresh_dir(spark, "staging-test")
    merged = merge_keyed(stored(spark).where("rundate < '2014-05-03'"), rows(spark, BATCH), S.READING_KEY, S.TOPIC_ORDER)
    merged.write.parquet(f"{staging}/merged-0")
    # As after a stop in the middle of the replacement: one date's rows are gone.
    broken = readings_table(fresh_dir(spark, "table-test"))
    broken.create(stored(spark).where("rundate <> '2014-05-01'"))
    broken.upsert(rows(spark, BATCH), staging=staging)
    table.upsert(rows(spark, BATCH))
    assert table_rows(spark, broken) == table_rows(spark, table)


def test_scan_of_a_missing_table_is_empty_and_create_refuses_an_existing_one(spark):
    assert readings_table(fresh_dir(spark, "no-table")).scan(spark).count() == 0
    table = new_table(spark)
    with pytest.raises(AnalysisException):
        table.create(stored(spark))
