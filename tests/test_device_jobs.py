"""Alarms, filled addresses, ranks, erasure and live status on rows made up for the tests."""

import datetime
import random
import statistics

from pyspark.sql import functions as F

from thermoflow import schemas as S
from thermoflow.operators.addresses import nearest_addresses
from thermoflow.operators.alarms import consumption_alarms
from thermoflow.operators.erase import line_names, path_names
from thermoflow.operators.ranking import descending_ranks
from thermoflow.plans import jobs
from thermoflow.session import fresh_dir
from thermoflow.sources.topic import Topic, stream_records
from thermoflow.streaming.ingest import Trigger, run_to_end
from thermoflow.streaming.status import device_status, outcome_stream, status_stream

from .conftest import rows_of

ONCE = Trigger(available_now=True)
START = datetime.date(2014, 3, 1)


def day(n):
    return START + datetime.timedelta(days=n)


def test_alarms_equal_a_loop_over_earlier_days(spark):
    rng = random.Random(3)
    values = {(d, n): rng.choice([1.0, 1.5, 2.0, 9.0, -3.0, 0.0, float("nan"), float("inf")])
              for d in ("a", "0a", " a ") for n in range(120) if rng.random() < 0.5}
    want = []
    for (d, n), v in values.items():
        before = [values[d, m] for m in range(n - 30, n) if abs(values.get((d, m), float("nan"))) < float("inf")]
        if abs(v) < float("inf") and len(before) >= 5 and 0 < statistics.median(before) * 4 < v:
            want.append((d, day(n), v, statistics.median(before), len(before)))
    df = spark.createDataFrame([(d, day(n), v) for (d, n), v in values.items()], "icdid string, rundate date, kw_dt_seer_by_dd_sqft double")
    assert want and rows_of(consumption_alarms(df).collect()) == rows_of(want)
    assert consumption_alarms(df.where("false")).count() == 0


def test_addresses_come_from_the_nearest_day(spark):
    rows = [("a", 0, None), ("a", 2, "x"), ("a", 3, None), ("a", 4, ""), ("a", 9, None), ("a", 200, None), ("b", 2, None), (" a", 1, "other")]
    df = spark.createDataFrame([(d, day(n), s) for d, n, s in rows], "icdid string, rundate date, state string")
    got = {(r.icdid, r.rundate): (r.state, r.source_rundate) for r in nearest_addresses(df).collect()}
    assert got == {("a", day(0)): ("x", day(2)), ("a", day(3)): ("x", day(2)), ("a", day(9)): ("", day(4)),
                   ("a", day(200)): ("", day(4)), ("b", day(2)): (None, None)}


def test_ranks_in_one_dominant_group(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 400))) for g in [None] * 50 + ["large"] * 5000 + ["one"]]
    got = descending_ranks(spark.createDataFrame(rows, "g string, v double").repartition(7), "g", "v").collect()
    assert {(r.g, r.v): r["rank"] for r in got} == {(g, v): 1 + sum(h == g and w > v for h, w in rows) for g, v in set(rows)}
    assert len(got) == len(set(rows))


def test_lines_and_paths_that_name_a_device(spark):
    lines = {'5/1/2014,site,42,1': True, '5/1/2014,"a, b",42': True, "5/1/2014\tsite\t42\t1": True, "5/1/2014,42,7": False,
             "5/1/2014,site,042": False, "5/1/2014,site, 42": False, "": False, "42": False, None: False, '5/1/2014,site,"42"\r': True}
    paths = {"/day/device=42/part-0.csv": True, "/day/42/part-0.csv": True, "/day/device=042/part-0.csv": False, "/day/7/42": False}
    lines_df = spark.createDataFrame([(x,) for x in lines], "x string").select("x", line_names(F.col("x"), ["42"]).alias("y"))
    paths_df = spark.createDataFrame([(x,) for x in paths], "x string").select("x", path_names(F.col("x"), ["42"]).alias("y"))
    assert {r.x: r.y for r in lines_df.collect()} == lines
    assert {r.x: r.y for r in paths_df.collect()} == paths


def test_second_erasure_removes_nothing_and_keeps_other_rows(spark, odd_dir):
    first, second = fresh_dir(spark, "first"), fresh_dir(spark, "second")
    jobs.tables_without(spark, odd_dir, first)
    jobs.tables_without(spark, first, second)
    for table in ("history_lines", "topic_messages", "device_file_lines", "stored_readings"):
        before, once, twice = (jobs.read_table(spark, d, table) for d in (odd_dir, first, second))
        assert once.exceptAll(before).count() == 0 and once.count() == twice.count() <= before.count()


def test_status_counts_a_record_once_over_restarts(spark):
    work = fresh_dir(spark, "status-test")
    at = datetime.datetime(2014, 5, 1)
    line = lambda device, runtime: ",".join(["5/1/2014", '"Hall"', device, "40", "-84", "cool", "1.5", runtime] + ["0"] * 6 + ["2.5", "fw", "0.1"])
    record = lambda offset, value, hours: (None, value, "hvac-raw", 0, offset, at + datetime.timedelta(hours=hours))
    batches = [[record(1, line("D1", "10"), 5), record(2, line("D2", "x"), 1), record(3, None, 1), record(4, "run_date,site,icdid", 1)],
               [record(1, line("D1", "10"), 5), record(5, line("D1", "7"), 2), record(6, line("D1", "bad"), 9)],
               [record(2, line("D2", "x"), 1), record(7, line("D2", "3"), 0)]]
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.TOPIC_RECORD).coalesce(1).write.parquet(f"{work}/topic/batch={i}")
        run_to_end(outcome_stream(stream_records(spark, Topic(path=f"{work}/topic")), f"{work}/outcomes", f"{work}/c1", ONCE))
        run_to_end(status_stream(spark, f"{work}/outcomes", f"{work}/status", f"{work}/c2", ONCE))
        found = device_status(spark, f"{work}/status").collect()
        seen.append({r.icdid: (r.n_records, r.n_rejected, r.last_seen.hour, r.runtime) for r in found})
    assert seen == [{"D1": (1, 0, 5, 10), "D2": (1, 1, 1, None)}, {"D1": (3, 1, 9, 10), "D2": (1, 1, 1, None)},
                    {"D1": (3, 1, 9, 10), "D2": (2, 1, 1, 3)}]
