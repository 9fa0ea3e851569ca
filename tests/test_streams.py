"""Streaming jobs: several micro-batches, restarts from the checkpoint, equality with batch jobs."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from thermoflow import schemas as S
from thermoflow.operators.geocode import PlaceIndex
from thermoflow.plans.ingest import locate_batch, parse_records, readings_of
from thermoflow.plans import jobs, streams
from thermoflow.plans.jobs import readings_table
from thermoflow.session import folder_size, fresh_dir
from thermoflow.sources.topic import Topic, publish, read_messages, stream_records
from thermoflow.streaming import replay
from thermoflow.streaming.ingest import Trigger, parse_stream, preview_stream, run_to_end, upsert_stream
from thermoflow.streaming.replay import replay_stream

from .conftest import rows_of, write_files

ONCE = Trigger(available_now=True)


def line(day, device, runtime, lat=40.0, lon=-84.0):
    return ",".join([day, "site", device, str(lat), str(lon), "cool", "1.5", str(runtime)] + ["0"] * 6 +
                    ["2.5", "fw", "0.1"])


# Made-up telemetry records for the test; three files make three micro-batches.
BATCHES = [
    [("5/1/2014", "D1", "10.5"), ("5/1/2014", "D2", "20"), ("bad", "", "x")],
    [("5/1/2014", "D1", "11"), ("5/2/2014", "D1", "12"), ("", "D3", "1")],
    [("5/1/2014", "D2", "21"), ("short,line", None, None)],
]


def write_topic(spark, folder):
    offset = 0
    for i, batch in enumerate(BATCHES):
        data = []
        for day, device, runtime in batch:
            value = line(day, device, runtime) if device is not None else day
            data.append((None, value, "hvac-raw", 0, offset, datetime.datetime(2014, 5, 1)))
            offset += 1
        data.append((None, "smoke", "hvac-smoke", 0, offset, datetime.datetime(2014, 5, 1)))
        offset += 1
        spark.createDataFrame(data, S.TOPIC_RECORD).coalesce(1).write.parquet(f"{folder}/batch={i}")


def places(spark):
    return PlaceIndex(spark.createDataFrame([(1, 40.0, -84.0, "Place 1", None)], S.PLACES), 25.0)


def test_upsert_stream_restart_equals_batch(spark):
    work = fresh_dir(spark, "stream-test")
    write_topic(spark, f"{work}/topic")
    topic = Topic(path=f"{work}/topic")
    table = readings_table(f"{work}/table")
    start = lambda trigger: upsert_stream(stream_records(spark, topic, max_per_trigger=1), table, f"{work}/cp",
                                          rejects_out=f"{work}/rejects", places=places(spark), trigger=trigger)
    first = start(Trigger("1 second"))
    first.processAllAvailable()
    first.stop()
    run_to_end(start(ONCE))
    records = spark.read.schema(S.TOPIC_RECORD).parquet(f"{work}/topic").where("topic = 'hvac-raw'")
    batch = locate_batch(readings_of(parse_records(records)), places(spark))
    assert sorted(tuple(r) for r in table.scan(spark).collect()) == sorted(tuple(r) for r in batch.collect())
    got = {(r.icdid, r.rundate.isoformat()): r.runtime for r in table.scan(spark).collect()}
    assert got == {("D1", "2014-05-01"): 11, ("D2", "2014-05-01"): 21, ("D1", "2014-05-02"): 12}
    rejects = spark.read.parquet(f"{work}/rejects")
    assert sorted(r.reason for r in rejects.collect()) == ["bad_number", "missing_key", "short_record"]


def test_parse_stream_restart_neither_loses_nor_repeats(spark):
    work = fresh_dir(spark, "parse-stream-test")
    write_topic(spark, f"{work}/topic")
    start = lambda trigger: parse_stream(stream_records(spark, Topic(path=f"{work}/topic"), max_per_trigger=1),
                                         f"{work}/out", f"{work}/rej", f"{work}/cp", trigger)
    first = start(Trigger("1 second"))
    first.processAllAvailable()
    first.stop()
    run_to_end(start(ONCE))
    out = spark.read.parquet(f"{work}/out")
    # The reading without a date stays: only the upsert needs a key.
    assert out.count() == 6 and out.select("offset").distinct().count() == 6
    assert sorted(r.reason for r in spark.read.parquet(f"{work}/rej").collect()) == ["bad_number", "short_record"]


STREAM_JOBS = [streams.topic_source, streams.micro_batch_stream, streams.stream_preview, streams.stream_upsert,
               streams.ingest_readings_stream]


@pytest.mark.parametrize("layout", ["one file", "folder", "empty"])
def test_stream_jobs_read_every_layout_of_the_topic_table(spark, layout):
    data = fresh_dir(spark, "tables").removeprefix("file:")
    write_topic(spark, f"{data}/batches")
    records = spark.read.schema(S.TOPIC_RECORD).parquet(f"{data}/batches")
    if layout == "one file":
        pq.write_table(records.toArrow(), f"{data}/topic_messages.parquet")
    else:
        records.where("true" if layout == "folder" else "false").repartition(3).write.parquet(f"{data}/topic_messages.parquet")
    spark.createDataFrame([(1, 40.0, -84.0, "Place 1", None)], S.PLACES).write.parquet(f"{data}/places.parquet")
    spark.createDataFrame([("Z", datetime.date(2014, 5, 3), 1, 1.0, 1.0, 1.0, None, 0, 0)], S.STORED_READINGS) \
         .write.parquet(f"{data}/stored_readings.parquet")
    counts = [job(spark, data).count() for job in STREAM_JOBS]
    assert counts == ([0, 0, 0, 1, 1] if layout == "empty" else [8, 6, 8, 4, 4])
    assert sorted(tuple(r) for r in streams.ingest_readings_stream(spark, data).collect()) == \
        sorted(tuple(r) for r in jobs.ingest_readings(spark, data).collect())


def test_preview_shows_the_first_messages_of_every_batch(spark):
    work = fresh_dir(spark, "preview-test")
    write_topic(spark, f"{work}/topic")
    run_to_end(preview_stream(stream_records(spark, Topic(path=f"{work}/topic"), max_per_trigger=1), f"{work}/out",
                              f"{work}/cp", n=2, trigger=ONCE, show=False))
    shown = spark.read.parquet(f"{work}/out").select("batch_id", "offset").collect()
    by_batch = {}
    for r in shown:
        by_batch.setdefault(r.batch_id, set()).add(r.offset)
    assert sorted(map(sorted, by_batch.values())) == [[0, 1], [4, 5], [8, 9]]


def test_replay_restart_publishes_each_line_once_in_file_order(spark):
    work = fresh_dir(spark, "replay-test")
    write_files(f"{work}/split", {"device=A/part-00000.csv": ["a1", "a2", "a3"], "B/part-00000.csv": ["b1", ""],
                                  "C/part-00001.csv": ["c1"], "C/notes.txt": ["x"], "C/retry/part-00002.csv": ["deep"]})
    topic = Topic(path=f"{work}/topic")
    start = lambda trigger: replay_stream(spark, f"{work}/split", topic, f"{work}/cp", files_per_trigger=1, trigger=trigger)
    first = start(Trigger("1 second"))
    first.processAllAvailable()
    first.stop()
    run_to_end(start(ONCE))
    sent = read_messages(spark, topic).orderBy("key", "source", "line_no").collect()
    assert [(m.key, m.value) for m in sent] == [("A", "a1"), ("A", "a2"), ("A", "a3"), ("B", "b1"), ("B", ""), ("C", "c1")]


def test_large_folders_are_replayed_in_few_triggers(spark, monkeypatch):
    monkeypatch.setattr(replay, "MOST_TRIGGERS", 3)
    work = fresh_dir(spark, "replay-folder-test")
    write_files(f"{work}/split", {f"device=D{i}/part-00000.csv": [f"{i}a", f"{i}b"] for i in range(9)})
    topic = Topic(path=f"{work}/topic")
    replay.replay_folder(spark, f"{work}/split", topic, f"{work}/cp", files_per_trigger=1)
    assert folder_size(spark, topic.path) == 3
    assert sorted((m.key, m.value) for m in read_messages(spark, topic).collect()) == \
        [(f"D{i}", f"{i}{x}") for i in range(9) for x in "ab"]


def test_history_day_is_chained_in_few_triggers(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(replay, "MOST_TRIGGERS", 2)
    work = fresh_dir(spark, "chain-test")
    folder = sf_dir.replace("sf0.01", "sf0.001")
    table = streams.history_to_table(spark, folder, files_per_trigger=1, work=work)
    assert folder_size(spark, f"{work}/topic") <= 3
    assert rows_of(table.collect()) == rows_of(streams.history_to_table(spark, folder, work=work).collect())


def test_published_messages_keep_keys_and_order(spark):
    topic = Topic(path=fresh_dir(spark, "publish-test"))
    rows = [(None if i % 5 == 0 else "" if i % 5 == 1 else f"k{i % 4}", str(i), "f", i) for i in range(400)]
    publish(spark.createDataFrame(rows, S.MESSAGE).repartition(7), topic)
    assert [tuple(r) for r in read_messages(spark, topic).orderBy("line_no").collect()] == rows
    assert read_messages(spark, Topic(path=fresh_dir(spark, "nothing"))).count() == 0


EXPORTS = {"a.csv": ["run_date,site,icdid", "5/1/2014,s,7,1", "5/2/2014,s,7,2", '5/1/2014,"s, t",8,3\r'],
           "b.csv": ["RUN_DATE", "5/1/2014,s,7,4", "5/1/2014,s,,5", "", "5/1/2014,s,7,6"]}


def test_arriving_exports_add_up_to_the_split_of_the_day(spark, sf_dir):
    arrived = streams.split_arriving_exports(spark, sf_dir)
    assert {r.src_file for r in arrived.collect()} <= {r.src_file for r in jobs.history(spark, sf_dir).select("src_file").distinct().collect()}
    total = arrived.groupBy("device").agg(F.sum("n_records").alias("n_records"))
    assert sorted(tuple(r) for r in total.collect()) == sorted(tuple(r) for r in jobs.prepare_day(spark, sf_dir).collect())
