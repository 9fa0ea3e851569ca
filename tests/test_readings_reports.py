"""Outages, medians, reconciliation, table versions and recovered rejects on hand-made rows."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from thermoflow import schemas as S
from thermoflow.operators.medians import medians
from thermoflow.operators.outages import device_outages
from thermoflow.operators.readings import parse_quoted, with_key_check
from thermoflow.operators.reconcile import differences
from thermoflow.operators.versions import table_versions
from thermoflow.plans import jobs

from .conftest import rows_of

DAY = datetime.date(2014, 5, 1)
NAN, INF = float("nan"), float("inf")


def day(n):
    return DAY + datetime.timedelta(days=n)


def test_outages_equal_a_day_by_day_loop(spark):
    rng = random.Random(4)
    # Made-up devices: one steady, one with a single reading, one that starts after the last day, one repeated row.
    present = {"steady": range(31), "7": [0], "007": [3, 3, 5, 30], " 7 ": [31, 35],
               **{f"d{i}": sorted(rng.sample(range(40), rng.randint(1, 25))) for i in range(30)}}
    rows = [(d, day(n), 1, 1.0, 1.0, 1.0, f"{d}@{n}" if n % 3 else None, 0, n) for d, days in present.items() for n in days]
    want = []
    for device, days in present.items():
        known = [n for n in days if n <= 30]
        run = None
        for n in range(known[0] if known else 31, 31):
            if n in known:
                run = None
                last = n
            elif run is None:
                run = [device, day(n), day(n), 1, n == 30, f"{device}@{last}" if last % 3 else None]
                want.append(run)
            else:
                run[2:5] = [day(n), run[3] + 1, n == 30]
    got = device_outages(spark.createDataFrame(rows, S.STORED_READINGS).repartition(5), day(30))
    assert rows_of(got.collect()) == rows_of(want)
    assert device_outages(spark.createDataFrame([], S.STORED_READINGS), day(30)).count() == 0


def test_medians_equal_sorted_middles_also_in_large_groups(spark):
    rng = random.Random(5)
    groups = {"one": [3.0], "two": [1.0, 4.0], "odd": [5.0, -1.0, 2.0], "ties": [2.0] * 7 + [3.0] * 7, None: [0.5, INF, NAN, 1.5, None],
              "nothing": [NAN, None, -INF], "large": [rng.gauss(0, 1e6) for _ in range(60_001)],
              "large even": [float(rng.randint(0, 9000)) for _ in range(60_000)], "two values": [1.0] * 20_000 + [2.0] * 20_000}
    df = spark.createDataFrame([(g, v, 1.0) for g, values in groups.items() for v in values], "g string, v double, w double")
    got = {r.g: (r.v, r.w) for r in medians(df.repartition(9), ["g"], ["v", "w"]).collect()}
    finite = {g: [v for v in values if v is not None and abs(v) < INF] for g, values in groups.items()}
    assert got == {g: (statistics.median(v) if v else None, 1.0) for g, v in finite.items()}


def test_differences_name_each_kind(spark):
    table = "k string, a double, b string"
    expected = spark.createDataFrame([("same", NAN, None), ("zero", 0.0, "x"), ("value", 1.0, "x"), ("null", 1.0, None),
                                      ("both", NAN, "x"), ("gone", None, None)], table)
    actual = spark.createDataFrame([("same", NAN, None), ("zero", -0.0, "x"), ("value", 1.5, "x"), ("null", 1.0, ""),
                                    ("both", None, "y"), ("extra", None, None)], table)
    got = {r.k: (r.status, r.differing) for r in differences(expected, actual, ["k"], ["a", "b"]).collect()}
    assert got == {"value": ("different", ["a"]), "null": ("different", ["b"]), "both": ("different", ["a", "b"]),
                   "gone": ("missing", []), "extra": ("surplus", [])}


def test_versions_count_inserted_and_replaced_rows(spark):
    existing = spark.createDataFrame([("A", DAY, 1, 5), ("B", DAY, 0, 5)], "k string, p date, part int, pos long")
    incoming = spark.createDataFrame([
        ("A", DAY, 1, 5, day(1)),                          # an exact tie replaces
        ("B", DAY, 0, 4, day(1)),                          # older: changes nothing
        ("C", day(9), 0, 1, day(3)), ("C", day(9), 0, 2, day(3)),
        ("A", DAY, 1, 4, day(5)),                          # a batch without any change still makes a version
        ("B", DAY, 2, 0, day(6)), ("D", DAY, 0, 0, day(6))], "k string, p date, part int, pos long, batch date")
    got = table_versions(existing, incoming, ["k", "p"], ["part", "pos"], "batch", "p").collect()
    assert rows_of(got) == rows_of([(0, None, DAY, 2, 2), (1, day(1), DAY, 2, 1), (2, day(3), day(9), 1, 1), (4, day(6), DAY, 3, 2)])


def quoted_line(device, site='"North, wing"', sep=",", runtime="12.5"):
    return sep.join(["5/1/2014", site, device, "40.0", "-84.0", "cool", "1.5", runtime] + ["0"] * 6 + ["2.5", "fw", "0.1"])


# Made-up records with deliberately odd separators, and whether a reading is found in them.
REREAD = [(quoted_line("D1"), True), (quoted_line("D2", site="s", sep="\t") + "\r", True), (quoted_line("D3", site='"a\tb"'), True),
          (quoted_line("D4", runtime="n/a"), False), (quoted_line(""), False), (quoted_line('""'), False), (None, False), ("", False),
          ("   ", False), ("a,b", False), (quoted_line("D5").replace("5/1/2014", "unknown"), False),
          (quoted_line("D6") + ",more,fields", True), (",,,", False)]


def test_records_are_read_again_with_quotes_and_tabs(spark):
    df = spark.createDataFrame([(i, value) for i, (value, _) in enumerate(REREAD)], "i int, value string")
    got = {r.i: r for r in with_key_check(parse_quoted(df, "value")).collect()}
    assert [got[i].reason is None for i in range(len(REREAD))] == [found for _, found in REREAD]
    assert got[1].icdid == "D2" and got[1].runtime == 12 and got[1].kw_dt_seer_by_dd_sqft == 0.1


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_recovered_and_remaining_rejects_are_the_rejects_of_the_ingest(spark, folder, request):
    folder = request.getfixturevalue(folder)
    recovered = jobs.recover_rejects(spark, folder).persist()
    counts = {r.outcome: r.n_records for r in jobs.ingest_outcome_counts(spark, folder).collect()}
    by_reason = {r.reason: r["count"] for r in recovered.groupBy("reason").count().collect()}
    assert by_reason == {k: v for k, v in counts.items() if k != "accepted" and v}
    assert recovered.where("recovered").count() > 0
    assert recovered.where("recovered and (icdid is null or icdid = '' or rundate is null or runtime is null)").count() == 0
    assert recovered.where("not recovered and (icdid is not null or rundate is not null or runtime is not null or state is not null)").count() == 0
    recovered.unpersist()


@pytest.mark.parametrize("job,dirs", [(jobs.split_by_device, {"device": "_c2"}), (jobs.prepare_day, {"device": "_c2"}),
                                      (jobs.split_history_by_day, {"day_text": "_c0", "device": "_c2"})])
def test_split_jobs_write_every_kept_record(spark, sf_dir, job, dirs):
    folder = sf_dir.replace("sf0.01", "sf0.001")
    kept = jobs.csv_scan(spark, folder)
    if job is not jobs.split_by_device:
        kept = kept.where("_c0 <> 'run_date'")
    if job is jobs.prepare_day:
        kept = kept.where("_c0 = '5/1/2014'")
    for column in dirs.values():
        kept = kept.where(F.col(column).isNotNull())
    want = kept.groupBy(*[F.col(c).alias(d) for d, c in dirs.items()]).count()
    assert rows_of(job(spark, folder).collect()) == rows_of(want.collect())
