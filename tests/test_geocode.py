"""Nearest-place lookup against a brute-force search."""

import math
import random

from pyspark.sql import functions as F

from thermoflow.functions.geo import EARTH_RADIUS_KM
from thermoflow.operators.geocode import PlaceIndex
from thermoflow.session import fresh_dir

PLACES_SCHEMA = "place_id long, lat double, lon double, formatted_address string"


def haversine(lat1, lon1, lat2, lon2):
    if not all(math.isfinite(x) for x in (lat1, lon1, lat2, lon2)):
        return math.nan
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    h = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h)) if h <= 1 else math.nan


def brute_nearest(point, places, max_km):
    best = None
    for pid, plat, plon, _ in places:
        d = round(haversine(point[0], point[1], plat, plon), 6)
        if d <= max_km and (best is None or (d, pid) < best):
            best = (d, pid)
    return None if best is None else best[1]


def test_nearest_equals_brute_force(spark):
    rng = random.Random(7)
    places = []
    for pid in range(300):
        lat = rng.choice([rng.uniform(-90, 90), rng.uniform(85, 90), rng.uniform(-90, -85)])
        lon = rng.choice([rng.uniform(-180, 180), rng.uniform(179, 180), rng.uniform(-180, -179)])
        places.append((pid, lat, lon, f"place {pid}"))
    points = []
    for i in range(600):
        p = places[rng.randrange(len(places))]
        points.append((i, p[1] + rng.uniform(-0.4, 0.4), p[2] + rng.uniform(-0.4, 0.4)))
    points += [(1000, float("nan"), 1.0), (1001, 1.0, float("inf")), (1002, 0.0, 0.0)]
    for max_km in (25.0, 60.0):
        index = PlaceIndex(spark.createDataFrame(places, PLACES_SCHEMA), max_km)
        df = spark.createDataFrame(points, "id int, lat double, lon double")
        got = {r.id: r.place_id for r in index.nearest(df).collect()}
        want = {i: brute_nearest((lat, lon), places, max_km) for i, lat, lon in points}
        assert got == want


def test_ties_antimeridian_and_no_match(spark):
    places = [(5, 10.0, 20.1, "east"), (3, 10.0, 19.9, "west"), (9, 0.0, 179.99, "across"),
              (4, 50.0, 50.0, None)]
    index = PlaceIndex(spark.createDataFrame(places, PLACES_SCHEMA), 25.0)
    pts = spark.createDataFrame([(1, 10.0, 20.0), (2, 0.0, -179.99), (3, -40.0, -40.0), (4, 50.0, 50.0)],
                                "id int, lat double, lon double")
    got = {r.id: (r.place_id, r.state) for r in index.nearest(pts).collect()}
    assert got == {1: (3, "west"), 2: (9, "across"), 3: (None, None), 4: (4, None)}


def test_candidates_rank_one_is_nearest(spark):
    places = [(1, 40.0, -84.0, "a"), (2, 40.05, -84.0, "b"), (3, 40.1, -84.0, "c")]
    index = PlaceIndex(spark.createDataFrame(places, PLACES_SCHEMA), 25.0)
    pts = spark.createDataFrame([(40.06, -84.0)], "lat double, lon double")
    found = index.candidates(pts).orderBy("distance_km").collect()
    assert [r.place_id for r in found] == [2, 3, 1]


def test_plan_has_no_nested_loop(spark):
    index = PlaceIndex(spark.createDataFrame([(1, 1.0, 1.0, "a")], PLACES_SCHEMA), 25.0)
    df = spark.range(10).select(F.col("id"), (F.col("id") / 10.0).alias("lat"), (F.col("id") / 7.0).alias("lon"))
    plan = index.nearest(df)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_broadcast_places_leave_the_readings_in_place(spark):
    path = fresh_dir(spark, "places") + "/table"
    spark.createDataFrame([(1, 1.0, 1.0, "a")], PLACES_SCHEMA).write.parquet(path)
    index = PlaceIndex(spark.read.parquet(path), 25.0)
    df = spark.range(10).select("id", (1 + F.col("id") / 1000).alias("lat"), (1 + F.col("id") / 1000).alias("lon"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = {}
    try:
        for limit in ("1g", "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            found = index.nearest(df)
            plans[limit] = found._jdf.queryExecution().executedPlan().toString()
            assert {r.place_id for r in found.collect()} == {1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans["1g"].count("Exchange hashpartitioning") == 1  # the places, by cell
    assert plans["-1"].count("Exchange hashpartitioning") == 2 and "SortMergeJoin" in plans["-1"]
