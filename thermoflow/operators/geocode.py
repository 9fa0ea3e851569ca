"""Reverse geocoding against a places table: nearest place within a radius.

Places are copied into the 27 grid cells around their own (see
`functions.geo`), and points meet them through an equi-join on the cell of the
point followed by the exact haversine test, so no pairing of every point with
every place is ever formed.  Spark broadcasts the copied places if they are
small; otherwise both sides are shuffled on the cell and adaptive execution
splits hot cells.

Distances are rounded to six decimals of a kilometre before comparing; the
nearest place wins and ties go to the lower `place_id`.  NaN or infinite
coordinates match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.geo import cell_columns, cell_size, haversine_km

_CELLS = ["_cx", "_cy", "_cz"]


class PlaceIndex:
    """Places prepared for radius lookups of `max_km` kilometres."""

    def __init__(self, places: DataFrame, max_km: float):
        self.max_km = float(max_km)
        size = cell_size(self.max_km)
        cells = cell_columns(F.col("lat"), F.col("lon"), size)
        region = F.col("region") if "region" in places.columns else F.lit(None).cast("string")
        own = places.select(F.col("place_id").alias("_pid"), F.col("lat").alias("_plat"),
                            F.col("lon").alias("_plon"), F.col("formatted_address").alias("_paddr"),
                            region.alias("_pregion"), *[c.alias(n) for c, n in zip(cells, _CELLS)]).where(F.col("_cx").isNotNull())
        shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                           for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])
        copied = (own.select("*", F.explode(shifts).alias("_d"))
                     .select("_pid", "_plat", "_plon", "_paddr", "_pregion",
                             (F.col("_cx") + F.col("_d.dx")).alias("_cx"),
                             (F.col("_cy") + F.col("_d.dy")).alias("_cy"),
                             (F.col("_cz") + F.col("_d.dz")).alias("_cz")))
        self.cells = copied
        self._size = size

    def _point_cells(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        cells = cell_columns(F.col(lat), F.col(lon), self._size)
        return df.select("*", *[c.alias(n) for c, n in zip(cells, _CELLS)])

    def _distance(self, lat: str, lon: str) -> Column:
        return F.round(haversine_km(F.col(lat), F.col(lon), F.col("_plat"), F.col("_plon")), 6)

    def candidates(self, points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Points joined to every place in range: point columns + place_id, formatted_address, distance_km."""
        cols = points.columns
        joined = self._point_cells(points, lat, lon).join(self.cells, _CELLS, "inner")
        return (joined.withColumn("distance_km", self._distance(lat, lon))
                      .where(F.col("distance_km") <= F.lit(self.max_km))
                      .select(*cols, F.col("_pid").alias("place_id"),
                              F.col("_paddr").alias("formatted_address"), "distance_km"))

    def nearest(self, df: DataFrame, lat: str = "lat", lon: str = "lon", region: bool = False) -> DataFrame:
        """`df` plus `place_id` and `state` (the nearest place's address) per row, NULL when none is in range.

        With `region`, the nearest place's region follows as `region`.

        Each row meets the places around its cell as one array and picks the nearest there,
        so with broadcast places the rows of `df` are not shuffled.
        """
        place = F.struct("_pid", "_plat", "_plon", "_paddr", *(["_pregion"] if region else []))
        around = self.cells.groupBy(*_CELLS).agg(F.collect_list(place).alias("_places"))
        ranked = F.transform("_places", lambda p: F.struct(
            F.round(haversine_km(F.col(lat), F.col(lon), p["_plat"], p["_plon"]), 6).alias("d"),
            p["_pid"].alias("id"), p["_paddr"].alias("addr"),
            *([p["_pregion"].alias("region")] if region else [])))
        best = F.array_min(F.filter(ranked, lambda c: c["d"] <= F.lit(self.max_km)))
        joined = self._point_cells(df, lat, lon).join(around, _CELLS, "left").select(*df.columns, best.alias("_best"))
        return joined.select(*df.columns, F.col("_best.id").alias("place_id"), F.col("_best.addr").alias("state"),
                             *([F.col("_best.region").alias("region")] if region else []))
