"""Counts of points of interest within a radius of each outlet location.

A distance-only join would compare every outlet with every point. Instead
both sides get a grid cell: one cell is at least the radius in each
direction, so every pair within the radius lies in the same or a
neighbouring cell. Only the outlet side is expanded to its (up to) nine
neighbour cells, so each candidate pair meets exactly once in an equi-join,
and the haversine distance filters the candidates. Cell width follows the
largest absolute latitude that a pair can have, and longitude cells wrap at 180°.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .quality import null_safe_join, repeat_rows


def category_flags(tags: Column) -> list[Column]:
    """One boolean per category of ``config.POI_CATEGORIES`` (case-sensitive, untrimmed)."""
    flags = []
    for name, key, how, values in C.POI_CATEGORIES:
        v = tags.getItem(key)
        conds = [v.contains(x) if how == "contains" else (v == x) for x in values]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        flags.append(F.coalesce(cond, F.lit(False)).alias(name))
    return flags


def usable_pois(pois: DataFrame) -> DataFrame:
    """One row per poi_id with coordinates and at least one category flag."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    ok = (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & F.col("tags").isNotNull()
        & (F.size("tags") > 0)
    )
    flagged = pois.filter(ok).select("poi_id", "Latitude", "Longitude", *category_flags(F.col("tags")))
    # Rows equal in poi_id are copies: keep one per id.
    names = [c[0] for c in C.POI_CATEGORIES]
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.col(n)
    return flagged.dropDuplicates(["poi_id"]).filter(any_flag)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = C.EARTH_RADIUS_M) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_m * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _grid(points: DataFrame, radius_m: float) -> DataFrame:
    """One row: cell height and number of longitude cells."""
    height = radius_m / 111000.0
    # Points of interest farther from the equator than this are near no outlet.
    phi = F.radians(F.least(F.max(F.abs("Latitude")) + height, F.lit(90.0)))
    # Widest longitude gap of a pair within the radius at latitude phi, with 0.1% slack.
    s = math.sin(radius_m / (2 * C.EARTH_RADIUS_M))
    arg = F.lit(s) / F.cos(phi)
    dlon = F.when(arg >= 1, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(arg)) * 1.001)
    return points.agg(
        F.lit(height).alias("_h"),
        F.greatest(F.lit(1), F.floor(F.lit(360.0) / F.greatest(dlon, F.lit(height)))).cast("long").alias("_ncols"),
    )


def _cells(lat: Column, lon: Column) -> tuple[Column, Column]:
    width = F.lit(360.0) / F.col("_ncols")
    row = F.floor(lat / F.col("_h")).cast("long")
    col = F.pmod(F.floor((lon + 180.0) / width).cast("long"), F.col("_ncols"))
    return row, col


def poi_counts(points: DataFrame, pois: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per row of ``points`` (Outlet_ID, Latitude, Longitude; repeats kept), the
    number of distinct usable POIs within ``radius_m`` in each category."""
    names = [c[0] for c in C.POI_CATEGORIES]
    good = usable_pois(pois)
    # Exact repeats of a location share one computation and are expanded back at the end.
    distinct = points.groupBy("Outlet_ID", "Latitude", "Longitude").agg(F.count(F.lit(1)).alias("_mult"))
    valid = distinct.filter(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull() & ~F.isnan("Latitude") & ~F.isnan("Longitude")
    )
    grid = F.broadcast(_grid(valid, radius_m))

    prow, pcol = _cells(F.col("Latitude"), F.col("Longitude"))
    poi_side = good.crossJoin(grid).select(
        prow.alias("_row"),
        pcol.alias("_col"),
        F.col("Latitude").alias("_plat"),
        F.col("Longitude").alias("_plon"),
        *names,
    )
    orow, ocol = _cells(F.col("Latitude"), F.col("Longitude"))
    near_cols = F.array_distinct(
        F.array(*[F.pmod(ocol + d, F.col("_ncols")) for d in (-1, 0, 1)])
    )
    out_side = (
        valid.crossJoin(grid)
        .select("Outlet_ID", "Latitude", "Longitude", orow.alias("_orow"), near_cols.alias("_cols"))
        .select(
            "Outlet_ID",
            "Latitude",
            "Longitude",
            F.explode(F.array(*[F.col("_orow") + d for d in (-1, 0, 1)])).alias("_row"),
            "_cols",
        )
        .select("Outlet_ID", "Latitude", "Longitude", "_row", F.explode("_cols").alias("_col"))
    )
    pairs = out_side.join(poi_side, ["_row", "_col"], "inner").filter(
        haversine_m(F.col("Latitude"), F.col("Longitude"), F.col("_plat"), F.col("_plon")) <= radius_m
    )
    counts = pairs.groupBy("Outlet_ID", "Latitude", "Longitude").agg(
        *[F.count(F.when(F.col(n), F.lit(1))).alias(n) for n in names]
    )
    keys = ["Outlet_ID", "Latitude", "Longitude"]
    full = null_safe_join(distinct, counts, keys, "left")
    expanded = repeat_rows(full, "_mult")
    return expanded.select(*keys, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


POI_COLUMNS = [c[0] for c in C.POI_CATEGORIES]
