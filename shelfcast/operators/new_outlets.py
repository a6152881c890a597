"""Potential of outlets without sales, learned from comparable outlets.

A linear model of the logarithm of potential knows an outlet's size, type,
coolers, location and surroundings. Outlets with sales are dealt into
``FOLDS`` groups, and each group is estimated by a model of the others, so
their estimates show how well the model does on outlets it has not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, LATITUDE_RANGE, LONGITUDE_RANGE, MAP_TYPE_CODES, SIZE_MULTIPLIERS
from .quantiles import exact_quantiles
from .regression import moments
from .spatial import POI_COLUMNS

FOLDS = 5
RIDGE = 1.0
FLAGS = {"Outlet_Size": [s for s in SIZE_MULTIPLIERS if s != "Medium"], "Outlet_Type": list(MAP_TYPE_CODES)}
TRAITS = [*(v for values in FLAGS.values() for v in values), "coolers", "located", "north", "east", *POI_COLUMNS]


def _exact(c: Column) -> Column:
    """``c`` in decimals, whose sums don't depend on the order of rows; 0 where it is missing."""
    return F.coalesce(F.round(c, 4).cast("decimal(10,4)"), F.lit(0).cast("decimal(10,4)"))


def outlet_traits(silver_outlets: DataFrame, located: DataFrame) -> DataFrame:
    """One row per outlet with a column for each of ``TRAITS``.

    ``located`` has the clean coordinates and the points of interest around
    them. Of several locations, the one with the smallest coordinates counts.
    """
    places = located.groupBy("Outlet_ID").agg(
        F.min(F.struct("Latitude", "Longitude", *POI_COLUMNS)).alias("_place")
    )
    place = F.col("_place")
    flags = [_exact((F.col(c) == v).cast("int")).alias(v) for c, values in FLAGS.items() for v in values]
    return silver_outlets.join(places, "Outlet_ID", "left").select(
        "Outlet_ID",
        *flags,
        _exact(F.greatest(F.least("Cooler_Count", F.lit(DEFAULT_SCORE.cooler_cap)), F.lit(0))).alias("coolers"),
        _exact(place.isNotNull().cast("int")).alias("located"),
        _exact(place["Latitude"] - sum(LATITUDE_RANGE) / 2).alias("north"),
        _exact(place["Longitude"] - sum(LONGITUDE_RANGE) / 2).alias("east"),
        *(_exact(F.log1p(place[c])).alias(c) for c in POI_COLUMNS),
    )


def with_known_potential(traits: DataFrame, potential: DataFrame) -> DataFrame:
    """``traits`` with the known potential as ``liters`` (NULL without sales). Write it before use: it is read twice."""
    return traits.join(potential.select("Outlet_ID", F.col("Maximum_Monthly_Liters").alias("liters")), "Outlet_ID", "left")


def learned_potential(rows: DataFrame) -> DataFrame:
    """Outlet, known ``liters`` and ``predicted_liters``; NULL only if no outlet has sales."""
    fold = F.pmod(F.xxhash64("Outlet_ID"), F.lit(FOLDS)).cast("int")
    known = rows.where(F.col("liters").isNotNull()).withColumn("_log", _exact(F.log(F.greatest("liters", F.lit(1e-4)))))
    parts = moments(known, "_log", TRAITS, fold)
    if not parts:
        return rows.select("Outlet_ID", "liters", F.lit(None).cast("double").alias("predicted_liters"))
    everything = reduce(lambda a, b: a + b, (parts[k] for k in sorted(parts)))
    sums = {FOLDS: everything} | {k: everything - part for k, part in parts.items()}
    models = rows.sparkSession.createDataFrame(
        [(k, [float(c) for c in s.solve(RIDGE)[0]]) for k, s in sums.items()], "_model int, _coefficients array<double>"
    )
    values = F.array(F.lit(1.0), *(F.col(f"`{t}`").cast("double") for t in TRAITS))
    terms = F.zip_with("_coefficients", values, lambda c, v: c * v)
    model = F.when(F.col("liters").isNull(), F.lit(FOLDS)).otherwise(fold)
    return (
        rows.withColumn("_model", model)
        .join(F.broadcast(models), "_model")  # FOLDS + 1 rows
        .select("Outlet_ID", "liters", F.exp(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)).alias("predicted_liters"))
    )


def unseen_error(found: DataFrame) -> DataFrame:
    """One row: mean absolute error of the logarithm over outlets with sales, and that of their median as an estimate for all."""
    known = found.where(F.col("liters") > 0).withColumn("_all", F.lit(1))
    median = exact_quantiles(known, ["_all"], "liters", {"_median": 0.5})
    return known.join(F.broadcast(median), "_all").agg(  # one row
        F.count(F.lit(1)).alias("n_outlets"),
        F.avg(F.abs(F.log(F.col("predicted_liters") / F.col("liters")))).alias("mean_log_error"),
        F.avg(F.abs(F.log(F.col("_median") / F.col("liters")))).alias("median_log_error"),
    )
