"""Capacity, season and holiday multipliers as sales show them.

The potential estimate assumes a multiplier for each outlet size, cooler,
season label and holiday. Least squares on the logarithm of monthly volume
estimates the same multipliers from the order lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, SEASON_SCORES, SIZE_MULTIPLIERS, ScoreConfig
from .features import monthly_volumes, primary_distributor
from .regression import moments

SIZES = ("Small", "Large", "Extra Large")  # against Medium and unknown sizes
SEASONS = ("Highly Favorable", "Favorable", "Un-Favorable")  # against Moderate


def assumed_multipliers(cfg: ScoreConfig = DEFAULT_SCORE) -> dict[str, float]:
    """The multiplier that the potential estimate assumes for each term."""
    return (
        {size: cfg.size_multipliers.get(size, SIZE_MULTIPLIERS[size]) for size in SIZES}
        | {"cooler": 1 + cfg.cooler_rate}
        | {label: SEASON_SCORES[label] for label in SEASONS}
        | {"holiday": 1 + cfg.holiday_rate}
    )


def monthly_observations(
    lines: DataFrame,
    silver_outlets: DataFrame,
    silver_season: DataFrame,
    per_month: DataFrame,
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    """One row per outlet and month with a season label: ``response`` and a column for each term.

    The label is that of the outlet's most frequent distributor; of several in
    one month, that with the highest score. Holidays default to 0.
    """
    period = ["Year", "Month"]
    labels = silver_season.groupBy("Distributor_ID", *period).agg(
        F.max_by("Seasonality_Index", "Seasonality_Score").alias("_label")
    )
    outlets = silver_outlets.join(primary_distributor(lines), "Outlet_ID")
    rows = (
        monthly_volumes(lines, cfg.focus_sku)
        .join(outlets, "Outlet_ID")
        .join(labels, ["Distributor_ID", *period])
        .join(per_month, period, "left")
    )
    coolers = F.coalesce(F.col("Cooler_Count"), F.lit(0))

    def is_one(column: str, value: str) -> Column:
        return F.coalesce((F.col(column) == value).cast("long"), F.lit(0)).alias(value)

    return rows.select(
        F.log("Volume_Liters").alias("response"),
        *(is_one("Outlet_Size", size) for size in SIZES),
        F.greatest(F.least(coolers, F.lit(cfg.cooler_cap)), F.lit(0)).cast("long").alias("cooler"),
        *(is_one("_label", label) for label in SEASONS),
        F.coalesce("Holiday_Count", F.lit(0)).cast("long").alias("holiday"),
    ).where(F.col("response").isNotNull())


def calibrated_multipliers(observations: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """One row per term: its ``estimated`` multiplier, NULL if sales leave it open, beside the ``assumed`` one."""
    assumed = assumed_multipliers(cfg)
    n, estimated = 0, [None] * len(assumed)
    for sums in moments(observations, "response", list(assumed)).values():
        n, (found, is_open) = sums.n_rows, sums.solve()
        estimated = [None if o else float(np.exp(c)) for c, o in zip(found[1:], is_open[1:], strict=True)]
    rows = [(term, e, float(assumed[term]), n) for term, e in zip(assumed, estimated, strict=True)]
    schema = "term string, estimated double, assumed double, n_observations long"
    return observations.sparkSession.createDataFrame(rows, schema)
