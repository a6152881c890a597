"""Potential of every outlet for several calendar months in one pass.

The estimate looks at its target month in three places: what the outlet
bought in that month, its distributor's season label, and the holidays. Each
becomes a table keyed by month here, so the order lines are read once more for
all months together instead of once for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, ScoreConfig
from ..functions.cleaning import year_weight
from . import scoring
from .features import PEER_KEYS, latest_seasonality

MONTH_COLUMNS = ("jan_max_vol", "jan_weighted_mean", "Seasonality_Score")  # what Gold holds for its one target month


def volumes_by_month(lines: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Largest and recency-weighted mean line volume per outlet and calendar month, under Gold's names."""
    v = F.col("Volume_Liters")
    w = year_weight(F.col("Year"), cfg.year_weights, cfg.year_weight_default)
    return lines.groupBy("Outlet_ID", "Month").agg(
        F.max(v).alias("jan_max_vol"), F.try_divide(F.sum(v * w), F.sum(w)).alias("jan_weighted_mean")
    )


def uplift_by_month(per_month: DataFrame, rate: float = DEFAULT_SCORE.holiday_rate) -> DataFrame:
    """``holiday_uplift`` of each calendar month that has holidays."""
    return per_month.groupBy("Month").agg((1.0 + rate * F.avg("Holiday_Count")).alias("holiday_uplift"))


def potential_by_month(
    gold: DataFrame,
    lines: DataFrame,
    silver_season: DataFrame,
    per_month: DataFrame,
    months: Sequence[int],
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    """Gold rows for each of ``months`` with their ``potential_before_peer`` in it.

    ``gold`` may have been built for any target month. An outlet that never
    ordered in a month gets a row for it too. Write the result before
    ``blend_by_month``, which reads it twice.
    """
    target = F.col("Month").isin(*months)
    scores = latest_seasonality(silver_season.filter(target)).select("Distributor_ID", "Month", "Seasonality_Score")
    rows = (
        gold.drop(*MONTH_COLUMNS)
        .withColumn("Month", F.explode(F.lit(list(months))))
        .join(volumes_by_month(lines.filter(target), cfg), ["Outlet_ID", "Month"], "left")
        .join(scores, ["Distributor_ID", "Month"], "left")
        .join(uplift_by_month(per_month, cfg.holiday_rate), "Month", "left")
        .fillna(1.0, ["holiday_uplift"])
    )
    return scoring.with_potential(scoring.potential_factors(rows, cfg))


def blend_by_month(rows: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Largest potential per outlet and month, after the blend with the peers of the same month."""
    blended = scoring.peer_blend(rows, cfg, ["Month", *PEER_KEYS])
    return blended.groupBy("Outlet_ID", "Month").agg(F.max("Maximum_Monthly_Liters").alias("Maximum_Monthly_Liters"))
