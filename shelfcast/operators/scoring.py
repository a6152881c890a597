"""Potential estimate per Gold row and the one-pass peer blend.

The estimate is one projection of column expressions (no per-row Python).
The blend joins each row to its peer group's median of the estimate, from a
table with one row per (Outlet_Type, Outlet_Size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, EPS, ScoreConfig
from ..functions.cleaning import round4
from ..sources.sinks import materialize
from .features import PEER_KEYS
from .quality import null_safe_join
from .quantiles import exact_quantiles


def g(c: str, default: float) -> Column:
    return F.coalesce(F.col(c), F.lit(float(default)))


def mean_volume() -> Column:
    return g("mean_monthly_vol", 1.0)


def base_demand(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    """Blend of recency-weighted January mean and p90, floored by the mean,
    pulled toward the January peak when the peak is higher."""
    j, p, m = g("jan_weighted_mean", 0), g("p90_vol", 0), g("jan_max_vol", 0)
    b = F.when(j > 0, cfg.base_jan_weight * j + cfg.base_p90_weight * p).otherwise(p)
    b = F.when(b == 0, mean_volume()).otherwise(b)
    return F.when(m > b, cfg.peak_weight * m + (1 - cfg.peak_weight) * b).otherwise(b)


def uncap_multiplier(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    ratio = F.least(F.greatest(g("ceiling_ratio", cfg.ceiling_default), F.lit(cfg.uncap_floor)), F.lit(cfg.uncap_cap))
    return F.lit(1.0) + cfg.uncap_rate * F.log(ratio)


def volatility_multiplier(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    return F.lit(1.0) + cfg.cv_rate * F.least(g("cv", cfg.cv_default), F.lit(cfg.cv_cap))


def sku_gap_multiplier(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    short = F.greatest(F.lit(0.0), -g("sku06_peer_gap", 0))
    return F.least(F.lit(1.0) + short / (mean_volume() + EPS) * cfg.sku_gap_rate, F.lit(cfg.sku_gap_cap))


def reorder_multiplier(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    return F.lit(1.0) + F.least(g("avg_monthly_reorders", 1) - 1, F.lit(cfg.reorder_cap)) * cfg.reorder_rate


def potential_factors(gold: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Gold rows with ``base`` and the four behavioural multipliers."""
    return gold.withColumns(
        {
            "base": base_demand(cfg),
            "uncap_mult": uncap_multiplier(cfg),
            "cv_mult": volatility_multiplier(cfg),
            "sku06_uplift": sku_gap_multiplier(cfg),
            "reorder_mult": reorder_multiplier(cfg),
        }
    )


def with_potential(factors: DataFrame) -> DataFrame:
    """``potential_before_peer``: rounded product of all factors, ``holiday_uplift`` included, never below the mean."""
    product = (
        F.col("base")
        * F.col("uncap_mult")
        * F.col("cv_mult")
        * F.col("sku06_uplift")
        * g("Seasonality_Score", 1.0)
        * F.col("holiday_uplift")
        * g("size_mult", 1.0)
        * g("cooler_mult", 1.0)
        * F.col("reorder_mult")
    )
    return factors.withColumn("potential_before_peer", round4(F.greatest(product, mean_volume())))


def estimate_potential(factors: DataFrame, uplift: DataFrame) -> DataFrame:
    """``with_potential`` for one month: ``uplift`` is its one-row holiday table, attached as a one-row broadcast."""
    return with_potential(factors.crossJoin(F.broadcast(uplift.select("holiday_uplift"))))


def peer_blend(scored: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE, keys: Sequence[str] = PEER_KEYS) -> DataFrame:
    """Lift rows below the median of their peer group (equal ``keys``) toward it, in one pass.

    w = min(months / 24, 0.8), months being the outlet's distinct calendar
    months, or year-months if the settings say so; a lifted value is
    round4(own * w + median * (1 - w)). Lifted values do not move the median.
    """
    # Scored rows are a projection of the (written) Gold table: cheap to read twice.
    # The medians are written, so that Spark sees how few they are before it shuffles the rows.
    med = materialize(exact_quantiles(scored, keys, "potential_before_peer", {"_mu": 0.5}), "peer-medians")
    joined = null_safe_join(scored, med, keys, "left")
    months = "n_year_months" if cfg.blend_year_months else "n_distinct_months"
    w = F.least(F.col(months) / cfg.blend_months, F.lit(cfg.blend_cap))
    own, mu = F.col("potential_before_peer"), F.col("_mu")
    lifted = F.when(own < mu, round4(own * w + mu * (1 - w))).otherwise(own)
    return joined.withColumn("Maximum_Monthly_Liters", lifted).drop("_mu")


def score_gold(gold: DataFrame, uplift: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    return peer_blend(estimate_potential(potential_factors(gold, cfg), uplift), cfg)


FACTOR_COLUMNS = ["Outlet_ID", "Latitude", "Longitude", "base", "uncap_mult", "cv_mult", "sku06_uplift", "reorder_mult"]
SCORE_COLUMNS = [
    "Outlet_ID",
    "Latitude",
    "Longitude",
    "Outlet_Type",
    "Outlet_Size",
    "n_distinct_months",
    "potential_before_peer",
    "Maximum_Monthly_Liters",
]
