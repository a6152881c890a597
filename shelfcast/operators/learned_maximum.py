"""The volume that an outlet will hardly exceed in a target month, learned from past years.

An outlet's usual month is the geometric mean of its monthly volumes before a
year. Past years show how far outlets rose above their usual month in the
target month; the factor that only a small share of them exceeded, times the
usual month, is the outlet's maximum. No year sees lines of its own or later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import monthly_volumes
from .quantiles import exact_quantiles


def history_before_years(monthly: DataFrame, last_year: int, month: int = 1) -> DataFrame:
    """Per outlet and year up to ``last_year``: its usual and largest month before it, and its volume in ``month`` of it.

    An outlet has a row for every year after its first. Logarithms are summed
    as decimals, so the order of rows doesn't matter.
    """
    v = F.col("Volume_Liters")
    years = monthly.groupBy("Outlet_ID", "Year").agg(
        F.sum(F.round(F.log(v), 6).cast("decimal(12,6)")).alias("_logs"), F.count(v).alias("_n"), F.max(v).alias("_max")
    )
    later = F.sequence(F.col("Year") + 1, F.lit(last_year))
    before = years.where(F.col("Year") < last_year).withColumn("target_year", F.explode(later))
    usual = before.groupBy("Outlet_ID", "target_year").agg(
        F.exp(F.sum("_logs").cast("double") / F.sum("_n")).alias("usual_liters"), F.max("_max").alias("largest_liters")
    )
    actual = monthly.where(F.col("Month") == month).select(
        "Outlet_ID", F.col("Year").alias("target_year"), v.alias("actual_liters")
    )
    return usual.join(actual, ["Outlet_ID", "target_year"], "left")


def learned_maximum(history: DataFrame, targets: Sequence[int], chance: float = 0.05) -> DataFrame:
    """Per year of ``targets`` and outlet, the volume exceeded with ``chance``, beside the volume bought.

    ``history`` comes from ``history_before_years`` and is read twice, so write
    it first. Without a past year to learn from, the maximum is the outlet's largest month.
    """
    rises = history.where(F.col("actual_liters").isNotNull()).select(
        F.explode(F.lit(list(targets))).alias("_target"),
        "target_year",
        (F.col("actual_liters") / F.col("usual_liters")).alias("_rise"),
    )
    factors = exact_quantiles(rises.where("target_year < _target"), ["_target"], "_rise", {"_factor": 1 - chance})
    rows = history.where(F.col("target_year").isin(*targets))
    learned = F.col("usual_liters") * F.col("_factor")
    return rows.join(F.broadcast(factors), F.col("target_year") == F.col("_target"), "left").select(  # a row per target
        F.col("target_year").cast("int").alias("target_year"),
        "Outlet_ID",
        F.coalesce(learned, "largest_liters").alias("maximum_liters"),
        "actual_liters",
    )


def share_within(found: DataFrame) -> DataFrame:
    """Per target year with sales, the share of ordering outlets that stayed within their maximum."""
    within = F.when(F.col("actual_liters") <= F.col("maximum_liters"), 1.0).otherwise(0.0)
    return found.where(F.col("actual_liters").isNotNull()).groupBy("target_year").agg(
        F.count(F.lit(1)).alias("n_outlets"), F.avg(within).alias("share_within")
    )
