"""Jobs that put the potential estimate to use: checks against history, backtests and supply plans.

Each takes (spark, raw_root) like the jobs of ``plans.jobs``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, ScoreConfig
from ..operators import delivery as D
from ..operators import features as FE
from ..operators import mending, new_outlets
from ..operators.calibration import calibrated_multipliers, monthly_observations
from ..operators.learned_maximum import history_before_years, learned_maximum, share_within
from ..operators.spatial import poi_counts
from ..operators.year_ahead import blend_by_month, potential_by_month
from ..session import default_lake_root
from ..sources.sinks import materialize, write_layer
from ..sources.tables import RawInputs
from .layers import GoldAtOnce, GoldLayer, SilverBefore, SilverLayer

MONTHLY_GRAIN = replace(DEFAULT_SCORE, monthly_volumes=True, blend_year_months=True, distinct_holiday_dates=True)
BACKTEST_YEARS = (2021, 2022, 2023, 2024, 2025)
LAST_JANUARY = 2025


def _gold(spark: SparkSession, root: str, cfg: ScoreConfig = DEFAULT_SCORE) -> GoldLayer:
    return GoldLayer(SilverLayer(RawInputs(spark, root)), cfg)


def potential_vs_history(spark: SparkSession, root: str) -> DataFrame:
    """Predicted potential of every outlet beside the largest monthly volume it has bought.

    The default estimate rests on single order lines, so it can lie below a
    month of several lines: such outlets have a ``potential_ratio`` under 1.
    """
    scores = GoldAtOnce(SilverLayer(RawInputs(spark, root)), best_month=True).scores
    # All rows of an outlet have the same best month.
    rows = scores.groupBy("Outlet_ID").agg(*(F.max(c).alias(c) for c in ("Maximum_Monthly_Liters", "best_month_liters")))
    return rows.select(
        "Outlet_ID",
        "Maximum_Monthly_Liters",
        "best_month_liters",
        (F.col("Maximum_Monthly_Liters") / F.col("best_month_liters")).alias("potential_ratio"),
    )


def _monthly_grain(gold: GoldLayer) -> DataFrame:
    return gold.scores.groupBy("Outlet_ID").agg(
        F.max("n_year_months").alias("n_months"),
        F.max("mean_monthly_vol").alias("mean_monthly_liters"),
        F.max("Maximum_Monthly_Liters").alias("Maximum_Monthly_Liters"),
    )


def monthly_grain_predictions(spark: SparkSession, root: str) -> DataFrame:
    """January potential from true monthly volumes, year-months of history and distinct holiday dates."""
    return _monthly_grain(_gold(spark, root, MONTHLY_GRAIN))


def january_supply_plan(spark: SparkSession, root: str) -> DataFrame:
    """Liters of each SKU that each distributor must stock if every outlet reaches its January potential.

    An outlet's potential is divided among its distributors and SKUs in
    proportion to the volume it has bought of each.
    """
    gold = _gold(spark, root, MONTHLY_GRAIN)
    v = F.col("Volume_Liters")
    last = (F.col("Year") == LAST_JANUARY) & (F.col("Month") == gold.cfg.target_month)
    parts = gold.lines.groupBy("Outlet_ID", "Distributor_ID", "SKU_ID").agg(
        F.sum(v).alias("_liters"), F.sum(F.when(last, v)).alias("_last")
    )
    totals = gold.lines.groupBy("Outlet_ID").agg(F.sum(v).alias("_total"))
    share = F.col("_liters") / F.col("_total")
    rows = parts.join(totals.join(D.best_per_outlet(gold.scores), "Outlet_ID"), "Outlet_ID")
    return rows.groupBy("Distributor_ID", "SKU_ID").agg(
        F.count(F.lit(1)).alias("n_outlets"),
        F.sum(F.col("Maximum_Monthly_Liters") * share).alias("planned_liters"),
        F.coalesce(F.sum("_last"), F.lit(0.0)).alias("last_january_liters"),
    )


def _weights_before(year: int, cfg: ScoreConfig) -> dict[int, float]:
    """The weights of past years, moved so that the latest one is that of the year before ``year``."""
    shift = year - 1 - max(cfg.year_weights)
    return {past + shift: weight for past, weight in cfg.year_weights.items()}


def january_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of past Januaries from earlier data only, beside what the outlets then bought.

    ``actual_share`` above 1 means that an outlet bought more than its
    supposed maximum. The clean order lines and their monthly volumes are
    written once for all years.
    """
    full = _gold(spark, root)
    lines, parts = full.lines, []
    monthly = materialize(FE.monthly_volumes(lines), "monthly-volumes")
    for year in BACKTEST_YEARS:
        cfg = replace(MONTHLY_GRAIN, year_weights=_weights_before(year, MONTHLY_GRAIN))
        earlier = monthly.where(F.col("Year") < year)
        past = GoldLayer(SilverBefore(full.silver, lines, year), cfg, lines_written=True, monthly=earlier)
        january = monthly.where((F.col("Year") == year) & (F.col("Month") == cfg.target_month))
        actual = january.select("Outlet_ID", F.col("Volume_Liters").alias("actual_liters"))
        parts.append(
            _monthly_grain(past)
            .join(actual, "Outlet_ID")
            .select(
                F.lit(year).alias("target_year"),
                "Outlet_ID",
                F.col("Maximum_Monthly_Liters").alias("predicted_liters"),
                "actual_liters",
                (F.col("actual_liters") / F.col("Maximum_Monthly_Liters")).alias("actual_share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def january_backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per past January, the share of outlets that stayed within their prediction."""
    within = F.when(F.col("actual_share") <= 1, 1.0).otherwise(0.0)
    return january_backtest(spark, root).groupBy("target_year").agg(
        F.count(F.lit(1)).alias("n_outlets"), F.avg(within).alias("share_within")
    )


def year_ahead_potential(spark: SparkSession, root: str, months: Sequence[int] = range(1, 13)) -> DataFrame:
    """Potential of every outlet in each of ``months``, as the January estimate gives it for month 1."""
    g = _gold(spark, root)
    rows = potential_by_month(g.gold, g.lines, g.silver.season, g.silver.holidays_per_month, list(months), g.cfg)
    # Twelve rows for each of Gold's, so only what the blend needs.
    rows = rows.select("Outlet_ID", "Month", *FE.PEER_KEYS, "n_distinct_months", "potential_before_peer")
    return blend_by_month(materialize(rows, "year-ahead"), g.cfg)


def multiplier_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Size, cooler, season and holiday multipliers estimated from sales, beside those that the potential assumes."""
    g = _gold(spark, root)
    s = g.silver
    return calibrated_multipliers(monthly_observations(g.lines, s.outlets, s.season, s.holidays_per_month, g.cfg), g.cfg)


class MendedInputs(RawInputs):
    """The raw tables with their slips mended; the files stay as they are."""

    def table(self, name: str) -> DataFrame:
        return mending.mended(super().table(name))


def mended_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Potential of every outlet from the tables as delivered and from the same tables with their slips mended.

    The rows that mending changes or merges are written for review, old and new values side by side.
    """
    raw = RawInputs(spark, root)
    for name in ("txn_history", "outlet_master", "outlet_coords", "dist_seasonality"):
        write_layer(mending.mended_rows(raw.table(name)), default_lake_root(spark, root), "reports", f"mended_{name}")
    layers = [GoldLayer(SilverLayer(inputs)) for inputs in (raw, MendedInputs(spark, root))]
    features = mending.line_features_both_ways(raw.txn, *(layer.silver.outlets for layer in layers))
    for layer, found in zip(layers, features, strict=True):
        layer.line_features = found
    delivered, mended = (
        D.best_per_outlet(layer.scores).withColumnRenamed("Maximum_Monthly_Liters", column)
        for layer, column in zip(layers, ("delivered_liters", "mended_liters"), strict=True)
    )
    return delivered.join(mended, "Outlet_ID", "full")


def new_outlet_potential(spark: SparkSession, root: str) -> DataFrame:
    """Potential of every outlet of the clean master, learned from comparable outlets, also where it has never ordered.

    How far the estimates miss outlets that their model has not seen is written as a report.
    """
    g = GoldAtOnce(SilverLayer(RawInputs(spark, root)))
    s = g.silver
    located = poi_counts(s.coords.select("Outlet_ID", "Latitude", "Longitude"), s.raw.pois)
    traits = new_outlets.outlet_traits(s.outlets, located)
    rows = materialize(new_outlets.with_known_potential(traits, D.best_per_outlet(g.scores)), "outlet-traits")
    found = new_outlets.learned_potential(rows)
    write_layer(new_outlets.unseen_error(found), default_lake_root(spark, root), "reports", "new_outlet_error")
    return found.select("Outlet_ID", F.col("liters").isNotNull().alias("has_history"), "predicted_liters")


def learned_january_maximum(spark: SparkSession, root: str, targets: Sequence[int] = (2025, 2026)) -> DataFrame:
    """The volume that each outlet exceeds in a January with a chance of 5 %, learned from earlier Januaries.

    The share of outlets that stayed within it in past target years is written as a report.
    """
    lines = SilverLayer(RawInputs(spark, root)).lines
    history = history_before_years(FE.monthly_volumes(lines), max(targets), DEFAULT_SCORE.target_month)
    found = learned_maximum(materialize(history, "january-history"), targets)
    write_layer(share_within(found), default_lake_root(spark, root), "reports", "january_maximum_check")
    return found
