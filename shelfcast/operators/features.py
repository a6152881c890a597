"""Gold features per outlet.

Nearly all per-outlet line statistics come from one hash aggregation over the
Silver lines (conditional aggregates for the target month and the focus SKU),
which combines the lines before anything is shuffled. Exact percentiles use the balanced
quantile operator, so the hub outlet does not sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..config import DEFAULT_SCORE, EPS, ScoreConfig
from ..functions.cleaning import map_lookup, year_weight
from ..sources.sinks import materialize
from . import silver as S
from .quality import looked_up, null_safe_join
from .quantiles import approx_quantiles, exact_quantiles, quantiles_of_many_groups, quantiles_of_sorted

PEER_KEYS = ["Outlet_Type", "Outlet_Size"]
PERCENTILES = {"p90_vol": 0.9, "p95_vol": 0.95}


def _n_distinct(c: F.Column, span: int) -> F.Column:
    """Number of distinct whole numbers of ``c``, which lie within ``span`` of each other.

    They are kept as bits. A set of values would make Spark sort all order lines by outlet.
    """
    words = -(-span // 64)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(c, F.lit(64)).cast("int"))
    word = F.pmod(F.floor(c / 64), F.lit(words))
    return sum(F.coalesce(F.bit_count(F.bit_or(F.when(word == i, bit))), F.lit(0)) for i in range(words)).cast("long")


def _n_year_months() -> F.Column:
    years = C.YEAR_RANGE[1] - C.YEAR_RANGE[0] + 1
    return _n_distinct(F.col("Year") * 12 + F.col("Month"), 12 * years)


def outlet_line_statistics(lines: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """One row per outlet: every line statistic of the Gold table that needs neither a set nor a sorted list of values.

    Unused columns are pruned by Catalyst, so callers select what they need.
    """
    return _with_ratios(lines.groupBy("Outlet_ID").agg(*_line_statistics(cfg, F.lit(1))))


def _line_statistics(cfg: ScoreConfig, line: Column) -> list[Column]:
    """Aggregates over lines; ``line`` is NULL in rows that don't count, whose other columns are then NULL too."""
    v, year = F.col("Volume_Liters"), F.col("Year")
    jan = F.col("Month") == cfg.target_month
    sku = F.col("SKU_ID") == cfg.focus_sku
    w = year_weight(year, cfg.year_weights, cfg.year_weight_default)
    return [
        F.sum(v).alias("total_volume"),
        F.avg(v).alias("mean_monthly_vol"),
        F.max(v).alias("max_monthly_vol"),
        F.stddev_samp(v).alias("std_vol"),
        F.count(line).alias("n_transactions"),
        _n_distinct(F.col("Month"), 12).alias("n_distinct_months"),
        _n_year_months().alias("n_year_months"),
        F.avg("Total_Bill_Value").alias("mean_bill_value"),
        F.max("Total_Bill_Value").alias("max_bill_value"),
        F.max(F.when(jan, v)).alias("jan_max_vol"),
        F.count(F.when(jan, F.lit(1))).alias("jan_count"),
        _n_distinct(F.when(jan, year), 64).alias("jan_years_present"),
        F.try_divide(F.sum(F.when(jan, v * w)), F.sum(F.when(jan, w))).alias("jan_weighted_mean"),
        F.avg(F.when(jan & (year == 2025), v)).alias("jan_2025_vol"),
        F.avg(F.when(jan & (year == 2024), v)).alias("jan_2024_vol"),
        F.avg(F.when(sku, v)).alias("sku06_mean_vol"),
        F.max(F.when(sku, v)).alias("sku06_max_vol"),
        F.sum(F.when(sku, v)).alias("sku06_total_vol"),
        _n_distinct(F.when(sku, F.col("Month")), 12).alias("sku06_active_months"),
        F.count(F.when(sku, F.lit(1))).alias("_sku_lines"),
        F.max(F.when(sku & jan, v)).alias("sku06_jan_max"),
        F.try_divide(F.sum(F.when(sku & jan, v * w)), F.sum(F.when(sku & jan, w))).alias(
            "sku06_jan_weighted_mean"
        ),
    ]


def _with_ratios(agg: DataFrame) -> DataFrame:
    return agg.select(
        "*",
        (F.col("std_vol") / (F.col("mean_monthly_vol") + EPS)).alias("cv"),
        (F.col("max_monthly_vol") / (F.col("mean_monthly_vol") + EPS)).alias("ceiling_ratio"),
        (F.col("sku06_total_vol") / (F.col("total_volume") + EPS)).alias("sku06_share"),
    )


def outlet_line_aggregates(lines: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """``outlet_line_statistics`` with the number of SKUs and the primary distributor.

    ``lines`` are read three times, so write them first.
    """
    skus = lines.groupBy("Outlet_ID").agg(F.count_distinct("SKU_ID").alias("n_distinct_skus"))
    agg = outlet_line_statistics(lines, cfg).join(looked_up(skus), "Outlet_ID", "left")
    agg = agg.join(looked_up(primary_distributor(lines)), "Outlet_ID", "left")
    return agg.withColumn("volume_per_sku", F.col("total_volume") / (F.col("n_distinct_skus") + EPS))


def monthly_volumes(lines: DataFrame, focus_sku: str = DEFAULT_SCORE.focus_sku) -> DataFrame:
    """Volume per outlet and month, and its part of the focus SKU (NULL in months without)."""
    v = F.col("Volume_Liters")
    return lines.groupBy("Outlet_ID", "Year", "Month").agg(
        F.sum(v).alias("Volume_Liters"), F.sum(F.when(F.col("SKU_ID") == focus_sku, v)).alias("_focus_volume")
    )


def with_monthly_statistics(agg: DataFrame, monthly: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """``agg`` with the statistics that the potential rests on taken over monthly volumes."""
    v = F.col("Volume_Liters")
    jan = F.col("Month") == cfg.target_month
    w = year_weight(F.col("Year"), cfg.year_weights, cfg.year_weight_default)
    stats = monthly.groupBy("Outlet_ID").agg(
        F.avg(v).alias("mean_monthly_vol"),
        F.max(v).alias("max_monthly_vol"),
        F.stddev_samp(v).alias("std_vol"),
        F.max(F.when(jan, v)).alias("jan_max_vol"),
        F.try_divide(F.sum(F.when(jan, v * w)), F.sum(F.when(jan, w))).alias("jan_weighted_mean"),
        F.avg("_focus_volume").alias("sku06_mean_vol"),
    )
    stats = stats.withColumns(
        {
            "cv": F.col("std_vol") / (F.col("mean_monthly_vol") + EPS),
            "ceiling_ratio": F.col("max_monthly_vol") / (F.col("mean_monthly_vol") + EPS),
        }
    )
    return agg.drop(*(c for c in stats.columns if c != "Outlet_ID")).join(stats, "Outlet_ID")


def line_percentiles(lines: DataFrame, exact: bool = True) -> DataFrame:
    """p90_vol and p95_vol of line volume per outlet. Exact ones read ``lines`` several times, so write them first."""
    if exact:
        return quantiles_of_many_groups(lines, ["Outlet_ID"], "Volume_Liters", PERCENTILES)
    return approx_quantiles(lines, ["Outlet_ID"], "Volume_Liters", PERCENTILES)


VOLUME_FEATURES = [
    "Outlet_ID",
    "total_volume",
    "mean_monthly_vol",
    "max_monthly_vol",
    "p90_vol",
    "p95_vol",
    "std_vol",
    "n_transactions",
    "n_distinct_months",
    "n_distinct_skus",
    "mean_bill_value",
    "max_bill_value",
    "cv",
    "ceiling_ratio",
    "volume_per_sku",
]

JANUARY_FEATURES = [
    "jan_max_vol",
    "jan_count",
    "jan_years_present",
    "jan_weighted_mean",
    "jan_2025_vol",
    "jan_2024_vol",
]


def outlet_volume_features(lines: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Gold columns 1-15: volume, bill, spread and breadth per outlet."""
    agg = outlet_line_aggregates(lines, cfg)
    pct = line_percentiles(lines)
    return agg.join(pct, "Outlet_ID", "left").select(*VOLUME_FEATURES)


def january_features(lines: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Gold columns 16-21, for outlets with at least one target-month line."""
    agg = outlet_line_statistics(lines, cfg)
    return agg.filter(F.col("jan_count") > 0).select("Outlet_ID", *JANUARY_FEATURES)


def focus_sku_features(lines: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Focus-SKU features for outlets that bought it."""
    agg = outlet_line_statistics(lines, cfg)
    return agg.filter(F.col("_sku_lines") > 0).select(
        "Outlet_ID",
        "sku06_mean_vol",
        "sku06_max_vol",
        "sku06_total_vol",
        "sku06_active_months",
        "sku06_share",
        "sku06_jan_max",
        "sku06_jan_weighted_mean",
    )


def outlet_reorder_rate(raw_txn: DataFrame) -> DataFrame:
    """Mean raw lines per active (year, month), every raw line counted.

    Months within the accepted years are counted as bits, so that an outlet is
    one row when it is shuffled, and only lines with another date are grouped by month.
    """
    keys = ["Outlet_ID", "Year", "Month"]
    rows = raw_txn.select(*keys).dropna(subset=keys)
    accepted = F.col("Year").between(*C.YEAR_RANGE) & F.col("Month").between(*C.MONTH_RANGE)
    usual = rows.where(accepted).groupBy("Outlet_ID").agg(F.count(F.lit(1)).alias("_n"), _n_year_months().alias("_months"))
    odd_months = rows.where(~accepted).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    odd = odd_months.select("Outlet_ID", "_n", F.lit(1).cast("long").alias("_months"))
    return usual.unionByName(odd).groupBy("Outlet_ID").agg((F.sum("_n") / F.sum("_months")).alias("avg_monthly_reorders"))


def primary_distributor(lines: DataFrame) -> DataFrame:
    """Most frequent distributor per outlet; a tie goes to the smallest ID."""
    counts = lines.groupBy("Outlet_ID", "Distributor_ID").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(F.when(F.col("Distributor_ID").isNotNull(), F.struct(-F.col("_n"), "Distributor_ID")))
    return counts.groupBy("Outlet_ID").agg(first["Distributor_ID"].alias("Distributor_ID"))


def latest_seasonality(silver_season: DataFrame) -> DataFrame:
    """Per distributor and calendar month, the label of the latest year with a valid one.

    Conflicting labels in that month resolve to the largest score. The table
    is small and fixed in size, so one sort per distributor is cheap.
    """
    w = Window.partitionBy("Distributor_ID", "Month").orderBy(
        F.col("Year").desc(), F.col("Seasonality_Score").desc(), F.col("Seasonality_Index")
    )
    return silver_season.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def latest_january_seasonality(silver_season: DataFrame, month: int = 1) -> DataFrame:
    """Per distributor, the target-month label of its latest year with a valid one."""
    latest = latest_seasonality(silver_season.filter(F.col("Month") == month))
    return latest.select("Distributor_ID", "Year", "Seasonality_Index", "Seasonality_Score")


def holiday_uplift(per_month: DataFrame, month: int = 1, rate: float = 0.02) -> DataFrame:
    """One row: 1 + rate x mean target-month holiday count; 1.0 when there is none."""
    avg = F.avg(F.when(F.col("Month") == month, F.col("Holiday_Count")))
    return per_month.agg(F.coalesce(F.lit(1.0) + F.lit(rate) * avg, F.lit(1.0)).alias("holiday_uplift"))


def size_multiplier(size, cfg: ScoreConfig = DEFAULT_SCORE) -> F.Column:
    return map_lookup(size, cfg.size_multipliers, C.SIZE_MULTIPLIER_DEFAULT).cast("double")


def cooler_multiplier(coolers, cfg: ScoreConfig = DEFAULT_SCORE) -> F.Column:
    clipped = F.least(F.greatest(F.coalesce(coolers, F.lit(0)), F.lit(0)), F.lit(cfg.cooler_cap))
    return (F.lit(1.0) + F.lit(cfg.cooler_rate) * clipped).cast("double")


def outlet_context(
    agg: DataFrame,
    silver_outlets_df: DataFrame,
    silver_coords: DataFrame,
    latest_jan: DataFrame,
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    """Per outlet of the aggregate and each of its clean coordinate rows."""
    coords = silver_coords.select("Outlet_ID", "Latitude", "Longitude")
    scores = latest_jan.select("Distributor_ID", "Seasonality_Score")
    out = (
        agg.join(looked_up(silver_outlets_df), "Outlet_ID", "left")
        .join(looked_up(coords), "Outlet_ID", "left")
        .join(scores, "Distributor_ID", "left")
    )
    return out.withColumn("Seasonality_Score", F.coalesce(F.col("Seasonality_Score"), F.lit(1.0))).withColumns(
        {
            "size_mult": size_multiplier(F.col("Outlet_Size"), cfg),
            "cooler_mult": cooler_multiplier(F.col("Cooler_Count"), cfg),
        }
    )


CONTEXT_COLUMNS = [
    "Outlet_ID",
    "Outlet_Size",
    "Cooler_Count",
    "Outlet_Type",
    "Latitude",
    "Longitude",
    "Distributor_ID",
    "Seasonality_Score",
    "size_mult",
    "cooler_mult",
]


def outlet_context_features(
    lines: DataFrame,
    silver_outlets_df: DataFrame,
    silver_coords: DataFrame,
    silver_season: DataFrame,
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    agg = primary_distributor(lines)
    ctx = outlet_context(agg, silver_outlets_df, silver_coords, latest_january_seasonality(silver_season, cfg.target_month), cfg)
    return ctx.select(*CONTEXT_COLUMNS)


def peer_gap(rows: DataFrame, value: str = "sku06_mean_vol", out: str = "sku06_peer_gap") -> DataFrame:
    """``value`` minus its peer-group median; a NULL gap takes the group's smallest gap.

    Group medians and minima form a table with one row per peer group, joined
    back with NULL-equal keys. It is written, so that Spark sees how small it is
    before it shuffles ``rows``, which are read twice: write them first if they are expensive.
    """
    groups = materialize(exact_quantiles(rows, PEER_KEYS, value, {"_med": 0.5, "_min": 0.0}), "peer-groups")
    joined = null_safe_join(rows, groups, PEER_KEYS, "left")
    gap = F.coalesce(F.col(value) - F.col("_med"), F.col("_min") - F.col("_med"))
    return joined.withColumn(out, gap).drop("_med", "_min")


GOLD_COLUMNS = [
    *VOLUME_FEATURES,
    *JANUARY_FEATURES,
    "avg_monthly_reorders",
    "Outlet_Size",
    "Cooler_Count",
    "Outlet_Type",
    "Latitude",
    "Longitude",
    "Distributor_ID",
    "Seasonality_Score",
    "size_mult",
    "cooler_mult",
    "sku06_mean_vol",
    "sku06_max_vol",
    "sku06_share",
    "sku06_jan_weighted_mean",
    "sku06_peer_gap",
]


def gold_features(
    lines: DataFrame,
    raw_txn: DataFrame,
    silver_outlets_df: DataFrame,
    silver_coords: DataFrame,
    silver_season: DataFrame,
    cfg: ScoreConfig = DEFAULT_SCORE,
    monthly: DataFrame | None = None,
) -> DataFrame:
    """The 36-column Gold table: one row per outlet with clean lines and clean coordinate row.

    A blend by year-months needs their number, so it adds ``n_year_months``.
    ``monthly`` holds the ``monthly_volumes`` of the lines if they have been written already.
    """
    features = line_features(lines, raw_txn, cfg, monthly)
    return gold_of_outlets(features, silver_outlets_df, silver_coords, silver_season, cfg)


def line_features(
    lines: DataFrame, raw_txn: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE, monthly: DataFrame | None = None
) -> DataFrame:
    """Everything that the Gold table takes from order lines, one row per outlet with clean ``lines``."""
    agg = outlet_line_aggregates(lines, cfg)
    volumes = lines
    if cfg.monthly_volumes:
        volumes = materialize(monthly_volumes(lines, cfg.focus_sku), "monthly-volumes") if monthly is None else monthly
        agg = with_monthly_statistics(agg, volumes, cfg)
    agg = agg.join(line_percentiles(volumes), "Outlet_ID", "left")
    return agg.join(outlet_reorder_rate(raw_txn), "Outlet_ID", "left")


def line_features_at_once(
    raw_txn: DataFrame, silver_outlets_df: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE, best_month: bool = False
) -> DataFrame:
    """``line_features`` of the clean lines in ``raw_txn``, without writing those lines.

    The raw lines are shuffled once, so that each outlet is in one task, which
    drops copies and rejects and computes all features. Only the lines of very
    large outlets are written and aggregated by several tasks. ``best_month``
    adds ``best_month_liters``, the largest monthly volume.
    """
    large = materialize(S.large_outlets(raw_txn), "large-outlets")
    small = features_of_whole_outlets(S.whole_outlet_groups(raw_txn, large), cfg, best_month)
    theirs = None
    if not large.isEmpty():
        theirs = materialize(raw_txn.join(F.broadcast(large), "Outlet_ID", "left_semi"), "lines-of-large-outlets")
    return features_of_known_outlets(small, theirs, silver_outlets_df, cfg, best_month)


def features_of_known_outlets(
    small: DataFrame, theirs: DataFrame | None, silver_outlets_df: DataFrame, cfg: ScoreConfig, best_month: bool = False
) -> DataFrame:
    """The features in ``small`` of outlets in the clean master, and those from the raw lines of large outlets, ``theirs``."""
    small = small.join(looked_up(S.master_ids(silver_outlets_df)), "Outlet_ID", "left_semi")
    if theirs is None:
        return small
    lines = materialize(S.silver_transactions(theirs, silver_outlets_df))
    found = line_features(lines, theirs, cfg)
    if best_month:
        best = monthly_volumes(lines).groupBy("Outlet_ID").agg(F.max("Volume_Liters").alias("best_month_liters"))
        found = found.join(best, "Outlet_ID")
    return small.unionByName(found.select(small.columns))


def features_of_whole_outlets(
    groups: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE, best_month: bool = False, keys: Sequence[str] = ("Outlet_ID",)
) -> DataFrame:
    """Features from ``whole_outlet_groups``, one row for each of ``keys``.

    Reorder rates count all lines with a date, the other features clean lines.
    """
    year, month, clean = F.col("Year"), F.col("Month"), F.col(S.CLEAN)
    dated = year.isNotNull() & month.isNotNull()
    accepted = year.between(*C.YEAR_RANGE) & month.between(*C.MONTH_RANGE)
    rows = groups.select(
        *keys,
        F.when(dated, F.col(S.COPIES)).alias("_n"),
        F.when(accepted, year * 12 + month).alias("_month"),
        F.when(dated & ~accepted, F.struct("Year", "Month")).alias("_odd_month"),
        F.when(clean, F.lit(1)).alias("_line"),
        *(F.when(clean, F.col(c)).alias(c) for c in C.TXN_COLUMNS if c != "Outlet_ID"),
    )
    months = _n_distinct(F.col("_month"), 12 * (C.YEAR_RANGE[1] - C.YEAR_RANGE[0] + 1)) + F.size(F.collect_set("_odd_month"))
    best = []
    if best_month:
        in_month = Window.partitionBy(*keys, "Year", "Month")
        rows = rows.withColumn("_month_liters", F.sum("Volume_Liters").over(in_month))
        best = [F.max("_month_liters").alias("best_month_liters")]
    agg = rows.groupBy(*keys).agg(
        *best,
        *_line_statistics(cfg, F.col("_line")),
        F.size(F.collect_set("SKU_ID")).cast("long").alias("n_distinct_skus"),
        F.mode("Distributor_ID", True).alias("Distributor_ID"),
        F.sort_array(F.collect_list("Volume_Liters")).alias("_volumes"),
        F.try_divide(F.sum("_n"), months).alias("avg_monthly_reorders"),
    )
    found = _with_ratios(agg.where(F.col("n_transactions") > 0))
    per_sku = F.col("total_volume") / (F.col("n_distinct_skus") + EPS)
    return found.select("*", per_sku.alias("volume_per_sku"), *quantiles_of_sorted("_volumes", PERCENTILES)).drop("_volumes")


def gold_of_outlets(
    features: DataFrame,
    silver_outlets_df: DataFrame,
    silver_coords: DataFrame,
    silver_season: DataFrame,
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    """The Gold table of outlets whose ``line_features`` are known, with their ``best_month_liters`` if that is among them."""
    no_jan = F.col("jan_count") == 0
    agg = features.withColumns(
        {
            "avg_monthly_reorders": F.coalesce(F.col("avg_monthly_reorders"), F.lit(1.0)),
            "jan_count": F.when(no_jan, F.lit(None).cast("long")).otherwise(F.col("jan_count")),
            "jan_years_present": F.when(no_jan, F.lit(None).cast("long")).otherwise(F.col("jan_years_present")),
        }
    )
    ctx = outlet_context(agg, silver_outlets_df, silver_coords, latest_january_seasonality(silver_season, cfg.target_month), cfg)
    columns = [*GOLD_COLUMNS, *(["n_year_months"] if cfg.blend_year_months else [])]
    columns += [c for c in ["best_month_liters"] if c in features.columns]
    ctx = materialize(ctx.select(*(c for c in columns if c != "sku06_peer_gap")), "outlet-context")
    return peer_gap(ctx).select(*columns)
