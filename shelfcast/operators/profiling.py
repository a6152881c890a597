"""Profiles of the clean data: counts, shares, time series, histograms and box statistics.

Totals and histogram ranges are one-row aggregates attached with a one-row
broadcast; everything else is a grouped aggregation with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import EPS
from ..functions.cleaning import map_lookup, period_label
from .quality import spread_join
from .quantiles import approx_quantiles, count_values, quantiles_of_counts


def province_of(dist_col: str = "Distributor_ID") -> F.Column:
    return map_lookup(F.col(dist_col), C.DISTRIBUTOR_PROVINCES)


def value_counts(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Rows and share per non-null value of ``col``."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, count_name, (F.col(count_name) / F.col("_total")).alias("share")
    )


def volume_share(df: DataFrame, key: str, key_expr: F.Column | None = None) -> DataFrame:
    """Volume and percentage of the total per key; NULL keys left out of both."""
    keyed = df.select((key_expr if key_expr is not None else F.col(key)).alias(key), "Volume_Liters")
    sums = keyed.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("Volume_Liters").alias("Volume_Liters"))
    total = sums.agg(F.sum("Volume_Liters").alias("_total"))
    return sums.crossJoin(F.broadcast(total)).select(
        key, "Volume_Liters", (F.lit(100.0) * F.col("Volume_Liters") / F.col("_total")).alias("pct")
    )


def monthly_volume(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("Year", "Month")
        .agg(F.sum("Volume_Liters").alias("Volume_Liters"))
        .select("Year", "Month", period_label("Year", "Month").alias("Period"), "Volume_Liters")
    )


def seasonality_matrix(silver_season: DataFrame) -> DataFrame:
    """Mean score per (month, distributor) over all years, in long form."""
    return silver_season.groupBy("Month", "Distributor_ID").agg(F.avg("Seasonality_Score").alias("avg_score"))


def avg_holidays_by_month(per_month: DataFrame) -> DataFrame:
    return per_month.groupBy("Month").agg(F.avg("Holiday_Count").alias("avg_holiday_count"))


def outlet_month_volume(lines: DataFrame) -> DataFrame:
    """Monthly grain per outlet: volume, bill, lines and distinct SKUs."""
    return lines.groupBy("Outlet_ID", "Year", "Month").agg(
        F.sum("Volume_Liters").alias("Volume_Liters"),
        F.sum("Total_Bill_Value").alias("Total_Bill_Value"),
        F.count(F.lit(1)).alias("n_lines"),
        F.size(F.collect_set("SKU_ID")).cast("long").alias("n_skus"),
    )


def outlet_month_stats(lines: DataFrame) -> DataFrame:
    """Statistics of true monthly volume per outlet (sum per year-month first)."""
    monthly = lines.groupBy("Outlet_ID", "Year", "Month").agg(F.sum("Volume_Liters").alias("_m"))
    stats = monthly.groupBy("Outlet_ID").agg(
        F.avg("_m").alias("mean_vol"),
        F.max("_m").alias("max_vol"),
        F.stddev_samp("_m").alias("std_vol"),
        F.count(F.lit(1)).alias("n_months"),
    )
    return stats.select(
        "*",
        (F.col("std_vol") / (F.col("mean_vol") + EPS)).alias("cv"),
        (F.col("max_vol") / (F.col("mean_vol") + EPS)).alias("ceiling_ratio"),
    )


def distributor_volume_stats(lines: DataFrame) -> DataFrame:
    """Sum, mean and sample spread of line volume per distributor, largest sum first."""
    return (
        lines.groupBy("Distributor_ID")
        .agg(
            F.sum("Volume_Liters").alias("sum_volume"),
            F.avg("Volume_Liters").alias("mean_volume"),
            F.stddev_samp("Volume_Liters").alias("std_volume"),
        )
        .orderBy(F.col("sum_volume").desc())
    )


def province_month_volume(lines: DataFrame) -> DataFrame:
    keyed = lines.select(province_of().alias("Province"), "Month", "Volume_Liters")
    return (
        keyed.filter(F.col("Province").isNotNull())
        .groupBy("Province", "Month")
        .agg(F.sum("Volume_Liters").alias("Volume_Liters"))
    )


def monthly_active_outlets(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Year", "Month").agg(
        F.countDistinct("Outlet_ID").alias("n_outlets"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("Volume_Liters").alias("Volume_Liters"),
    )


def sku_month_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy("SKU_ID", "Year", "Month").agg(
        F.sum("Volume_Liters").alias("Volume_Liters"),
        F.countDistinct("Outlet_ID").alias("n_outlets"),
    )


def distributor_season_volume(lines: DataFrame, silver_season: DataFrame) -> DataFrame:
    keys = ["Distributor_ID", "Year", "Month"]
    vol = lines.groupBy(*keys).agg(F.sum("Volume_Liters").alias("Volume_Liters"), F.count(F.lit(1)).alias("n_lines"))
    season = silver_season.groupBy(*keys).agg(F.avg("Seasonality_Score").alias("Seasonality_Score"))
    return vol.join(season, keys, "left")


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max]; the maximum falls in the last bin,
    a constant range widens by 0.5 each side, empty bins are kept."""
    x = values.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    raw = x.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    same = F.col("_lo") == F.col("_hi")
    rng = raw.select(
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
        "_n",
    )
    width = F.col("_hi") - F.col("_lo")
    bin_of = F.least(F.floor((F.col("_x") - F.col("_lo")) * bins / width), F.lit(bins - 1)).cast("int")
    counts = x.crossJoin(F.broadcast(rng)).select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = rng.filter(F.col("_n") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi"
    )
    step = (F.col("_hi") - F.col("_lo")) / bins
    return frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * step).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * step).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


BOX_COLUMNS = ["n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers"]


def box_stats(df: DataFrame, group: str, value: str, exact: bool = True) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count per non-null group.

    Quartiles and whiskers both come from the number of rows per (group, value).
    """
    rows = df.filter(F.col(group).isNotNull()).withColumn("_v", F.col(value).cast("double"))
    counts = count_values(rows, [group], "_v")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    if exact:
        q = quantiles_of_counts(counts, [group], "_v", probs)
    else:
        q = approx_quantiles(rows, [group], "_v", probs)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    stats = spread_join(counts, q, [group], "inner").groupBy(group, "q1", "median", "q3", "iqr").agg(
        F.sum("_c").alias("n"),
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("whisker_high"),
        F.sum(F.when((F.col("_v") < lo_f) | (F.col("_v") > hi_f), F.col("_c")).otherwise(0)).alias("n_outliers"),
    )
    return stats.select(group, *BOX_COLUMNS)


def line_sample(lines: DataFrame, n: int = 5000, seed: int = 42, columns: Sequence[str] = C.TXN_COLUMNS) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same on every run.

    Rows are ranked by a seeded hash of their values (ties broken by the
    values), so the choice ignores partitioning; top-k runs per partition.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    ranked = lines.select(*columns, key.alias("_h"))
    return ranked.orderBy("_h", *columns).limit(n).select(*columns)
