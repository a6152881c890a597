"""Silver tables and their quarantines.

Order lines are deduplicated by aggregation rather than a window: the exact
copies of a line collapse into one row with a copy count (map-side combine),
which spreads a hot outlet over many groups and sorts nothing. Rules are then
evaluated once per distinct line, and quarantine rows are expanded back to
one per copy and failed rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.cleaning import coerce_int, map_lookup, nan_to_null, normalize_label, replace_aliases, utc_date
from ..functions.rules import FLAG, Rule, any_null, bad_prefix_format, not_allowed, out_of_range
from .quality import (
    REASONS,
    any_rule,
    apply_actions,
    clean_part,
    looked_up,
    quarantine_part,
    repeat_rows,
    repeated_key_flag,
    spread_join,
    tag_violations,
    with_actions,
    with_reason,
)

COPIES = "_copies"
SEEN = "_seen"
NANS = "_nans"
REPEATS = "_repeats"
KNOWN = "_known"
PART = "_part"
CLEAN = "_clean"

LARGE_OUTLET = 100_000  # lines from which those of one outlet are dealt over several tasks
OUTLET_PARTS = 16
LINES_PER_TASK = 1_000_000  # of large tables, whose distinct lines then fit in a task's memory

# Order lines ------------------------------------------------------------------


def txn_row_rules() -> list[Rule]:
    """The row rules of order lines other than the exact-copy rule."""
    col = F.col
    return [
        Rule(
            C.R_NULL,
            any_null(
                {
                    "Outlet_ID": False,
                    "Year": False,
                    "Month": False,
                    "Distributor_ID": False,
                    "SKU_ID": False,
                    "Volume_Liters": True,
                    "Total_Bill_Value": True,
                }
            ),
        ),
        Rule(C.R_VOLUME, out_of_range(col("Volume_Liters"), *C.VOLUME_RANGE, is_float=True)),
        Rule(C.R_BILL, out_of_range(col("Total_Bill_Value"), *C.BILL_RANGE, is_float=True)),
        Rule(C.R_YEAR, out_of_range(col("Year"), *C.YEAR_RANGE)),
        Rule(C.R_MONTH, out_of_range(col("Month"), *C.MONTH_RANGE)),
        Rule(C.R_OUTLET_FORMAT, bad_prefix_format(col("Outlet_ID"), C.OUTLET_ID_PATTERN)),
        Rule(C.R_DIST_FORMAT, bad_prefix_format(col("Distributor_ID"), C.DISTRIBUTOR_ID_PATTERN)),
    ]


def comparable_lines(raw_txn: DataFrame) -> DataFrame:
    """Raw lines with NaN as NULL, so that equal lines are equal; ``_nan`` tells where NaN was.

    It is 1 for the volume, 2 for the bill and 3 for both.
    """
    nan = [F.when(F.isnan(c), F.lit(bit)).otherwise(F.lit(0)) for c, bit in zip(C.TXN_MEASURES, (1, 2), strict=True)]
    cols = [nan_to_null(F.col(c)).alias(c) if c in C.TXN_MEASURES else F.col(c) for c in C.TXN_COLUMNS]
    return raw_txn.select(*cols, (nan[0] + nan[1]).alias("_nan"))


def copy_counts() -> list[Column]:
    """Aggregates over ``comparable_lines``: all copies, and those with NaN in each way."""
    ways = [F.count_if(F.col("_nan") == way) for way in (1, 2, 3)]
    return [F.count(F.lit(1)).alias(COPIES), F.array(*ways).alias(NANS)]


def txn_line_groups(raw_txn: DataFrame) -> DataFrame:
    """Distinct raw lines with their copy count and the row rules they fail.

    ``_seen`` counts copies that came before these; a batch has none.
    """
    groups = comparable_lines(raw_txn).groupBy(*C.TXN_COLUMNS).agg(*copy_counts())
    return tag_violations(groups.withColumn(SEEN, F.lit(0).cast("long")), txn_row_rules())


def outlet_line_groups(raw_txn: DataFrame, silver_outlets_df: DataFrame) -> DataFrame:
    """``txn_line_groups`` with ``_known``: true if the clean master has the outlet, or else NULL.

    The lines of an outlet are sent to one task, which counts their copies and
    looks the outlet up, so they are shuffled once and stay together when they
    are written. Lines of very large outlets, and those without any, are dealt
    over several tasks by month, SKU and distributor.
    """
    large = F.broadcast(large_outlets(raw_txn).withColumn("_large", F.lit(True)))
    part = F.pmod(F.xxhash64("Year", "Month", "SKU_ID", "Distributor_ID"), F.lit(OUTLET_PARTS)).cast("int")
    dealt = F.when(F.col("_large") | F.col("Outlet_ID").isNull(), part).otherwise(F.lit(0))
    lines = comparable_lines(raw_txn).join(large, "Outlet_ID", "left").withColumn(PART, dealt)
    groups = lines.repartition(*task_count(raw_txn), "Outlet_ID", PART).groupBy(*C.TXN_COLUMNS, PART).agg(*copy_counts())

    parts = F.when(F.col("_large"), F.sequence(F.lit(0), F.lit(OUTLET_PARTS - 1))).otherwise(F.array(F.lit(0)))
    known = master_ids(silver_outlets_df).join(large, "Outlet_ID", "left")
    known = known.select("Outlet_ID", F.explode(parts).alias(PART), F.lit(True).alias(KNOWN))
    found = groups.join(looked_up(known), ["Outlet_ID", PART], "left").drop(PART)
    return tag_violations(found.withColumn(SEEN, F.lit(0).cast("long")), txn_row_rules())


def large_outlets(raw_txn: DataFrame) -> DataFrame:
    """The outlets of more than ``LARGE_OUTLET`` lines: at most one for every 100,000 lines, so they can be broadcast.

    Lines are counted in buckets of outlets first, and by outlet only in the
    buckets that hold enough of them. Files sorted by date have lines of nearly
    all outlets, so each of them would otherwise shuffle a count for each outlet.
    """
    lines = raw_txn.select("Outlet_ID").dropna()
    n_buckets = max(1, 10 * raw_txn.count() // LARGE_OUTLET)
    lines = lines.withColumn("_bucket", F.pmod(F.xxhash64("Outlet_ID"), F.lit(n_buckets)))

    def above_limit(key: str) -> DataFrame:
        return lines.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_OUTLET).select(key)

    full = F.broadcast(above_limit("_bucket"))
    lines = lines.join(full, "_bucket", "left_semi")
    return above_limit("Outlet_ID")


def whole_outlet_groups(raw_txn: DataFrame, large: DataFrame) -> DataFrame:
    """Distinct raw lines of all outlets but the ``large`` ones, with their copy count and ``_clean``.

    ``_clean`` tells whether a line passes the row rules. All lines of an outlet
    are in one task, so that grouping them by outlet shuffles nothing more.
    """
    lines = comparable_lines(raw_txn.dropna(subset=["Outlet_ID"])).join(F.broadcast(large), "Outlet_ID", "left_anti")
    return judged_groups(lines.drop("_nan").repartition(*task_count(raw_txn), "Outlet_ID"))


def judged_groups(lines: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``comparable_lines``, within each of ``keys``, with their copy count and ``_clean``."""
    groups = lines.groupBy(*keys, *C.TXN_COLUMNS).agg(F.count(F.lit(1)).alias(COPIES))
    return groups.withColumn(CLEAN, ~F.coalesce(any_rule(txn_row_rules()), F.lit(False)))


def task_count(raw_txn: DataFrame, forms: int = 1) -> list[int]:
    """The number of tasks for a table of very many lines; for others none, which leaves it to Spark.

    Each line is kept in so many ``forms``.
    """
    n_lines = raw_txn.count() * forms
    least = int(raw_txn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [max(least, n_lines // LINES_PER_TASK)] if n_lines > 10 * LINES_PER_TASK else []


def with_known_outlets(groups: DataFrame, silver_outlets_df: DataFrame) -> DataFrame:
    """``groups`` with ``_known``, as ``outlet_line_groups`` has it already."""
    if KNOWN in groups.columns:
        return groups
    known = master_ids(silver_outlets_df).withColumn(KNOWN, F.lit(True))
    return spread_join(groups, known, ["Outlet_ID"], "left", looked_up)


def passing_lines(groups: DataFrame) -> DataFrame:
    """Lines that pass all eight row rules: the first copy of each clean line."""
    return groups.filter((F.size(REASONS) == 0) & (F.col(SEEN) == 0)).select(*C.TXN_COLUMNS)


def master_ids(silver_outlets_df: DataFrame) -> DataFrame:
    return silver_outlets_df.select("Outlet_ID")


def silver_transactions_from(groups: DataFrame, silver_outlets_df: DataFrame) -> DataFrame:
    """Passing lines whose outlet is in the clean master (exact match)."""
    return passing_lines(with_known_outlets(groups, silver_outlets_df).where(KNOWN))


def silver_transactions(raw_txn: DataFrame, silver_outlets_df: DataFrame) -> DataFrame:
    return silver_transactions_from(outlet_line_groups(raw_txn, silver_outlets_df), silver_outlets_df)


def orphan_outlet_lines(groups: DataFrame, silver_outlets_df: DataFrame) -> DataFrame:
    """Passing lines removed because their outlet is not in the clean master."""
    return passing_lines(with_known_outlets(groups, silver_outlets_df).where(F.col(KNOWN).isNull()))


def lines_as_read(groups: DataFrame) -> DataFrame:
    """One row per raw line, with the values as read; ``_repeats`` is true if an equal line came before it."""
    volume_only, bill_only, both = (F.col(NANS)[way] for way in range(3))
    k = F.col("_k")
    no_volume = (k <= volume_only) | ((k > volume_only + bill_only) & (k <= volume_only + bill_only + both))
    no_bill = (k > volume_only) & (k <= volume_only + bill_only + both)
    raw = {
        c: F.when(was_nan, F.lit(float("nan"))).otherwise(F.col(c))
        for c, was_nan in zip(C.TXN_MEASURES, (no_volume, no_bill), strict=True)
    }
    return repeat_rows(groups, COPIES).withColumns(raw | {REPEATS: F.col(SEEN) + k > 1})


def row_rule_rejects(groups: DataFrame) -> DataFrame:
    """Quarantine rows of the eight row rules, one per raw copy and failed rule, with the values as read."""
    bad = groups.filter((F.size(REASONS) > 0) | (F.col(SEEN) + F.col(COPIES) > 1))
    reasons = F.concat(
        F.col(REASONS), F.when(F.col(REPEATS), F.array(F.lit(C.R_COPY))).otherwise(F.array().cast("array<string>"))
    )
    return quarantine_part(lines_as_read(bad).withColumn(REASONS, reasons), C.TXN_COLUMNS, C.DS_TRANSACTIONS)


def flagged_transactions(
    raw_txn: DataFrame, silver_outlets_df: DataFrame, silver_season: DataFrame, actions: Mapping[str, str] | None = None
) -> DataFrame:
    """Order lines judged by all ten rules, each of which drops a line or only flags it.

    ``actions`` maps reasons to ``"drop"`` or ``"flag"``. By default all rules
    drop but the one for distributors without seasonality, which leaves the
    lines of ``silver_transactions``. ``flags`` lists the reasons that a kept line fails.
    """
    rules = [
        *txn_row_rules(),
        Rule(C.R_COPY, F.col(REPEATS)),
        Rule(C.R_ORPHAN_OUTLET, F.col("_outlet").isNull()),
        Rule(C.R_ORPHAN_DIST, F.col("_distributor").isNull(), FLAG),
    ]
    outlets = master_ids(silver_outlets_df).withColumn("_outlet", F.lit(True))
    distributors = silver_season.select("Distributor_ID").distinct().withColumn("_distributor", F.lit(True))
    groups = spread_join(txn_line_groups(raw_txn).drop(REASONS), outlets, ["Outlet_ID"], "left", looked_up)
    groups = spread_join(groups, distributors, ["Distributor_ID"], "left")
    return apply_actions(lines_as_read(groups), with_actions(rules, actions or {})).select(*C.TXN_COLUMNS, "flags")


def transaction_rejects_from(
    groups: DataFrame, silver_outlets_df: DataFrame, silver_lines: DataFrame, silver_season: DataFrame
) -> DataFrame:
    orphans = with_reason(
        orphan_outlet_lines(groups, silver_outlets_df), C.TXN_COLUMNS, C.R_ORPHAN_OUTLET, C.DS_TRANSACTIONS
    )
    dists = silver_season.select("Distributor_ID").distinct()
    orphan_dist = with_reason(
        silver_lines.join(dists, "Distributor_ID", "left_anti"), C.TXN_COLUMNS, C.R_ORPHAN_DIST, C.DS_TRANSACTIONS
    )
    return row_rule_rejects(groups).unionByName(orphans).unionByName(orphan_dist)


def transaction_rejects(raw_txn: DataFrame, silver_outlets_df: DataFrame, silver_season: DataFrame) -> DataFrame:
    groups = outlet_line_groups(raw_txn, silver_outlets_df)
    lines = silver_transactions_from(groups, silver_outlets_df)
    return transaction_rejects_from(groups, silver_outlets_df, lines, silver_season)


def high_frequency_review(raw_txn: DataFrame, threshold: int = 5) -> DataFrame:
    """Raw (outlet, year, month, SKU) groups with more than ``threshold`` lines."""
    keys = ["Outlet_ID", "Year", "Month", "SKU_ID"]
    return (
        raw_txn.select(*keys)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("order_count"))
        .filter(F.col("order_count") > threshold)
    )


# Outlet master -------------------------------------------------------------------


def outlet_rules() -> list[Rule]:
    return [
        Rule(C.R_NULL, any_null({"Outlet_ID": False, "Outlet_Size": False, "Outlet_Type": False})),
        Rule(C.R_DUP_OUTLET, F.col("_repeated")),
        Rule(C.R_OUTLET_FORMAT, bad_prefix_format(F.col("Outlet_ID"), C.OUTLET_ID_PATTERN)),
    ]


def outlet_checks(raw_master: DataFrame) -> DataFrame:
    """Raw master rows with the reasons each fails."""
    marked = repeated_key_flag(raw_master.select(*C.OUTLET_COLUMNS), ["Outlet_ID"])
    return tag_violations(marked, outlet_rules()).drop("_repeated")


def clean_outlet_type(c) -> F.Column:
    return replace_aliases(normalize_label(c), C.OUTLET_TYPE_ALIASES)


def clean_outlet_size(c) -> F.Column:
    return normalize_label(c)


def kept_outlet_rows(raw_master: DataFrame) -> DataFrame:
    """Raw master rows that pass all three rules, spelling as read."""
    return clean_part(outlet_checks(raw_master))


def normalize_outlets(kept: DataFrame) -> DataFrame:
    return kept.select(
        "Outlet_ID",
        clean_outlet_size(F.col("Outlet_Size")).alias("Outlet_Size"),
        coerce_int(F.col("Cooler_Count")).alias("Cooler_Count"),
        clean_outlet_type(F.col("Outlet_Type")).alias("Outlet_Type"),
    )


def silver_outlets(raw_master: DataFrame) -> DataFrame:
    """Clean master: one row per valid, unrepeated outlet, labels normalised."""
    return normalize_outlets(kept_outlet_rows(raw_master))


def outlet_rejects(raw_master: DataFrame) -> DataFrame:
    return quarantine_part(outlet_checks(raw_master), C.OUTLET_COLUMNS, C.DS_OUTLETS)


# Coordinates ---------------------------------------------------------------------


def coordinate_rules() -> list[Rule]:
    return [
        Rule(C.R_NULL, any_null({"Outlet_ID": False, "Latitude": True, "Longitude": True})),
        Rule(C.R_LAT, out_of_range(F.col("Latitude"), *C.LATITUDE_RANGE, is_float=True)),
        Rule(C.R_LON, out_of_range(F.col("Longitude"), *C.LONGITUDE_RANGE, is_float=True)),
    ]


def coordinate_checks(raw_coords: DataFrame) -> DataFrame:
    return tag_violations(raw_coords.select(*C.COORD_COLUMNS), coordinate_rules())


def silver_coordinates(raw_coords: DataFrame) -> DataFrame:
    """Coordinate rows with all values present inside the bounding box; repeats kept."""
    return clean_part(coordinate_checks(raw_coords))


def coordinate_rejects(raw_coords: DataFrame) -> DataFrame:
    return quarantine_part(coordinate_checks(raw_coords), C.COORD_COLUMNS, C.DS_COORDINATES)


def has_swapped_coordinates() -> Column:
    """True for a complete row outside the box that lies inside it with latitude and longitude exchanged."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    complete = ~any_null({"Outlet_ID": False, "Latitude": True, "Longitude": True})
    fails_box = out_of_range(lat, *C.LATITUDE_RANGE, is_float=True) | out_of_range(
        lon, *C.LONGITUDE_RANGE, is_float=True
    )
    fits_swapped = lon.between(*C.LATITUDE_RANGE) & lat.between(*C.LONGITUDE_RANGE)
    return complete & fails_box & F.coalesce(fits_swapped, F.lit(False))


def swapped_coordinate_candidates(raw_coords: DataFrame) -> DataFrame:
    """Rejected rows that would pass the box with latitude and longitude exchanged."""
    return raw_coords.filter(has_swapped_coordinates()).select(
        "Outlet_ID", F.col("Longitude").alias("Latitude"), F.col("Latitude").alias("Longitude")
    )


# Seasonality and holidays ----------------------------------------------------------


def season_rules() -> list[Rule]:
    return [Rule(C.R_SEASON_LABEL, not_allowed(F.col("Seasonality_Index"), C.SEASON_LABELS))]


def silver_seasonality(raw_season: DataFrame) -> DataFrame:
    """Rows with an accepted label, spelling unified, plus ``Seasonality_Score``."""
    kept = clean_part(tag_violations(raw_season.select(*C.SEASON_COLUMNS), season_rules()))
    label = replace_aliases(F.col("Seasonality_Index"), C.SEASON_LABEL_ALIASES)
    return kept.select(
        "Distributor_ID",
        "Year",
        "Month",
        label.alias("Seasonality_Index"),
        map_lookup(label, C.SEASON_SCORES).cast("double").alias("Seasonality_Score"),
    )


def seasonality_rejects(raw_season: DataFrame) -> DataFrame:
    tagged = tag_violations(raw_season.select(*C.SEASON_COLUMNS), season_rules())
    return quarantine_part(tagged, C.SEASON_COLUMNS, C.DS_SEASONALITY)


def holidays_per_month(raw_holidays: DataFrame, distinct_dates: bool = False) -> DataFrame:
    """Holiday rows, or distinct dates, per UTC (year, month); unparseable dates drop out silently."""
    day = utc_date(F.col("Date")).alias("_day")
    days = raw_holidays.select(day).distinct() if distinct_dates else raw_holidays.select(day)
    return (
        days.select(F.year("_day").alias("Year"), F.month("_day").alias("Month"))
        .dropna()
        .groupBy("Year", "Month")
        .agg(F.count(F.lit(1)).alias("Holiday_Count"))
    )
