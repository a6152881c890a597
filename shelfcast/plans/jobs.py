"""One job per published table. Each takes (spark, raw_root) and returns a DataFrame.

``raw_root`` is a folder holding the raw inputs as ``<table>.parquet``.
Jobs whose table is a pipeline output also write it (and its quarantine or
report) to the run's lake, then return what was written, read back.
Analytical jobs are lazy plans over the raw inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.cleaning import map_lookup, period_label
from ..functions.rules import FLAG
from ..operators import assortment
from ..operators import delivery as D
from ..operators import features as FE
from ..operators import profiling as P
from ..operators import quality as Q
from ..operators import scoring as SC
from ..operators import silver as S
from ..operators.prices import suspect_volumes
from ..operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_of_columns
from ..session import default_lake_root
from ..sources.sinks import export_csv, layer_path, read_exported_csv, read_layer, temporary_tables
from ..sources.tables import RawInputs
from . import pipeline as PL
from .layers import GoldAtOnce, GoldLayer, SilverLayer, SilverWithout


def _silver(spark: SparkSession, root: str, materialize: bool = False) -> SilverLayer:
    return SilverLayer(RawInputs(spark, root), materialize)


def _gold(spark: SparkSession, root: str) -> GoldLayer:
    return GoldLayer(_silver(spark, root))


def _gold_at_once(spark: SparkSession, root: str) -> GoldLayer:
    return GoldAtOnce(_silver(spark, root))


def _lake(spark: SparkSession, root: str) -> PL.Lake:
    return PL.Lake(default_lake_root(spark, root))


# Ingest and Silver -------------------------------------------------------------


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Unchanged Bronze copies of the seven inputs; rows and columns read per input."""
    return PL.bronze_ingest(spark, root, _lake(spark, root))


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean order lines, written with their quarantine and the review list."""
    lake = _lake(spark, root)
    with temporary_tables(spark):
        PL.write_transactions_stage(_silver(spark, root, materialize=True), lake)
    return read_layer(spark, lake.root, "silver", "txn_history")


def transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Order-line quarantine: one row per raw line and failed rule, orphans included."""
    lake = _lake(spark, root)
    with temporary_tables(spark):
        silver = _silver(spark, root, materialize=True)
        PL.write_layer(silver.txn_rejects, lake.root, "rejected", C.DS_TRANSACTIONS)
    return read_layer(spark, lake.root, "rejected", C.DS_TRANSACTIONS)


def silver_outlets(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_outlets_stage(_silver(spark, root), lake)
    return read_layer(spark, lake.root, "silver", "outlet_master")


def outlet_rejects(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_layer(_silver(spark, root).outlet_rejects, lake.root, "rejected", C.DS_OUTLETS)
    return read_layer(spark, lake.root, "rejected", C.DS_OUTLETS)


def silver_coordinates(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_coordinates_stage(_silver(spark, root), lake)
    return read_layer(spark, lake.root, "silver", "outlet_coords")


def coordinate_rejects(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_layer(_silver(spark, root).coord_rejects, lake.root, "rejected", C.DS_COORDINATES)
    return read_layer(spark, lake.root, "rejected", C.DS_COORDINATES)


def silver_seasonality(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_seasonality_stage(_silver(spark, root), lake)
    return read_layer(spark, lake.root, "silver", "dist_seasonality")


def seasonality_rejects(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_layer(_silver(spark, root).season_rejects, lake.root, "rejected", C.DS_SEASONALITY)
    return read_layer(spark, lake.root, "rejected", C.DS_SEASONALITY)


def holidays_per_month(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    PL.write_holidays_stage(_silver(spark, root), lake)
    return read_layer(spark, lake.root, "silver", "holidays_per_month")


def high_frequency_review(spark: SparkSession, root: str) -> DataFrame:
    """Outlet-month-SKU groups with more than five raw lines, written as a headered CSV."""
    lake = _lake(spark, root)
    PL.write_review_list(_silver(spark, root), lake)
    return PL.read_review_list(spark, lake)


# Quality audits -------------------------------------------------------------------


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows per dataset and reason, plus clean and quarantined row totals."""
    s = _silver(spark, root, materialize=True)
    parts = []
    for dataset, rejects, clean, raw in (
        (C.DS_TRANSACTIONS, s.txn_rejects, s.lines, s.raw.txn),
        (C.DS_OUTLETS, s.outlet_rejects, s.outlets, s.raw.outlets),
        (C.DS_COORDINATES, s.coord_rejects, s.coords, s.raw.coords),
        (C.DS_SEASONALITY, s.season_rejects, s.season, s.raw.seasonality),
    ):
        parts.append(
            rejects.groupBy(C.REASON_COL).agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(dataset).alias("dataset"), F.col(C.REASON_COL).alias("reason"), "violations"
            )
        )
        n_clean = clean.agg(F.count(F.lit(1)).alias("_c"))
        n_raw = raw.agg(F.count(F.lit(1)).alias("_r"))
        totals = n_clean.crossJoin(n_raw)
        parts.append(
            totals.select(
                F.lit(dataset).alias("dataset"),
                F.explode(
                    F.array(
                        F.struct(F.lit("__clean__").alias("reason"), F.col("_c").alias("violations")),
                        F.struct(
                            F.lit("__quarantined_rows__").alias("reason"), (F.col("_r") - F.col("_c")).alias("violations")
                        ),
                    )
                ).alias("_t"),
            ).select("dataset", "_t.reason", "_t.violations")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("long"))


def outlets_without_coordinates(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return s.outlets.select("Outlet_ID").join(s.coords.select("Outlet_ID"), "Outlet_ID", "left_anti")


def duplicate_coordinate_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Outlets with several clean coordinate rows and their distinct positions."""
    s = _silver(spark, root)
    return (
        s.coords.groupBy("Outlet_ID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("Latitude", "Longitude").alias("n_positions"),
        )
        .filter(F.col("n_rows") > 1)
    )


def orphan_outlet_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet removed as unknown to the clean master: lines, volume, period, raw listing."""
    s = _silver(spark, root)
    ym = F.col("Year") * 100 + F.col("Month")
    per = s.orphan_lines.groupBy("Outlet_ID").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("Volume_Liters").alias("total_volume"),
        F.min(ym).alias("_first"),
        F.max(ym).alias("_last"),
    )
    listed = s.raw.outlets.select("Outlet_ID").filter(F.col("Outlet_ID").isNotNull()).distinct()
    listed = listed.select("Outlet_ID", F.lit(True).alias("_listed"))
    out = per.join(listed, "Outlet_ID", "left")
    return out.select(
        "Outlet_ID",
        "n_lines",
        "total_volume",
        period_label(F.floor(F.col("_first") / 100), F.col("_first") % 100).alias("first_period"),
        period_label(F.floor(F.col("_last") / 100), F.col("_last") % 100).alias("last_period"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_raw_master"),
    )


def missing_parents(spark: SparkSession, root: str) -> DataFrame:
    """For each raw table and key the rows and values that the table they refer to doesn't have."""
    raw = RawInputs(spark, root)
    references = (
        ("txn_history", "Outlet_ID", "outlet_master"),
        ("txn_history", "Distributor_ID", "dist_seasonality"),
        ("outlet_coords", "Outlet_ID", "outlet_master"),
        ("submission_template", "Outlet_ID", "outlet_master"),
    )
    parts = []
    for child, key, parent in references:
        # Counted first: a key with very many rows is one row in the join.
        counts = raw.table(child).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = Q.check_referential_integrity(counts, key, raw.table(parent), key)
        names = (F.lit(text).alias(name) for text, name in ((child, "child"), (key, "key"), (parent, "parent")))
        total = missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
        parts.append(total.select(*names, "n_rows", "n_values"))
    return reduce(DataFrame.unionByName, parts)


LINKS = (
    ("txn_history", "Outlet_ID", "outlet_master"),
    ("txn_history", "Distributor_ID", "dist_seasonality"),
    ("outlet_master", "Outlet_ID", "outlet_coords"),
    ("outlet_coords", "Outlet_ID", "outlet_master"),
    ("submission_template", "Outlet_ID", "outlet_master"),
)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """For every link between the raw tables, the values that the other table lacks, with the rows that have them."""
    raw = RawInputs(spark, root)
    parts = [
        Q.orphan_keys(raw.table(child), key, raw.table(parent), key).select(
            F.lit(f"{child}.{key}").alias("child"),
            F.lit(f"{parent}.{key}").alias("parent"),
            F.col(key).alias("orphan_value"),
            "n_rows",
        )
        for child, key, parent in LINKS
    ]
    return reduce(DataFrame.unionByName, parts)


def flagged_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw order line with the reasons of all rules that it fails; none is dropped."""
    s = _silver(spark, root)
    reasons = (
        C.R_NULL, C.R_COPY, C.R_VOLUME, C.R_BILL, C.R_YEAR, C.R_MONTH,
        C.R_OUTLET_FORMAT, C.R_DIST_FORMAT, C.R_ORPHAN_OUTLET, C.R_ORPHAN_DIST,
    )
    return S.flagged_transactions(s.raw.txn, s.outlets, s.season, dict.fromkeys(reasons, FLAG))


def rejected_rows_csv(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of each dataset, delivered as headered CSV for people to review; what the files hold."""
    lake = _lake(spark, root)
    parts = []
    with temporary_tables(spark):
        s = _silver(spark, root, materialize=True)
        for dataset, rejects in (
            (C.DS_TRANSACTIONS, s.txn_rejects),
            (C.DS_OUTLETS, s.outlet_rejects),
            (C.DS_COORDINATES, s.coord_rejects),
            (C.DS_SEASONALITY, s.season_rejects),
        ):
            path = export_csv(rejects, layer_path(lake.root, "reports", f"rejected_{dataset}"))
            parts.append(read_exported_csv(spark, path, rejects.schema))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = dict.fromkeys((*C.TXN_COLUMNS, *C.OUTLET_COLUMNS, *C.COORD_COLUMNS, *C.SEASON_COLUMNS))
    return rows.select(*columns, C.REASON_COL, C.DATASET_COL)


def outlet_type_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of type and size among kept master rows, their cleaned value and count."""
    kept = S.kept_outlet_rows(_silver(spark, root).raw.outlets)
    both = kept.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("Outlet_Type").alias("field"),
                    F.col("Outlet_Type").alias("raw_value"),
                    S.clean_outlet_type(F.col("Outlet_Type")).alias("clean_value"),
                ),
                F.struct(
                    F.lit("Outlet_Size").alias("field"),
                    F.col("Outlet_Size").alias("raw_value"),
                    S.clean_outlet_size(F.col("Outlet_Size")).alias("clean_value"),
                ),
            )
        ).alias("_s")
    ).select("_s.*")
    return both.groupBy("field", "raw_value", "clean_value").agg(F.count(F.lit(1)).alias("n_rows"))


def swapped_coordinate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return S.swapped_coordinate_candidates(_silver(spark, root).raw.coords)


def reject_counts_by_period(spark: SparkSession, root: str) -> DataFrame:
    r = _silver(spark, root, materialize=True).txn_rejects
    return (
        r.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year", "Month", C.REASON_COL)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def line_sample(spark: SparkSession, root: str) -> DataFrame:
    return P.line_sample(_silver(spark, root).lines)


# Gold features ----------------------------------------------------------------------


def outlet_volume_features(spark: SparkSession, root: str) -> DataFrame:
    # Lines are read by the aggregate and the percentiles: written once first.
    return FE.outlet_volume_features(_gold(spark, root).lines)


def january_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.january_features(_silver(spark, root).lines)


def outlet_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return FE.outlet_reorder_rate(_silver(spark, root).raw.txn)


def outlet_context_features(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).context.select(*FE.CONTEXT_COLUMNS)


def latest_january_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return FE.latest_january_seasonality(_silver(spark, root).season)


def january_holiday_uplift(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).uplift


def focus_sku_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.focus_sku_features(_silver(spark, root).lines)


def sku06_peer_gap(spark: SparkSession, root: str) -> DataFrame:
    g = _gold(spark, root)
    sku = g.aggregates.select("Outlet_ID", "sku06_mean_vol")
    rows = g.context.join(sku, "Outlet_ID", "left")
    return FE.peer_gap(rows).select(
        "Outlet_ID", "Latitude", "Longitude", "Outlet_Type", "Outlet_Size", "sku06_mean_vol", "sku06_peer_gap"
    )


def sku_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For sales visits: SKUs new to an outlet that most comparable outlets buy, with the liters a month to expect."""
    s = _silver(spark, root)
    return assortment.sku_recommendations(s.lines, s.outlets)


def outlet_geo_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per clean coordinate row: attributes, total clean volume, its log and map codes."""
    s = _silver(spark, root)
    totals = s.lines.groupBy("Outlet_ID").agg(F.sum("Volume_Liters").alias("total_volume"))
    attrs = s.outlets.select("Outlet_ID", "Outlet_Size", "Outlet_Type")
    out = s.coords.join(attrs, "Outlet_ID", "left").join(totals, "Outlet_ID", "left")
    return out.select(
        "Outlet_ID",
        "Latitude",
        "Longitude",
        "Outlet_Size",
        "Outlet_Type",
        "total_volume",
        F.coalesce(F.log1p("total_volume"), F.lit(0.0)).alias("log_volume"),
        map_lookup(F.col("Outlet_Size"), C.MAP_SIZE_CODES, C.MAP_SIZE_CODE_DEFAULT).cast("int").alias("size_code"),
        map_lookup(F.col("Outlet_Type"), C.MAP_TYPE_CODES, C.MAP_TYPE_CODE_DEFAULT).cast("int").alias("type_code"),
    )


# Scores and delivery ----------------------------------------------------------------


def potential_factors(spark: SparkSession, root: str) -> DataFrame:
    return SC.potential_factors(_gold_at_once(spark, root).gold).select(*SC.FACTOR_COLUMNS)


def outlet_potential_scores(spark: SparkSession, root: str) -> DataFrame:
    return _gold_at_once(spark, root).scores.select(*SC.SCORE_COLUMNS)


def potential_predictions(spark: SparkSession, root: str) -> DataFrame:
    """End to end: Bronze, Silver, Gold, scores and the numbered predictions CSV."""
    return PL.run_pipeline(spark, root, default_lake_root(spark, root))


def template_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the outlets the template requests, in its order, as one CSV."""
    lake = _lake(spark, root)
    preds = D.best_per_outlet(_gold_at_once(spark, root).scores)
    out = D.filter_to_template(preds, RawInputs(spark, root).template)
    path = export_csv(out, layer_path(lake.root, "delivery", "template_predictions"), single_file=True, order_by=("row_id",))
    return read_exported_csv(spark, path, PL.PREDICTION_SCHEMA)


def template_missing_outlets(spark: SparkSession, root: str) -> DataFrame:
    g = _gold_at_once(spark, root)
    preds = D.best_per_outlet(g.scores)
    return D.template_missing_outlets(preds, g.silver.raw.template, g.silver.outlets)


def peer_group_medians(spark: SparkSession, root: str) -> DataFrame:
    return _peer_medians(spark, root, exact=True)


def approx_peer_medians(spark: SparkSession, root: str) -> DataFrame:
    return _peer_medians(spark, root, exact=False)


def _peer_medians(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    scores = _gold_at_once(spark, root).scores
    keys = FE.PEER_KEYS
    n = scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    names = {
        "potential_before_peer": "median_before",
        "Maximum_Monthly_Liters": "median_after",
        "sku06_mean_vol": "median_sku06_mean_vol",
    }
    if exact:
        parts = [exact_quantiles_of_columns(scores, keys, {c: {name: 0.5} for c, name in names.items()})]
    else:
        parts = [approx_quantiles(scores, keys, c, {name: 0.5}) for c, name in names.items()]
    out = n
    for part in parts:
        out = Q.null_safe_join(out, part, keys, "left")
    return out.select(*keys, "n_rows", "median_before", "median_after", "median_sku06_mean_vol")


def peer_uplift_report(spark: SparkSession, root: str) -> DataFrame:
    scores = _gold_at_once(spark, root).scores
    up = F.col("Maximum_Monthly_Liters") - F.col("potential_before_peer")
    counts = scores.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(up > 0, F.lit(1))).alias("n_lifted"),
        F.count(F.when(up > 0.01, F.lit(1))).alias("n_lifted_001"),
        F.min("Maximum_Monthly_Liters").alias("min_potential"),
        F.max("Maximum_Monthly_Liters").alias("max_potential"),
    )
    med = exact_quantiles(scores, [], "Maximum_Monthly_Liters", {"median_potential": 0.5})
    out = counts.join(F.broadcast(med), how="left")
    return out.select("n_rows", "n_lifted", "n_lifted_001", "min_potential", "median_potential", "max_potential")


def volume_error_impact(spark: SparkSession, root: str) -> DataFrame:
    """How far order lines whose volume cannot fit their bill distort the predictions of their outlets.

    The lines themselves are written for review, with their price and the median price.
    """
    lake = _lake(spark, root)
    gold = _gold(spark, root)
    suspects = spark.read.parquet(PL.write_layer(suspect_volumes(gold.lines), lake.root, "reports", "suspect_volumes"))
    corrected = GoldLayer(SilverWithout(gold.silver, gold.lines, suspects))
    after = D.best_per_outlet(corrected.scores).withColumnRenamed("Maximum_Monthly_Liters", "corrected_liters")
    before = D.best_per_outlet(gold.scores).withColumnRenamed("Maximum_Monthly_Liters", "predicted_liters")
    counts = suspects.groupBy("Outlet_ID").agg(F.count(F.lit(1)).alias("n_suspect_lines"))
    return counts.join(before, "Outlet_ID", "left").join(after, "Outlet_ID", "left")


def potential_geo(spark: SparkSession, root: str) -> DataFrame:
    return (
        _gold_at_once(spark, root)
        .scores.select("Outlet_ID", "Latitude", "Longitude", "Maximum_Monthly_Liters")
        .dropna(subset=["Latitude", "Longitude", "Maximum_Monthly_Liters"])
    )


def potential_by_province(spark: SparkSession, root: str) -> DataFrame:
    g = _gold_at_once(spark, root)
    # All rows of an outlet have the same distributor.
    largest = [F.max(c).alias(c) for c in ("Distributor_ID", "Maximum_Monthly_Liters")]
    rows = g.scores.groupBy("Outlet_ID").agg(*largest).withColumn("Province", P.province_of())
    stats = rows.groupBy("Province").agg(
        F.count(F.lit(1)).alias("n_outlets"), F.sum("Maximum_Monthly_Liters").alias("total_potential")
    )
    med = exact_quantiles(rows, ["Province"], "Maximum_Monthly_Liters", {"median_potential": 0.5})
    return Q.null_safe_join(stats, med, ["Province"], "left")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: outlets predicted, clean, quarantined and orphan lines, median and max potential.

    Quarantined lines are raw lines minus the lines passing all eight row
    rules, so clean + quarantined + orphan lines equals the raw line count.
    """
    # The distinct lines are written, and the clean ones are read from there.
    g = GoldLayer(_silver(spark, root, materialize=True), lines_written=True)
    s = g.silver
    preds = D.best_per_outlet(g.scores)
    one = preds.agg(F.count(F.lit(1)).alias("n_outlets"), F.max("Maximum_Monthly_Liters").alias("max_potential"))
    parts = (
        exact_quantiles(preds, [], "Maximum_Monthly_Liters", {"median_potential": 0.5}),
        s.lines.agg(F.count(F.lit(1)).alias("clean_lines")),
        s.raw.txn.agg(F.count(F.lit(1)).alias("_raw")),
        s.txn_groups.agg(F.count(F.when(F.size(Q.REASONS) == 0, F.lit(1))).alias("_passing")),
        s.orphan_lines.agg(F.count(F.lit(1)).alias("orphan_lines")),
    )
    for part in parts:
        # Every part is a one-row aggregate (the median has none without predictions).
        one = one.join(F.broadcast(part), how="left")
    return one.select(
        "n_outlets",
        "clean_lines",
        (F.col("_raw") - F.col("_passing")).alias("quarantined_lines"),
        "orphan_lines",
        "median_potential",
        "max_potential",
    )


# Profiles -------------------------------------------------------------------------


def outlet_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(_silver(spark, root).outlets, "Outlet_Type", "n_outlets")


def outlet_size_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(_silver(spark, root).outlets, "Outlet_Size", "n_outlets")


def distributor_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(_silver(spark, root).lines, "Distributor_ID", "n_lines")


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_volume(_silver(spark, root).lines)


def sku_volume_share(spark: SparkSession, root: str) -> DataFrame:
    return P.volume_share(_silver(spark, root).lines, "SKU_ID")


def province_volume_share(spark: SparkSession, root: str) -> DataFrame:
    return P.volume_share(_silver(spark, root).lines, "Province", P.province_of())


def seasonality_matrix(spark: SparkSession, root: str) -> DataFrame:
    return P.seasonality_matrix(_silver(spark, root).season)


def avg_holidays_by_month(spark: SparkSession, root: str) -> DataFrame:
    return P.avg_holidays_by_month(_silver(spark, root).holidays_per_month)


def outlet_month_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.outlet_month_stats(_silver(spark, root).lines)


def distributor_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.distributor_volume_stats(_silver(spark, root).lines)


def province_month_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.province_month_volume(_silver(spark, root).lines)


def outlet_month_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.outlet_month_volume(_silver(spark, root).lines)


def monthly_active_outlets(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_active_outlets(_silver(spark, root).lines)


def sku_month_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.sku_month_volume(_silver(spark, root).lines)


def distributor_season_volume(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return P.distributor_season_volume(s.lines, s.season)


def volume_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram(_silver(spark, root).lines, "Volume_Liters", 60)


def log_volume_histogram(spark: SparkSession, root: str) -> DataFrame:
    lines = _silver(spark, root).lines.select(F.log1p("Volume_Liters").alias("_lv"))
    return P.histogram(lines, "_lv", 60)


def cooler_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram(_silver(spark, root).outlets, "Cooler_Count", 10)


def ceiling_ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    stats = P.outlet_month_stats(_silver(spark, root).lines)
    clipped = stats.select(F.least(F.greatest(F.col("ceiling_ratio"), F.lit(0.0)), F.lit(5.0)).alias("_r"))
    return P.histogram(clipped, "_r", 60)


def active_months_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram(P.outlet_month_stats(_silver(spark, root).lines), "n_months", 30)


def potential_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram(_gold_at_once(spark, root).scores, "Maximum_Monthly_Liters", 80)


def peer_uplift_histogram(spark: SparkSession, root: str) -> DataFrame:
    scores = _gold_at_once(spark, root).scores
    up = scores.select((F.col("Maximum_Monthly_Liters") - F.col("potential_before_peer")).alias("_u"))
    return P.histogram(up.filter(F.col("_u") > 0.01), "_u", 60)


def cooler_box_by_size(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(_silver(spark, root).outlets, "Outlet_Size", "Cooler_Count")


def volume_box_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(_silver(spark, root).lines, "Distributor_ID", "Volume_Liters")


def approx_volume_box_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(_silver(spark, root).lines, "Distributor_ID", "Volume_Liters", exact=False)


def potential_box_by_type(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(_gold_at_once(spark, root).scores, "Outlet_Type", "Maximum_Monthly_Liters")


def approx_outlet_percentiles(spark: SparkSession, root: str) -> DataFrame:
    lines = _silver(spark, root).lines
    n = lines.groupBy("Outlet_ID").agg(F.count(F.lit(1)).alias("n_transactions"))
    q = FE.line_percentiles(lines, exact=False)
    return n.join(q, "Outlet_ID", "left")


# Points of interest --------------------------------------------------------------


def _poi_counts_for(spark: SparkSession, root: str, points: DataFrame) -> DataFrame:
    from ..operators.spatial import poi_counts

    return poi_counts(points.select("Outlet_ID", "Latitude", "Longitude"), RawInputs(spark, root).pois)


def poi_outlet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nearby POI counts per clean coordinate row, written as a headered CSV (poi_features)."""
    from ..operators.spatial import POI_COLUMNS

    lake = _lake(spark, root)
    counts = _poi_counts_for(spark, root, _silver(spark, root).coords)
    path = export_csv(counts, layer_path(lake.root, "delivery", "poi_features"))
    schema = "Outlet_ID string, Latitude double, Longitude double, " + ", ".join(f"{c} bigint" for c in POI_COLUMNS)
    return read_exported_csv(spark, path, schema)


def poi_counts_first_outlets(spark: SparkSession, root: str) -> DataFrame:
    """POI counts for the first 200 clean coordinate rows by outlet and position."""
    first = _silver(spark, root).coords.orderBy("Outlet_ID", "Latitude", "Longitude").limit(200)
    return _poi_counts_for(spark, root, first)


def gold_with_poi_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predictions with each category's largest POI count over the outlet's locations."""
    from ..operators.spatial import POI_COLUMNS

    g = _gold_at_once(spark, root)
    preds = D.best_per_outlet(g.scores)
    counts = _poi_counts_for(spark, root, g.silver.coords)
    per_outlet = counts.groupBy("Outlet_ID").agg(*[F.max(c).alias(c) for c in POI_COLUMNS])
    return preds.join(per_outlet, "Outlet_ID", "left").select("Outlet_ID", "Maximum_Monthly_Liters", *POI_COLUMNS)


# Anomalies --------------------------------------------------------------------------


def outlet_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest labels on monthly volume statistics: -1 for the most isolated 5%."""
    return _anomaly_flags(_silver(spark, root).lines)


def _anomaly_flags(lines: DataFrame) -> DataFrame:
    from ..operators.anomaly import isolation_forest

    stats = P.outlet_month_stats(lines).select("Outlet_ID", "mean_vol", "max_vol", "cv", "n_months")
    flagged = isolation_forest(stats, "Outlet_ID", ["mean_vol", "max_vol", "cv", "n_months"])
    return flagged.select("Outlet_ID", "mean_vol", "max_vol", "cv", "n_months", "anomaly_score", "anomaly")


def anomalous_outlet_potential(spark: SparkSession, root: str) -> DataFrame:
    """Potential and profile of outlets labelled anomalous, for review before delivery."""
    g = _gold(spark, root)
    flags = _anomaly_flags(g.lines).filter(F.col("anomaly") == -1)
    preds = D.best_per_outlet(g.scores)
    attrs = g.silver.outlets.select("Outlet_ID", "Outlet_Type", "Outlet_Size")
    out = flags.select("Outlet_ID", "anomaly_score", "mean_vol").join(preds, "Outlet_ID", "inner")
    return out.join(attrs, "Outlet_ID", "left").select(
        "Outlet_ID", "anomaly_score", "mean_vol", "Maximum_Monthly_Liters", "Outlet_Type", "Outlet_Size"
    )


# Streams ---------------------------------------------------------------------------


def _stream_setup(spark: SparkSession, root: str):
    from ..streaming.lines import current_paths

    source = f"{root.rstrip('/')}/txn_history.parque[t]"
    return current_paths(spark, f"{_lake(spark, root).root}/stream", source), source


def stream_clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines from a stream of raw lines; rejects, copies and orphans are quarantined as they arrive."""
    from ..streaming.lines import run_clean_transactions

    paths, source = _stream_setup(spark, root)
    silver = _silver(spark, root)
    return run_clean_transactions(spark, source, silver.outlets, silver.season, paths)


def stream_outlet_month_volume(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming.lines import run_outlet_month_volume

    paths, source = _stream_setup(spark, root)
    return run_outlet_month_volume(spark, source, _silver(spark, root).outlets, paths)


def stream_high_frequency_alerts(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming.lines import run_high_frequency_alerts

    paths, source = _stream_setup(spark, root)
    return run_high_frequency_alerts(spark, source, paths)


# Further audits -----------------------------------------------------------------


def distributor_flagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept in Silver although their distributor has no seasonality label,
    per distributor and period: they are scored with a neutral season factor."""
    s = _silver(spark, root)
    labelled = s.season.select("Distributor_ID").distinct()
    flagged = s.lines.join(labelled, "Distributor_ID", "left_anti")
    return flagged.groupBy("Distributor_ID", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("Volume_Liters").alias("Volume_Liters")
    )


def outlet_yoy_volume(spark: SparkSession, root: str) -> DataFrame:
    """Clean volume per outlet and month beside the same month one year earlier."""
    monthly = P.outlet_month_volume(_silver(spark, root).lines).select("Outlet_ID", "Year", "Month", "Volume_Liters")
    earlier = monthly.select(
        "Outlet_ID", (F.col("Year") + 1).alias("Year"), "Month", F.col("Volume_Liters").alias("prev_year_volume")
    )
    out = monthly.join(earlier, ["Outlet_ID", "Year", "Month"], "left")
    return out.select(
        "Outlet_ID",
        "Year",
        "Month",
        "Volume_Liters",
        "prev_year_volume",
        (F.col("Volume_Liters") - F.col("prev_year_volume")).alias("yoy_change"),
    )
