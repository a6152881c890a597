"""Hand-sized cases for the cleaning, rule, feature, scoring and delivery operators."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.cleaning import coerce_int, normalize_label, replace_aliases, round4, utc_date
from shelfcast.functions.rules import bad_prefix_format, out_of_range
from shelfcast.operators import features as FE
from shelfcast.operators import profiling as P
from shelfcast.operators import quality as Q
from shelfcast.operators import scoring as SC
from shelfcast.operators import silver as S

TXN_SCHEMA = (
    "Outlet_ID string, Year int, Month int, Distributor_ID string, SKU_ID string, "
    "Volume_Liters double, Total_Bill_Value double"
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_duplicates_keep_every_row_copies_keep_first(spark):
    df = one_col(spark, ["A", "A", "B", None, None])
    assert sorted(r.x or "" for r in Q.check_duplicates(df, ["x"]).collect()) == ["", "", "A", "A"]
    assert [r.x for r in Q.check_exact_copies(df.filter("x is not null"), ["x"]).collect()] == ["A"]


def test_range_rule_passes_bounds_and_null(spark):
    df = one_col(spark, [0.0, 0.001, 99999.0, 100000.0, None, float("nan")], "double")
    bad = df.filter(out_of_range(F.col("x"), 0.001, 99999.0, is_float=True)).collect()
    assert sorted(r.x for r in bad) == [0.0, 100000.0]


def test_prefix_format_rule(spark):
    df = one_col(spark, ["OUT_12345", "OUT_123456", "xOUT_12345", None, "OUT_１２３４５", "out_12345"])
    bad = [r.x for r in df.filter(bad_prefix_format(F.col("x"), C.OUTLET_ID_PATTERN)).collect()]
    assert sorted(bad, key=str) == sorted(["xOUT_12345", None, "out_12345"], key=str)


def test_coordinates_failing_two_rules_give_two_rejects(spark):
    raw = spark.createDataFrame([("OUT_00001", 80.0, 7.0), ("OUT_00002", 7.0, 80.0)], "Outlet_ID string, Latitude double, Longitude double")
    rejects = S.coordinate_rejects(raw).collect()
    assert sorted(r[C.REASON_COL] for r in rejects) == [C.R_LAT, C.R_LON]
    assert [r.Outlet_ID for r in S.silver_coordinates(raw).collect()] == ["OUT_00002"]
    swapped = S.swapped_coordinate_candidates(raw).collect()
    assert [(r.Latitude, r.Longitude) for r in swapped] == [(7.0, 80.0)]


def test_coerce_int(spark):
    df = one_col(spark, ["2.7", "two", "-1.9", None, " 4", "", "3.0"])
    assert [r[0] for r in df.select(coerce_int(F.col("x"))).collect()] == [2, 0, -1, 0, 4, 0, 3]


def test_label_cleaning(spark):
    df = one_col(spark, ["SMMT", " eatery ", "super market", "mini-mart", "KADE ", "Extra  large", "\tLarge"])
    out = [r[0] for r in df.select(replace_aliases(normalize_label(F.col("x")), C.OUTLET_TYPE_ALIASES)).collect()]
    assert out == ["Supermarket", "Eatery", "Supermarket", "Mini-Mart", "Kiosk", "Extra  Large", "Large"]


def test_utc_date(spark):
    df = one_col(spark, ["2024-02-01T00:00:00+05:30", "2024-01-15T00:00:00Z", "TBD", "", None, "2024-13-01T00:00:00Z"])
    y, m = F.year(utc_date(F.col("x"))), F.month(utc_date(F.col("x")))
    assert [(r[0], r[1]) for r in df.select(y, m).collect()] == [(2024, 1), (2024, 1), (None, None), (None, None), (None, None), (None, None)]


def test_round4_rounds_halves_up(spark):
    df = one_col(spark, [1.23445, 72.71235, 2.0], "double")
    assert [r[0] for r in df.select(round4(F.col("x"))).collect()] == [1.2345, 72.7124, 2.0]


def lines(spark, rows):
    return spark.createDataFrame(rows, TXN_SCHEMA)


def test_line_percentiles_interpolate(spark):
    df = lines(spark, [("OUT_00001", 2024, m, "DIST_W_01", "SKU_01", v, 1.0) for m, v in zip([1, 2, 3, 4], [1.0, 2.0, 4.0, 10.0])])
    row = FE.outlet_volume_features(df).collect()[0]
    assert math.isclose(row.p90_vol, 8.2)
    assert row.n_distinct_months == 4 and row.n_transactions == 4


def test_primary_distributor_tie_goes_to_smallest(spark):
    df = lines(spark, [("OUT_00001", 2024, 1, d, "SKU_01", 1.0, 1.0) for d in ["b", "a", "b", "a"]])
    assert FE.primary_distributor(df).collect()[0].Distributor_ID == "a"


def test_histogram_edges(spark):
    df = one_col(spark, [0.0, 5.0, 10.0], "double")
    assert [(r.bin, r.n) for r in P.histogram(df, "x", 2).orderBy("bin").collect()] == [(0, 1), (1, 2)]
    const = P.histogram(one_col(spark, [3.0, 3.0], "double"), "x", 4).orderBy("bin").collect()
    assert const[0].lower == 2.5 and const[-1].upper == 3.5 and sum(r.n for r in const) == 2
    assert P.histogram(one_col(spark, [None], "double"), "x", 4).count() == 0


def test_peer_gap_fills_null_with_group_minimum(spark):
    rows = spark.createDataFrame(
        [("a", "T", "S", 10.0), ("b", "T", "S", 20.0), ("c", "T", "S", 60.0), ("d", "T", "S", None), ("e", None, "S", None)],
        "Outlet_ID string, Outlet_Type string, Outlet_Size string, sku06_mean_vol double",
    )
    gaps = {r.Outlet_ID: r.sku06_peer_gap for r in FE.peer_gap(rows).collect()}
    assert gaps == {"a": -10.0, "b": 0.0, "c": 40.0, "d": -10.0, "e": None}


def test_peer_blend_lifts_below_median_once(spark):
    scored = spark.createDataFrame(
        [("a", "T", "S", 6, 100.0), ("b", "T", "S", 12, 200.0), ("c", "T", "S", 12, 400.0)],
        "Outlet_ID string, Outlet_Type string, Outlet_Size string, n_distinct_months long, potential_before_peer double",
    )
    out = {r.Outlet_ID: r.Maximum_Monthly_Liters for r in SC.peer_blend(scored).collect()}
    assert out == {"a": 175.0, "b": 200.0, "c": 400.0}


def gold_row(spark, **values):
    cols = {c: None for c in FE.GOLD_COLUMNS}
    cols.update(values)
    schema = ", ".join(
        f"{c} {'string' if c in ('Outlet_ID', 'Outlet_Size', 'Outlet_Type', 'Distributor_ID') else ('int' if c == 'Cooler_Count' else ('bigint' if c in ('n_transactions', 'n_distinct_months', 'n_distinct_skus', 'jan_count', 'jan_years_present') else 'double'))}"
        for c in FE.GOLD_COLUMNS
    )
    return spark.createDataFrame([tuple(cols[c] for c in FE.GOLD_COLUMNS)], schema)


def test_single_line_outlet_estimate(spark):
    gold = gold_row(
        spark, Outlet_ID="OUT_00001", mean_monthly_vol=10.0, p90_vol=10.0, max_monthly_vol=10.0,
        ceiling_ratio=10.0 / (10.0 + 1e-6), avg_monthly_reorders=1.0, n_distinct_months=1,
        Seasonality_Score=1.0, size_mult=1.0, cooler_mult=1.0,
    )
    uplift = spark.createDataFrame([(1.0,)], "holiday_uplift double")
    row = SC.estimate_potential(SC.potential_factors(gold), uplift).collect()[0]
    assert row.potential_before_peer == pytest.approx(10.4021, abs=1e-4)


def test_worked_example(spark):
    # A Large outlet with 2 coolers: SKU_01 lines of 10, 20, 30 in January 2023-2025 and 40 in June 2025.
    rows = [("OUT_00001", y, 1, "DIST_W_01", "SKU_01", v, 1.0) for y, v in [(2023, 10.0), (2024, 20.0), (2025, 30.0)]]
    rows.append(("OUT_00001", 2025, 6, "DIST_W_01", "SKU_01", 40.0, 1.0))
    df = lines(spark, rows)
    agg = FE.outlet_volume_features(df).join(FE.january_features(df), "Outlet_ID")
    f = agg.collect()[0]
    assert f.mean_monthly_vol == 25.0 and math.isclose(f.p90_vol, 37.0) and f.jan_weighted_mean == pytest.approx(24.5)
    gold = gold_row(
        spark, Outlet_ID="OUT_00001", mean_monthly_vol=25.0, p90_vol=37.0, cv=f.cv, ceiling_ratio=f.ceiling_ratio,
        jan_weighted_mean=24.5, jan_max_vol=30.0, avg_monthly_reorders=1.0, n_distinct_months=2,
        Seasonality_Score=1.15, size_mult=1.35, cooler_mult=1.12,
    )
    uplift = spark.createDataFrame([(1 + 0.02 * 34 / 3,)], "holiday_uplift double")
    row = SC.estimate_potential(SC.potential_factors(gold), uplift).collect()[0]
    assert row.base == pytest.approx(29.925)
    assert row.potential_before_peer == pytest.approx(72.7124, abs=1e-4)


def test_line_rules_partition_the_input(spark, tiny_root):
    # Clean lines + lines failing any row rule + orphan lines = raw lines.
    from shelfcast.plans import jobs

    s = jobs.run_summary(spark, tiny_root).collect()[0]
    raw = spark.read.parquet(f"{tiny_root}/txn_history.parquet").count()
    assert s.clean_lines + s.quarantined_lines + s.orphan_lines == raw


def test_results_ignore_partitioning(spark, tiny_root):
    from shelfcast.plans.layers import SilverLayer
    from shelfcast.sources.tables import RawInputs

    def rounded(rows):
        # Sums in another order differ in the last bits.
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

    base = rounded(FE.outlet_volume_features(SilverLayer(RawInputs(spark, tiny_root)).lines).collect())
    raw = RawInputs(spark, tiny_root)
    shuffled = raw.txn.repartition(13)
    other = rounded(FE.outlet_volume_features(S.silver_transactions(shuffled, S.silver_outlets(raw.outlets))).collect())
    assert base == other


def test_number_text_needs_to_be_a_number(spark):
    from shelfcast.functions.cleaning import coerce_int

    rows = spark.createDataFrame([("3d",), ("2.5f",), ("2.7",), (" 4 ",), ("-1",), ("1e1",), ("two",), (None,)], "c string")
    assert [r[0] for r in rows.select(coerce_int("c")).collect()] == [0, 0, 2, 4, -1, 10, 0, 0]


def test_date_times_without_seconds_or_with_fractions(spark):
    from shelfcast.functions.cleaning import utc_date

    texts = ["2024-01-15T00:00:00Z", "2024-01-15T00:00:00.000Z", "2024-01-15T00:00Z", "2024-02-01T00:00:00+05:30", "TBD", None]
    rows = spark.createDataFrame([(t,) for t in texts], "c string")
    found = [tuple(r) for r in rows.select(F.year(utc_date("c")), F.month(utc_date("c"))).collect()]
    assert found == [(2024, 1)] * 4 + [(None, None)] * 2


def test_exported_csv_keeps_spaces_and_empty_text(spark, scratch_dir):
    from shelfcast.sources.sinks import export_csv, read_exported_csv

    values = [" OUT_00001", "OUT_00001 ", "OUT_00001", "", None, "a,b", '"q"', "a\nb", "a\r\nb", "OUT_00001\n", "\\", 'x\\"y']
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, Outlet_ID string")
    path = export_csv(table, f"{scratch_dir}/out", single_file=True)
    assert [r.Outlet_ID for r in read_exported_csv(spark, path, table.schema).orderBy("id").collect()] == values


def test_copies_with_nan_and_null_are_equal(spark):
    """Made-up lines: one has NaN where the other has NULL."""
    good = ("OUT_00001", 2024, 1, "DIST_W_01", "SKU_01", 5.0, 50.0)
    rows = [good, (*good[:5], None, 50.0), (*good[:5], float("nan"), 50.0)]
    groups = S.txn_line_groups(spark.createDataFrame(rows, TXN_SCHEMA))
    found = S.row_rule_rejects(groups)
    counts = {r[0]: r[1] for r in found.groupBy(C.REASON_COL).count().collect()}
    assert counts == {C.R_NULL: 2, C.R_COPY: 1}
    assert found.where(F.isnan("Volume_Liters") & (F.col(C.REASON_COL) == C.R_NULL)).count() == 1


def test_returned_table_survives_later_runs(spark, scratch_dir):
    from shelfcast.sources.sinks import materialize, read_layer, temporary_tables, write_layer

    with temporary_tables(spark):
        write_layer(materialize(spark.range(3)), scratch_dir, "silver", "numbers")
    first = read_layer(spark, scratch_dir, "silver", "numbers")
    write_layer(spark.range(5), scratch_dir, "silver", "numbers")
    assert first.count() == 3
    assert read_layer(spark, scratch_dir, "silver", "numbers").count() == 5


def test_temporary_tables_are_deleted(spark):
    from shelfcast.sources.sinks import materialize, temporary_tables

    kept = materialize(spark.range(2))
    with temporary_tables(spark):
        (path,) = {f.rsplit("/", 1)[0] for f in materialize(spark.range(3)).inputFiles()}
    assert not os.path.exists(path.removeprefix("file://"))
    assert kept.count() == 2
