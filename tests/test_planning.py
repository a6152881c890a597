"""Runs from CSV files and the jobs that use the potential estimate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import PREDICTION_TABLES
from shelfcast.operators.silver import holidays_per_month
from shelfcast.plans import jobs, planning
from shelfcast.plans.pipeline import run_from_csv_files
from shelfcast.sources.tables import RAW_SCHEMAS, RawInputs, read_csv_table

WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@pytest.fixture(scope="module")
def history(spark, tiny_root):
    """Clean order lines as pandas rows."""
    return jobs.silver_transactions(spark, tiny_root).toPandas()


def test_csv_fields_keep_their_text(spark, tmp_path):
    # Made-up rows with every kind of field text that needs care.
    path = tmp_path / "holidays.csv"
    path.write_text('Holiday_Type,Date,Holiday_Name,extra\n" a, ""b""\nc ",2024-01-15,"NA",1\nnone,#N/A,"",2\n')
    rows = read_csv_table(spark, str(path), RAW_SCHEMAS["holiday_list"]).collect()
    assert [tuple(r) for r in rows] == [("2024-01-15", None, ' a, "b"\nc '), (None, None, "none")]


def test_csv_tags_and_whole_numbers(spark, tmp_path):
    path = tmp_path / "pois.csv"
    path.write_text('poi_id,Latitude,Longitude,tags\n7.0,6.9,79.8,"{""amenity"":""school""}"\n8,x,,\n')
    rows = read_csv_table(spark, str(path), RAW_SCHEMAS["poi_nodes"]).collect()
    assert [tuple(r) for r in rows] == [(7, 6.9, 79.8, {"amenity": "school"}), (8, None, None, None)]


def test_run_from_csv_files_equals_the_run_from_tables(spark, tiny_root, tmp_path):
    raw = RawInputs(spark, tiny_root)
    files = {name: str(tmp_path / f"my {name} v2.csv") for name in PREDICTION_TABLES}
    for name, path in files.items():
        raw.table(name).write.options(**WRITE).csv(path)
    expected = {r.Outlet_ID: r.Maximum_Monthly_Liters for r in jobs.potential_predictions(spark, tiny_root).collect()}

    found = run_from_csv_files(spark, files, str(tmp_path / "lake")).collect()
    assert {r.Outlet_ID: r.Maximum_Monthly_Liters for r in found} == pytest.approx(expected)

    first, second = sorted(expected)[:2]
    template = tmp_path / "wanted.csv"
    template.write_text(f"note,my OUTLET\nx,{first}\ny,{second}\nz,{first}\nw,nobody\n")
    cut = run_from_csv_files(spark, files, str(tmp_path / "lake2"), str(template)).orderBy("row_id").collect()
    assert [(r.row_id, r.Outlet_ID) for r in cut] == [(1, second), (2, first)]


def test_potential_vs_history(spark, tiny_root, history):
    best = history.groupby(["Outlet_ID", "Year", "Month"]).Volume_Liters.sum().groupby("Outlet_ID").max()
    rows = planning.potential_vs_history(spark, tiny_root).toPandas().set_index("Outlet_ID")
    assert set(rows.index) == set(best.index)
    assert np.allclose(rows.best_month_liters, best[rows.index])
    assert np.allclose(rows.potential_ratio, rows.Maximum_Monthly_Liters / rows.best_month_liters)


def test_monthly_grain_and_supply_plan(spark, tiny_root, history):
    monthly = history.groupby(["Outlet_ID", "Year", "Month"]).Volume_Liters.sum().groupby("Outlet_ID")
    rows = planning.monthly_grain_predictions(spark, tiny_root).toPandas().set_index("Outlet_ID")
    assert set(rows.index) == set(monthly.groups)
    assert (rows.n_months == monthly.count()[rows.index]).all()
    assert np.allclose(rows.mean_monthly_liters, monthly.mean()[rows.index])
    assert (rows.Maximum_Monthly_Liters >= rows.mean_monthly_liters - 1e-3).all()

    plan = planning.january_supply_plan(spark, tiny_root).toPandas()
    pairs = history.groupby(["Distributor_ID", "SKU_ID"]).Outlet_ID.nunique()
    assert dict(zip(zip(plan.Distributor_ID, plan.SKU_ID), plan.n_outlets)) == pairs.to_dict()
    assert plan.planned_liters.sum() == pytest.approx(rows.Maximum_Monthly_Liters.sum())
    last = history[(history.Year == 2025) & (history.Month == 1)].Volume_Liters.sum()
    assert plan.last_january_liters.sum() == pytest.approx(last)


def test_backtest_uses_only_earlier_data(spark, tiny_root, tmp_path, monkeypatch):
    monkeypatch.setattr(planning, "BACKTEST_YEARS", (2024,))
    before = {r.Outlet_ID: r for r in planning.january_backtest(spark, tiny_root).collect()}
    assert before
    raw = RawInputs(spark, tiny_root)
    later = F.when(F.col("Year") >= 2024, F.col("Volume_Liters") * 1.5).otherwise(F.col("Volume_Liters"))
    raw.txn.withColumn("Volume_Liters", later).write.parquet(f"{tmp_path}/txn_history.parquet")
    for name in PREDICTION_TABLES[1:]:
        raw.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    for r in planning.january_backtest(spark, str(tmp_path)).collect():
        if r.Outlet_ID in before:
            assert r.predicted_liters == pytest.approx(before[r.Outlet_ID].predicted_liters)


def test_weights_move_with_the_target_year():
    assert planning._weights_before(2022, planning.MONTHLY_GRAIN) == {2019: 0.10, 2020: 0.35, 2021: 0.55}


def test_repeated_holidays_count_once_by_date(spark):
    # Made-up dates: the first two are the same day in UTC.
    dates = [("2024-01-15T00:00:00Z",), ("2024-01-15T05:00:00+05:00",), ("2024-01-16T00:00:00Z",), ("soon",)]
    table = spark.createDataFrame(dates, "Date string")
    assert [tuple(r) for r in holidays_per_month(table, distinct_dates=True).collect()] == [(2024, 1, 2)]
    assert [tuple(r) for r in holidays_per_month(table).collect()] == [(2024, 1, 3)]
