"""Plans that hold up on large tables: what is broadcast, sorted and shuffled. All rows are made up."""

import pytest

from shelfcast.operators import features as FE
from shelfcast.operators import silver as S
from shelfcast.plans.layers import SilverLayer
from shelfcast.plans.refresh import InputsWithLines, latest_month
from shelfcast.sources.tables import RAW_SCHEMAS, RawInputs
from shelfcast.streaming.lines import arrived_copies

LINE = ("OUT_00001", 2024, 1, "DIST_W_01", "SKU_01", 5.0, 50.0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark, *dates, outlet="OUT_00001"):
    return spark.createDataFrame([(outlet, *date, *LINE[3:]) for date in dates], RAW_SCHEMAS["txn_history"])


def test_outlets_are_looked_up_without_broadcast_or_sort(spark):
    outlets = spark.createDataFrame([("OUT_00001",)], "Outlet_ID string")
    plan = _plan(S.outlet_line_groups(_lines(spark, (2024, 1)), outlets))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_very_many_lines_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "LINES_PER_TASK", 2)
    outlets = spark.createDataFrame([("OUT_00001",)], "Outlet_ID string")
    lines = spark.createDataFrame([(*LINE[:5], float(i), 50.0) for i in range(1, 41)], RAW_SCHEMAS["txn_history"])
    groups = S.outlet_line_groups(lines, outlets)
    assert groups.rdd.getNumPartitions() == 20
    assert S.silver_transactions_from(groups, outlets).count() == 40


def test_line_statistics_keep_no_sets(spark):
    lines = _lines(spark, (2020, 1), (2025, 12), (2025, 12), (2024, 1), (2024, 12))
    found = FE.outlet_line_statistics(lines)
    assert "ObjectHashAggregate" not in _plan(found)
    row = found.first()
    assert (row.n_distinct_months, row.n_year_months, row.jan_years_present, row.sku06_active_months) == (2, 4, 2, 0)


def test_reorder_rate_counts_lines_of_any_date(spark):
    lines = _lines(spark, (2024, 1), (2024, 1), (2025, 1), (2024, 13), (1999, 1), (2024, None))
    assert FE.outlet_reorder_rate(lines).first().avg_monthly_reorders == pytest.approx(5 / 4)


def test_latest_month_shuffles_outlets_not_lines(spark, tiny_root):
    raw = RawInputs(spark, tiny_root)
    known = SilverLayer(raw).outlets.first().Outlet_ID
    lines = _lines(spark, (2024, 12), (2023, 5), outlet=known).union(_lines(spark, (2025, 3), outlet="OUT_99999"))
    assert latest_month(SilverLayer(InputsWithLines(raw, lines))) == (2024, 12)
    assert latest_month(SilverLayer(InputsWithLines(raw, lines.where("Year = 2025")))) is None


def test_streamed_lines_are_shuffled_before_copies_are_counted(spark):
    below = _plan(arrived_copies(_lines(spark, (2024, 1)))).rsplit("Exchange", 1)[1]
    assert "HashAggregate" not in below
