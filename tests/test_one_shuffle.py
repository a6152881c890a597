"""Features of outlets that are computed where their order lines arrive. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as FE
from shelfcast.operators import mending
from shelfcast.operators import silver as S
from shelfcast.plans import jobs, layers, planning
from shelfcast.sources.tables import RAW_SCHEMAS

QUERIES = [
    planning.mended_predictions,
    jobs.potential_by_province,
    planning.potential_vs_history,
    planning.new_outlet_potential,
    jobs.gold_with_poi_counts,
    jobs.peer_group_medians,
    jobs.template_missing_outlets,
    jobs.peer_uplift_report,
    jobs.potential_box_by_type,
    jobs.template_predictions,
    jobs.potential_factors,
]


@pytest.fixture()
def lines(spark):
    nan = float("nan")
    rows = [
        (f"OUT_0000{outlet}", 2020 + n % 6, 1 + n % 5, f"DIST_W_0{1 + n % 2}", f"SKU_0{1 + n % 7}", 1.0 + n * n % 17, 9.5 + n)
        for outlet, count in ((1, 60), (2, 12), (3, 1), (4, 5))
        for n in range(count)
    ]
    odd = [
        ("OUT_00002", 2024, 13, "DIST_W_01", "SKU_01", 5.0, 50.0),
        ("OUT_00002", None, 1, "DIST_W_01", "SKU_01", 5.0, 50.0),
        ("OUT_00002", 2024, 2, "DIST_W_01", "SKU_09", nan, 50.0),
        ("out_00002 ", 2024, 1, "DIST_W_01", "SKU_08", 700.0, 50.0),
        ("OUT_00005", 2024, 1, "DIST_W_01", "SKU_01", -5.0, 50.0),
        (None, 2024, 1, "DIST_W_01", "SKU_01", 5.0, 50.0),
    ]
    return spark.createDataFrame(rows + rows[:70:3] + odd * 2, RAW_SCHEMAS["txn_history"])


@pytest.fixture()
def outlets(spark):
    return spark.createDataFrame([(f"OUT_0000{n}",) for n in (1, 2, 3, 5)], "Outlet_ID string")


def _expected(raw, outlets):
    return FE.line_features(S.silver_transactions(raw, outlets), raw)


def _same(found, expected):
    columns = sorted(expected.columns)
    got, want = ({r.Outlet_ID: r.asDict() for r in df.select(columns).collect()} for df in (found, expected))
    assert got.keys() == want.keys() and len(got) == 3
    for outlet, row in want.items():
        assert got[outlet] == pytest.approx(row), outlet


@pytest.mark.parametrize("large", [30, 1000])
def test_features_at_once_equal_those_of_written_lines(spark, lines, outlets, monkeypatch, large):
    monkeypatch.setattr(S, "LARGE_OUTLET", large)
    found = FE.line_features_at_once(lines, outlets, best_month=True)
    _same(found.drop("best_month_liters"), _expected(lines, outlets))
    months = FE.monthly_volumes(S.silver_transactions(lines, outlets)).groupBy("Outlet_ID").agg(F.max("Volume_Liters"))
    best = {r.Outlet_ID: r.best_month_liters for r in found.collect()}
    assert best == pytest.approx(dict(map(tuple, months.collect())))


@pytest.mark.parametrize("large", [30, 1000])
def test_mended_lines_share_the_shuffle_of_delivered_ones(spark, lines, outlets, monkeypatch, large):
    monkeypatch.setattr(S, "LARGE_OUTLET", large)
    delivered, mended = mending.line_features_both_ways(lines, outlets, outlets)
    _same(delivered, _expected(lines, outlets))
    _same(mended, _expected(mending.mended(lines), outlets))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_clean_lines_are_not_written(spark, tiny_root, monkeypatch, query):
    def no_lines(df, *label):
        pytest.fail(f"{query.__name__} writes {df.columns}")

    monkeypatch.setattr(layers, "materialize", no_lines)
    assert query(spark, tiny_root).columns
