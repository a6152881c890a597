"""Potential by month, calibrated multipliers, mended tables and monthly deliveries."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from shelfcast.operators import calibration, learned_maximum, mending, new_outlets, regression
from shelfcast.plans import jobs, planning, refresh
from shelfcast.plans.layers import SilverLayer
from shelfcast.sources.tables import RawInputs


def _liters(rows):
    return {r.Outlet_ID: r.Maximum_Monthly_Liters for r in rows}


def test_least_squares_finds_the_coefficients_that_made_the_rows(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 2, 200), rng.integers(0, 6, 200)
    rows = [(float(1 + 0.3 * x - 0.1 * y), int(x), int(y), int(2 * y), 0) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "response double, `a b` long, c long, double_c long, never long")
    (sums,) = regression.moments(df, "response", ["a b", "c"]).values()
    found, is_open = sums.solve()
    assert sums.n_rows == 200 and found == pytest.approx([1, 0.3, -0.1]) and not is_open.any()
    (sums,) = regression.moments(df, "response", ["a b", "c", "double_c", "never"]).values()
    found, is_open = sums.solve()
    assert found[:2] == pytest.approx([1, 0.3]) and list(is_open) == [False, False, True, True, True]
    assert regression.moments(df.limit(0), "response", ["a b"]) == {}


def test_multiplier_calibration_equals_numpy(spark, tiny_root):
    gold = planning._gold(spark, tiny_root)
    s = gold.silver
    rows = calibration.monthly_observations(gold.lines, s.outlets, s.season, s.holidays_per_month).toPandas()
    terms = [c for c in rows.columns if c != "response"]
    x = np.column_stack([np.ones(len(rows)), rows[terms]])
    expected, _, rank, _ = np.linalg.lstsq(x, rows.response, rcond=None)
    found = {r.term: r for r in planning.multiplier_calibration(spark, tiny_root).collect()}
    assert set(found) == set(terms) and {r.n_observations for r in found.values()} == {len(rows)}
    if rank == x.shape[1]:
        assert [found[t].estimated for t in terms] == pytest.approx(list(np.exp(expected[1:])))


def test_identifiers_are_mended(spark):
    # Made-up identifiers: no-break space, small letters, Arabic and mathematical digits, inner space, only space.
    ids = [" out_00001\n", "OUT_٠١٢٣٤", "OUT_0000\U0001d7d9", "a b", " ", None, "straße"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "n int, x string")
    found = [r.x for r in df.select("n", mending.mended_id("x").alias("x")).orderBy("n").collect()]
    assert found == ["OUT_00001", "OUT_01234", "OUT_00001", "A B", "", None, "STRAßE"]


def test_master_rows_merge_and_coordinates_are_exchanged(spark):
    # Made-up master rows: two become equal, one conflicts with them.
    master = spark.createDataFrame(
        [("OUT_00001", "Small", None, "Hotel"), ("out_00001 ", "Small", None, "Hotel"), ("OUT_00001", "Large", "1", "Hotel")],
        "Outlet_ID string, Outlet_Size string, Cooler_Count string, Outlet_Type string",
    )
    once = mending.mended(master)
    assert sorted(r.Outlet_Size for r in once.collect()) == ["Large", "Small"]
    assert Counter(mending.mended(once).collect()) == Counter(once.collect())
    assert sorted(r.old.Outlet_ID for r in mending.mended_rows(master).collect()) == ["OUT_00001", "out_00001 "]

    coords = spark.createDataFrame(
        [("OUT_00001", 80.0, 7.0), ("OUT_00002", 7.0, 80.0), ("OUT_00003", 80.0, None), ("OUT_00004", 1.0, 2.0)],
        "Outlet_ID string, Latitude double, Longitude double",
    )
    rows = {r.Outlet_ID: (r.Latitude, r.Longitude) for r in mending.mended(coords).collect()}
    assert rows == {"OUT_00001": (7.0, 80.0), "OUT_00002": (7.0, 80.0), "OUT_00003": (80.0, None), "OUT_00004": (1.0, 2.0)}
    assert [(r.old.Latitude, r.new.Latitude, r.n_rows) for r in mending.mended_rows(coords).collect()] == [(80.0, 7.0, 1)]


def test_deliveries_add_up_to_one_run(spark, odd_root, tmp_path):
    raw = RawInputs(spark, odd_root)
    whole = SilverLayer(raw)
    year, month = refresh.latest_month(whole)
    assert (year, month) == max((r.Year, r.Month) for r in whole.lines.collect())
    new = f"coalesce(Year = {year} AND Month = {month}, false)"
    lake = str(tmp_path)
    parts = {"earlier": raw.txn.where(f"NOT {new}"), "latest": raw.txn.where(new)}
    for name in ("earlier", "latest", "latest"):  # the same delivery twice
        refresh.take_in(refresh.InputsWithLines(raw, parts[name]), lake, name)
    for layer, expected in ((refresh.SILVER, whole.lines), (refresh.REJECTED, whole.txn_rejects)):
        found = refresh.delivered(spark, lake, layer)
        assert Counter(map(str, found.collect())) == Counter(map(str, expected.collect()))


def test_monthly_refresh(spark, tiny_root):
    rows = refresh.monthly_refresh(spark, tiny_root).collect()
    assert _liters(rows) == pytest.approx(_liters(jobs.potential_predictions(spark, tiny_root).collect()))
    lines = jobs.silver_transactions(spark, tiny_root).toPandas()
    period = lines.Year * 12 + lines.Month
    counts = lines[period == period.max()].groupby("Outlet_ID").size().to_dict()
    assert {r.Outlet_ID: r.n_new_lines for r in rows if r.n_new_lines} == counts
    earlier = set(lines[period < period.max()].Outlet_ID)
    assert {r.Outlet_ID for r in rows if r.previous_liters is not None} == earlier


def test_estimates_do_not_see_the_outlet_itself(spark):
    # Made-up outlets: large ones sell ten times as much as small ones.
    sizes = {f"OUT_{i:05d}": "Large" if i % 2 else "Small" for i in range(400)}
    master = spark.createDataFrame(
        [(o, size, None, None) for o, size in sizes.items()],
        "Outlet_ID string, Outlet_Size string, Cooler_Count int, Outlet_Type string",
    )
    nowhere = ", ".join(f"{c} long" for c in new_outlets.POI_COLUMNS)
    traits = new_outlets.outlet_traits(master, spark.createDataFrame([], f"Outlet_ID string, Latitude double, Longitude double, {nowhere}"))
    liters = {o: 100.0 if size == "Large" else 10.0 for o, size in sizes.items() if o > "OUT_00009"}

    def estimates(liters):
        known = spark.createDataFrame(list(liters.items()), "Outlet_ID string, Maximum_Monthly_Liters double")
        found = new_outlets.learned_potential(new_outlets.with_known_potential(traits, known).repartition(5))
        return {r.Outlet_ID: r.predicted_liters for r in found.collect()}

    before = estimates(liters)
    assert all(before[o] == pytest.approx(100 if size == "Large" else 10, rel=0.1) for o, size in sizes.items())
    after = estimates(liters | {"OUT_00100": 1e6})
    assert after["OUT_00100"] == before["OUT_00100"] and after["OUT_00000"] > before["OUT_00000"]


def test_learned_maximum_equals_its_definition(spark, tiny_root):
    lines = jobs.silver_transactions(spark, tiny_root).toPandas()
    monthly = lines.groupby(["Outlet_ID", "Year", "Month"]).Volume_Liters.sum().reset_index()

    def before(year):
        usual = np.exp(np.log(monthly[monthly.Year < year].set_index("Outlet_ID").Volume_Liters).groupby("Outlet_ID").mean())
        january = monthly[(monthly.Year == year) & (monthly.Month == 1)].set_index("Outlet_ID").Volume_Liters
        return usual, january

    rows = planning.learned_january_maximum(spark, tiny_root).toPandas()
    for target in (2025, 2026):
        rises = np.concatenate([(january / usual).dropna() for usual, january in map(before, range(2021, target))])
        usual, january = before(target)
        found = rows[rows.target_year == target].set_index("Outlet_ID")
        assert set(found.index) == set(usual.index)
        assert np.allclose(found.maximum_liters, (usual * np.quantile(rises, 0.95))[found.index], rtol=1e-4)
        assert found.actual_liters.dropna().to_dict() == pytest.approx(january[january.index.isin(usual.index)].to_dict())


def test_learned_maximum_without_a_past_january(spark):
    # Made-up volumes: the outlet has no January before the target year.
    monthly = spark.createDataFrame(
        [("OUT_00001", 2024, 5, 10.0), ("OUT_00001", 2024, 6, 40.0), ("OUT_00001", 2025, 1, 30.0)],
        "Outlet_ID string, Year int, Month int, Volume_Liters double",
    )
    history = learned_maximum.history_before_years(monthly, 2026)
    rows = {r.target_year: r for r in learned_maximum.learned_maximum(history, (2025, 2026)).collect()}
    assert (rows[2025].maximum_liters, rows[2025].actual_liters) == (40.0, 30.0)
    assert rows[2026].maximum_liters == pytest.approx(12000 ** (1 / 3) * 1.5, rel=1e-5) and rows[2026].actual_liters is None
