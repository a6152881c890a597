"""Rules that drop or flag, keys without a parent, and exact text in delivered CSV files."""

import pytest

from shelfcast.operators import quality as Q
from shelfcast.operators import silver as S
from shelfcast.plans import jobs
from shelfcast.plans.layers import SilverLayer
from shelfcast.sources.sinks import export_csv, read_exported_csv
from shelfcast.sources.tables import RawInputs


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_without_settings_lines_are_dropped_and_flagged_as_in_silver(spark, odd_root):
    silver = SilverLayer(RawInputs(spark, odd_root))
    found = S.flagged_transactions(silver.raw.txn, silver.outlets, silver.season)
    assert _same_rows(found.drop("flags"), silver.lines)
    assert {r.f for r in found.selectExpr("explode(flags) f").distinct().collect()} <= {"distributor_not_in_seasonality"}


def test_each_rule_can_drop_or_flag(spark):
    txn = spark.createDataFrame(
        [
            ("OUT_00001", 2024, 1, "DIST_W_01", "SKU_01", 5.0, 9.0),
            ("OUT_00001", 2024, 1, "DIST_W_01", "SKU_01", 5.0, 9.0),
            ("OUT_00001", 2019, 1, "DIST_W_01", "SKU_01", -1.0, 9.0),
            (None, 2024, 1, None, "SKU_01", float("nan"), 9.0),
        ],
        "Outlet_ID string, Year int, Month int, Distributor_ID string, SKU_ID string, Volume_Liters double, Total_Bill_Value double",
    )
    outlets = spark.createDataFrame([("OUT_00001",)], "Outlet_ID string")
    season = spark.createDataFrame([("DIST_W_01",), (None,)], "Distributor_ID string")
    keep = {"exact_copy_duplicate": "flag", "non_positive_volume": "flag"}
    rows = S.flagged_transactions(txn, outlets, season, keep).collect()
    assert sorted(r.flags for r in rows) == [[], ["exact_copy_duplicate"]]
    keep |= {"year_out_of_range": "flag"}
    rows = S.flagged_transactions(txn, outlets, season, keep).collect()
    assert sorted(r.flags for r in rows) == [[], ["exact_copy_duplicate"], ["non_positive_volume", "year_out_of_range"]]
    with pytest.raises(ValueError):
        S.flagged_transactions(txn, outlets, season, {"no such reason": "flag"})
    with pytest.raises(ValueError):
        S.flagged_transactions(txn, outlets, season, {"year_out_of_range": "keep"})


def test_orphans_of_keys_with_several_columns(spark):
    child = spark.createDataFrame([(1, "a", 7), (1, "b", 8), (1, "b", 9), (None, "a", 1), (None, "b", 2)], "x int, y string, n int")
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "px int, py string")
    rows = Q.check_referential_integrity(child, ["x", "y"], parent, ["px", "py"])
    assert rows.columns == child.columns
    assert sorted(r.n for r in rows.collect()) == [2, 8, 9]
    keys = Q.orphan_keys(child, ["x", "y"], parent, ["px", "py"])
    assert {tuple(r) for r in keys.collect()} == {(1, "b", 2), (None, "b", 1)}


def test_delivered_text_comes_back_exactly(spark, scratch_dir):
    # Invented values that are hard to write as CSV.
    texts = ["a\rb", "a\r\nb", "a\nb", "\r", "\n", "\r\n", "", " ", "\t x ", "NA", "null", "NaN", '"', '""', 'a"b', "\\", 'a\\"b', "\\n", ",", "a,b", "#x", "'", None, " ", "\x85", "-"]
    rows = [(i, t, u) for i, (t, u) in enumerate((t, u) for t in texts for u in (texts[0], texts[-1], t))]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    for files in (1, 5):
        path = export_csv(table.repartition(files), f"{scratch_dir}/texts-{files}")
        assert [tuple(r) for r in read_exported_csv(spark, path, table.schema).orderBy("id").collect()] == rows
    # The first value of a file decides nothing about its line ends.
    for i, text in enumerate(texts):
        one = spark.createDataFrame([(text, 1)], "a string, n int")
        path = export_csv(one.coalesce(1), f"{scratch_dir}/first-{i}")
        assert [tuple(r) for r in read_exported_csv(spark, path, one.schema).collect()] == [(text, 1)], repr(text)


def test_a_rerun_replaces_the_delivered_rejects(spark, odd_root):
    first = jobs.rejected_rows_csv(spark, odd_root).count()
    assert first and jobs.rejected_rows_csv(spark, odd_root).count() == first
