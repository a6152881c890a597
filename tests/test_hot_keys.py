"""Frequent keys, many copies and stray points neither crowd one task nor change a result."""

import re

from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators import features, quality, silver, spatial
from shelfcast.sources.tables import RAW_SCHEMAS


def test_lines_of_an_outlet_are_aggregated_before_they_meet(spark):
    lines = spark.createDataFrame(
        [("OUT_00001", 2024, m, "DIST_C_01", f"SKU_{s}", 1.5, 10.0) for m in range(1, 13) for s in range(9)],
        "Outlet_ID string, Year int, Month int, Distributor_ID string, SKU_ID string, Volume_Liters double, Total_Bill_Value double",
    )
    outlets = spark.createDataFrame([("OUT_00001",), ("OUT_00002",)], "Outlet_ID string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        passing = silver.passing_lines(silver.txn_line_groups(lines))
        clean = quality.spread_join(passing, outlets, ["Outlet_ID"], "left_semi")
        stats = features.january_features(clean)
        plan = stats._jdf.queryExecution().executedPlan().toString()
        assert clean.count() == passing.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    meets = re.findall(r"Exchange hashpartitioning\(Outlet_ID#\d+, \d+\)[^\n]*\n([^\n]*)", plan)
    assert meets and all("Aggregate" in child for child in meets)


def test_lines_of_a_large_outlet_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(silver, "LARGE_OUTLET", 20)
    # Made-up lines: one large outlet, a small one, an unknown one and lines without any, each line twice.
    rows = [
        (outlet, 2024, 1 + n % 12, "DIST_C_01", f"SKU_{n}", 1.5, 10.0)
        for outlet, count in (("OUT_00001", 40), ("OUT_00002", 3), ("OUT_00003", 2), (None, 2))
        for n in range(count)
    ]
    lines = spark.createDataFrame(rows * 2, RAW_SCHEMAS["txn_history"])
    outlets = spark.createDataFrame([("OUT_00001",), ("OUT_00002",)], "Outlet_ID string")
    groups = silver.outlet_line_groups(lines, outlets)
    known = groups.groupBy("Outlet_ID", silver.KNOWN, silver.COPIES).count().collect()
    expected = {("OUT_00001", True, 2, 40), ("OUT_00002", True, 2, 3), ("OUT_00003", None, 2, 2), (None, None, 2, 2)}
    assert {tuple(r) for r in known} == expected
    assert silver.silver_transactions_from(groups, outlets).count() == 43


def test_copies_of_a_table_are_not_broadcast_as_if_they_were_one(spark):
    keys = spark.range(300_000)
    plan = quality.spread_join(keys, keys, ["id"], "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_repeated_rows_are_numbered_without_gaps(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 10_007)], "x string, n long")
    got = quality.repeat_rows(counts, "n").groupBy("x").agg(F.count("*"), F.count_distinct("_k"), F.min("_k"), F.max("_k"))
    assert sorted(map(tuple, got.collect())) == [("a", 1, 1, 1, 1), ("b", 2, 2, 1, 2), ("c", 10_007, 10_007, 1, 10_007)]
    assert quality.repeat_rows(counts.where("n > 1"), "n", first=2).count() == 1 + 10_006


def test_a_point_at_the_pole_does_not_widen_the_grid(spark):
    outlets = spark.createDataFrame([("OUT_00001", 7.0, 80.0)], "Outlet_ID string, Latitude double, Longitude double")
    assert spatial._grid(outlets, 500.0).first()["_ncols"] > 70_000
    name, key, _, values = C.POI_CATEGORIES[0]
    tag = {key: list(values)[0]}
    pois = spark.createDataFrame(
        [(1, 7.001, 80.001, tag), (2, 7.1, 80.0, tag), (3, 90.0, 80.0, tag)],
        "poi_id long, Latitude double, Longitude double, tags map<string,string>",
    )
    assert spatial.poi_counts(outlets, pois).first()[name] == 1
