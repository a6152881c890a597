"""Streaming jobs: arrival in batches, late copies and a restart give the batch results."""

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.plans.layers import SilverLayer
from shelfcast.sources.tables import RAW_SCHEMAS, RawInputs
from shelfcast.streaming import lines as ST

from .compare import assert_same_rows


def _land(table, path):
    pq.write_table(table, path)


def _frame(df):
    """Rows as an object frame, so nullable integers stay integers."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def test_stream_restart_matches_batch(spark, tiny_root, scratch_dir):
    raw = pq.read_table(os.path.join(tiny_root, "txn_history.parquet"))
    n = raw.num_rows
    first = raw.slice(0, n // 2)
    second = raw.slice(n // 2)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = ST.StreamPaths(os.path.join(scratch_dir, "stream"))
    silver = SilverLayer(RawInputs(spark, tiny_root))
    outlets = silver.outlets

    # First half arrives; the query stops.
    _land(first, os.path.join(landing, "part-0001.parquet"))
    ST.run_clean_transactions(spark, landing, outlets, silver.season, paths)
    ST.run_outlet_month_volume(spark, landing, outlets, paths)
    ST.run_high_frequency_alerts(spark, landing, paths)
    # The rest arrives, including late lines for old months and copies of earlier lines;
    # the queries restart from their checkpoints.
    _land(second, os.path.join(landing, "part-0002.parquet"))
    _land(first.slice(0, 50), os.path.join(landing, "part-0003.parquet"))
    clean = ST.run_clean_transactions(spark, landing, outlets, silver.season, paths)
    volume = ST.run_outlet_month_volume(spark, landing, outlets, paths)
    alerts = ST.run_high_frequency_alerts(spark, landing, paths)
    # A rerun with nothing new changes nothing.
    again = ST.run_clean_transactions(spark, landing, outlets, silver.season, paths)
    assert again.count() == clean.count()

    # Batch over the same lines (both files plus the repeated 50).
    batch_raw = spark.read.parquet(landing)
    from shelfcast.operators import silver as S

    groups = S.txn_line_groups(batch_raw)
    expected_lines = S.silver_transactions_from(groups, outlets)
    assert_same_rows(clean.collect(), clean.columns, _frame(expected_lines))

    exp_vol = expected_lines.groupBy("Outlet_ID", "Year", "Month").agg(
        F.sum("Volume_Liters").alias("Volume_Liters"), F.count(F.lit(1)).alias("n_lines")
    )
    assert_same_rows(volume.collect(), volume.columns, _frame(exp_vol))

    exp_alerts = S.high_frequency_review(batch_raw)
    assert_same_rows(alerts.collect(), alerts.columns, _frame(exp_alerts))

    rejects = ST.stream_quarantine(spark, paths)
    exp_rejects = S.transaction_rejects_from(groups, outlets, expected_lines, silver.season)
    assert_same_rows(rejects.collect(), rejects.columns, _frame(exp_rejects))


def test_copies_and_orphans_are_quarantined_when_they_arrive(spark, scratch_dir):
    """Made-up lines: copies that differ in NaN and NULL, within one delivery and across several."""
    nan = float("nan")
    good = ("OUT_00001", 2024, 1, "DIST_W_01", "SKU_01", 5.0, 50.0)
    orphan = ("OUT_00009", *good[1:])
    no_volume, nan_volume, both = (*good[:5], None, 50.0), (*good[:5], nan, 50.0), (*good[:5], nan, nan)
    deliveries = [
        [good, good, no_volume, both],
        [nan_volume, orphan],
        [good, orphan, no_volume, nan_volume, both, (*good[:5], None, None)],
    ]
    outlets = spark.createDataFrame([("OUT_00001",)], "Outlet_ID string")
    season = spark.createDataFrame([("DIST_C_01",)], "Distributor_ID string")
    landing, paths = os.path.join(scratch_dir, "landing"), ST.StreamPaths(os.path.join(scratch_dir, "stream"))
    found = []
    for rows in deliveries:
        spark.createDataFrame(rows, RAW_SCHEMAS["txn_history"]).coalesce(1).write.mode("append").parquet(landing)
        clean = ST.run_clean_transactions(spark, landing, outlets, season, paths)
        assert [tuple(r) for r in clean.collect()] == [good]
        found.append(ST.stream_quarantine(spark, paths).groupBy(C.REASON_COL).count().collect())
    by_reason = [{r[0]: r[1] for r in rows} for rows in found]
    assert by_reason[0] == {C.R_COPY: 1, C.R_NULL: 2, C.R_ORPHAN_DIST: 1}
    assert by_reason[1] == {C.R_COPY: 2, C.R_NULL: 3, C.R_ORPHAN_DIST: 1, C.R_ORPHAN_OUTLET: 1}
    assert by_reason[2] == {C.R_COPY: 8, C.R_NULL: 7, C.R_ORPHAN_DIST: 1, C.R_ORPHAN_OUTLET: 1}
    nulls = ST.stream_quarantine(spark, paths).where(F.col(C.REASON_COL) == C.R_NULL)
    assert nulls.where(F.isnan("Volume_Liters")).count() == 4
    assert nulls.where(F.isnan("Total_Bill_Value")).count() == 2


def test_replaced_file_is_read_again(spark, scratch_dir):
    """Made-up files: another one is no reason to start again, a replaced one is."""
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    os.makedirs(landing)
    spark.range(3).toPandas().to_parquet(os.path.join(landing, "a.parquet"))
    first = ST.current_paths(spark, root, landing)
    spark.range(3).toPandas().to_parquet(os.path.join(landing, "b.parquet"))
    assert ST.current_paths(spark, root, landing) == first
    spark.range(900).toPandas().to_parquet(os.path.join(landing, "a.parquet"))
    second = ST.current_paths(spark, root, landing)
    assert second != first
    assert ST.current_paths(spark, root, landing) == second


def test_state_is_kept_on_disk(spark, scratch_dir):
    """One made-up line; the session keeps its own settings."""
    landing, paths = os.path.join(scratch_dir, "landing"), ST.StreamPaths(os.path.join(scratch_dir, "stream"))
    line = ("OUT_00001", 2024, 1, "DIST_W_01", "SKU_01", 5.0, 50.0)
    spark.createDataFrame([line], RAW_SCHEMAS["txn_history"]).coalesce(1).write.parquet(landing)
    before = {name: spark.conf.get(name, None) for name in ST.STATE_ON_DISK}
    assert ST.run_high_frequency_alerts(spark, landing, paths, threshold=0).count() == 1
    assert {name: spark.conf.get(name, None) for name in ST.STATE_ON_DISK} == before
    with open(os.path.join(paths.checkpoint("high_frequency_alerts"), "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
