"""Job-level laws: sampling, anomaly labels, Bronze round trip and rerun safety."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.anomaly import isolation_forest
from shelfcast.plans import jobs
from shelfcast.plans.pipeline import Lake
from shelfcast.session import default_lake_root


def test_line_sample_is_a_repeatable_subset(spark, tiny_root):
    lines = jobs.silver_transactions(spark, tiny_root)
    n = lines.count()
    a = jobs.line_sample(spark, tiny_root).collect()
    b = jobs.line_sample(spark, tiny_root).collect()
    assert len(a) == min(5000, n)
    assert sorted(a) == sorted(b)
    pool = {}
    for r in lines.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in a:
        pool[tuple(r)] -= 1
        assert pool[tuple(r)] >= 0


def test_anomaly_labels_follow_the_laws(spark, tiny_root):
    flags = jobs.outlet_anomaly_flags(spark, tiny_root).collect()
    n = len(flags)
    n_bad = sum(1 for r in flags if r.anomaly == -1)
    assert abs(n_bad - 0.05 * n) <= 1 + 0.05
    assert all(0 < r.anomaly_score < 1 for r in flags)
    assert {r.anomaly for r in flags} <= {-1, 1}


def test_anomaly_scores_ignore_partitioning_and_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(f"o{i}", float(rng.gamma(2, 10)), float(rng.gamma(2, 30)), float(rng.random()), int(rng.integers(1, 40))) for i in range(600)]
    rows += [("twin_a", 500.0, 900.0, 2.0, 1), ("twin_b", 500.0, 900.0, 2.0, 1), ("nulls", None, None, None, None)]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, d int")
    one = {r.k: r.anomaly_score for r in isolation_forest(df, "k", ["a", "b", "c", "d"]).collect()}
    two = {r.k: r.anomaly_score for r in isolation_forest(df.repartition(9), "k", ["a", "b", "c", "d"]).collect()}
    assert one == pytest.approx(two)
    assert one["twin_a"] == one["twin_b"]
    assert one["twin_a"] > np.median(list(one.values()))


def test_bronze_copies_round_trip(spark, tiny_root):
    report = {r.source: (r.n_rows, r.n_columns) for r in jobs.bronze_ingest(spark, tiny_root).collect()}
    lake = Lake(default_lake_root(spark, tiny_root))
    for name, (n_rows, n_cols) in report.items():
        raw = spark.read.parquet(f"{tiny_root}/{name}.parquet")
        back = spark.read.parquet(lake.bronze(name))
        assert raw.count() == n_rows and len(raw.columns) == n_cols
        assert raw.schema.simpleString() == back.schema.simpleString() or [f.name for f in raw.schema] == back.columns
        if name not in ("poi_nodes",):
            assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_pipeline_rerun_replaces_outputs(spark, tiny_root):
    first = sorted(jobs.potential_predictions(spark, tiny_root).collect())
    lake = Lake(default_lake_root(spark, tiny_root))
    n_rejects = spark.read.parquet(lake.path("rejected", "transactions")).count()
    second = sorted(jobs.potential_predictions(spark, tiny_root).collect())
    assert first == second
    assert spark.read.parquet(lake.path("rejected", "transactions")).count() == n_rejects
    ids = [r.row_id for r in second]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert spark.read.parquet(lake.path("gold", "outlet_features")).select(F.col("Outlet_ID")).distinct().count() == len(ids)
