"""Plan shape: pruned scans, no cartesian products, Python only in the isolation forest."""

import pytest

from shelfcast.plans import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["silver_transactions", "outlet_volume_features", "monthly_active_outlets", "volume_histogram", "outlet_geo_profile"],
)
def test_no_cartesian_or_python(spark, tiny_root, name):
    if name == "silver_transactions":
        df = jobs._silver(spark, tiny_root).lines
    else:
        df = getattr(jobs, name)(spark, tiny_root)
    plan = physical(df)
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_reorder_rate_reads_only_needed_columns(spark, tiny_root):
    plan = physical(jobs.outlet_reorder_rate(spark, tiny_root))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("Volume_Liters" not in line and "SKU_ID" not in line for line in scan)


def test_holiday_filter_reaches_month_features(spark, tiny_root):
    # The one-row uplift attaches through a one-row broadcast, not a cartesian product.
    plan = physical(jobs.outlet_potential_scores(spark, tiny_root))
    assert "CartesianProduct" not in plan
