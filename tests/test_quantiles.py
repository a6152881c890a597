"""The balanced exact quantile operator equals NumPy on hot, NULL-keyed and tiny groups."""

import numpy as np
import pytest

from shelfcast.operators import quantiles
from shelfcast.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = {"q1": 0.25, "med": 0.5, "p90": 0.9}


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"g{i % 40}")
        v = float(rng.choice([rng.normal(50, 20), 0.0, -3.25, 1e-9, 7.0]))
        rows.append((g, v))
    rows += [("one", 5.0), ("nan", float("nan")), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def expected(rows):
    groups = {}
    for g, v in rows:
        if not np.isnan(v):
            groups.setdefault(g, []).append(v)
    return {g: {n: float(np.percentile(vs, p * 100)) for n, p in PROBS.items()} for g, vs in groups.items()}


def test_exact_quantiles_match_numpy(sample):
    rows, df = sample
    got = {r["g"]: {n: r[n] for n in PROBS} for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for g in want:
        for n in PROBS:
            assert got[g][n] == pytest.approx(want[g][n], rel=1e-12, abs=1e-12)


def test_small_and_large_groups_have_the_same_quantiles(sample, monkeypatch):
    rows, df = sample
    monkeypatch.setattr(quantiles, "LARGE_GROUP", 150)
    found = quantiles.quantiles_of_many_groups(df, ["g"], "v", PROBS).collect()
    want = expected(rows)
    assert len(found) == len(want)
    for r in found:
        assert [r[n] for n in PROBS] == pytest.approx([want[r["g"]][n] for n in PROBS], rel=1e-12, abs=1e-12)


def test_global_quantile(sample):
    rows, df = sample
    got = exact_quantiles(df, [], "v", {"med": 0.5}).collect()[0]["med"]
    assert got == pytest.approx(float(np.median([v for _, v in rows if not np.isnan(v)])))


def test_approx_quantiles_stay_within_rank_error(sample):
    rows, df = sample
    got = {r["g"]: r["med"] for r in approx_quantiles(df, ["g"], "v", {"med": 0.5}).collect()}
    for g, vs in ((g, sorted(v for k, v in rows if k == g and not np.isnan(v))) for g in got):
        n = len(vs)
        ranks = [i + 1 for i, x in enumerate(vs) if x == got[g]]
        assert ranks and min(abs(r - (0.5 * (n - 1) + 1)) for r in ranks) <= 0.01 * n + 1


def test_several_columns_in_one_pass(spark):
    from shelfcast.operators.quantiles import exact_quantiles_of_columns

    nan = float("nan")
    rows = [("a", 1.0, 5), ("a", 2.0, None), ("a", nan, 7), (None, None, 3), ("b", None, None)]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    found = exact_quantiles_of_columns(df, ["g"], {"x": {"x_low": 0.0, "x_mid": 0.5}, "y": {"y_mid": 0.5}})
    assert {tuple(r) for r in found.collect()} == {("a", 1.0, 1.5, 6.0), (None, None, None, 3.0)}
