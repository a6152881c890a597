"""Exact and approximate group quantiles that stay balanced on hot groups.

Spark's exact ``percentile`` aggregate keeps every value of a group in one
task's memory, so an outlet or distributor with a large share of the rows
would sit in a single task. ``exact_quantiles`` counts (group, value) pairs
instead, so repeated values collapse, and splits the values into
order-preserving buckets (binary exponent and leading mantissa bits), so a
group spreads over many tasks. A small table of bucket totals tells which
buckets hold the ranks that the quantiles need, and only the values of those
are ranked. The plan is the same at every size.

Quantiles use linear interpolation: the value at position p(n - 1) of the
ascending list, counting from 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import materialize
from .quality import null_safe_join

_EXP_OFFSET = 1100
_HUGE = 1e300
LARGE_GROUP = 100_000  # rows of a group that are no longer sorted as one array


def order_bucket(v: Column, mantissa_bits: int = 10) -> Column:
    """A long that never decreases as ``v`` grows; about 2^bits buckets per binade."""
    a = F.abs(v)
    scale = 1 << mantissa_bits
    e = F.floor(F.log2(a))
    m = F.floor(a / F.pow(F.lit(2.0), e.cast("double")) * scale)
    pos = (e + _EXP_OFFSET) * (4 * scale) + m + 1
    top = F.lit((2 * _EXP_OFFSET + 10) * 4 * scale)
    mag = F.when(a >= _HUGE, top).otherwise(pos)
    return F.when(v == 0, F.lit(0)).when(v > 0, mag).otherwise(-mag).cast("long")


def _encode_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], list[tuple[str, str, str, T.DataType]]]:
    """Replace nullable keys by (is-null flag, value-or-default) pairs, so that
    plain equality matches NULL with NULL and partitionings can be reused."""
    cols, plain, spec = [], [], []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, k in enumerate(keys):
        dt = types[k]
        nk, vk = f"__kn{i}", f"__kv{i}"
        default = F.lit("") if isinstance(dt, T.StringType) else F.lit(0).cast(dt)
        cols += [F.col(k).isNull().alias(nk), F.coalesce(F.col(k), default).alias(vk)]
        plain += [nk, vk]
        spec.append((k, nk, vk, dt))
    return df.select(*cols, *[c for c in df.columns if c not in keys]), plain, spec


def _decode_keys(df: DataFrame, spec) -> DataFrame:
    restored = [F.when(F.col(nk), F.lit(None).cast(dt)).otherwise(F.col(vk)).alias(k) for k, nk, vk, dt in spec]
    internal = {c for _, nk, vk, _ in spec for c in (nk, vk)}
    return df.select(*restored, *[c for c in df.columns if c not in internal])


def count_values(df: DataFrame, keys: Sequence[str], value: str, count: str = "_c") -> DataFrame:
    """Rows per (keys, value) without NULL and NaN values, written once for several uses."""
    values = df.select(*keys, F.col(value).cast("double").alias(value)).filter(F.col(value).isNotNull() & ~F.isnan(value))
    return materialize(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count)), "value-counts")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """One row per group with at least one non-null value: keys + one column per quantile.

    NULL keys form their own group. NULL and NaN values are ignored.
    """
    return quantiles_of_counts(count_values(df, keys, value), keys, value, probs)


def quantiles_of_many_groups(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """``exact_quantiles`` for many groups, most of them small: each of those is sorted as one array.

    Groups of more than ``LARGE_GROUP`` rows take the bucketed plan. ``df`` is
    read three times, so write it first if it is expensive.
    """
    v = F.col(value).cast("double")
    values = df.select(*keys, v.alias("_v")).where(v.isNotNull() & ~F.isnan(v))
    # Bounded: one row for every LARGE_GROUP rows at most.
    large = F.broadcast(values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_GROUP).drop("_n"))
    small = null_safe_join(values, large, keys, "left_anti").groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_s"))
    rest = null_safe_join(values, large, keys, "left_semi")
    return small.select(*keys, *quantiles_of_sorted("_s", probs)).unionByName(exact_quantiles(rest, keys, "_v", probs))


def quantiles_of_sorted(values: str, probs: Mapping[str, float]) -> list[Column]:
    """Quantiles of the ascending array ``values``; NULL if it is empty."""
    outs = []
    for name, p in probs.items():
        pos = (F.size(values) - 1) * float(p)
        frac = pos - F.floor(pos)
        lo, hi = (F.get(values, end.cast("int")) for end in (F.floor(pos), F.ceil(pos)))
        outs.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return outs


def exact_quantiles_of_columns(
    df: DataFrame, keys: Sequence[str], wanted: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Quantiles of several columns in one pass: ``wanted`` gives the result's names and shares for each column.

    The columns become rows of (keys, column, value), which are counted and
    ranked together. A column without values in a group has NULL quantiles; a
    group without any values is missing.
    """
    pairs = [F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in wanted]
    rows = df.select(*keys, F.inline(F.array(*pairs)))
    shares = {p: f"_p{i}" for i, p in enumerate(sorted({p for probs in wanted.values() for p in probs.values()}))}
    found = exact_quantiles(rows, [*keys, "_column"], "_value", {name: p for p, name in shares.items()})
    own = [
        F.max(F.when(F.col("_column") == c, F.col(shares[p]))).alias(name)
        for c, probs in wanted.items()
        for name, p in probs.items()
    ]
    return found.groupBy(*keys).agg(*own)


def quantiles_of_counts(
    counts: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], mantissa_bits: int = 10
) -> DataFrame:
    """``exact_quantiles`` of what ``count_values`` returned."""
    vc, gk, spec = _encode_keys(counts.withColumnRenamed(value, "_v"), keys)
    vc = vc.withColumn("_b", order_bucket(F.col("_v"), mantissa_bits))
    totals = vc.groupBy(*gk, "_b").agg(F.sum("_c").alias("_bn"))
    by_group = Window.partitionBy(*gk) if gk else Window.partitionBy()
    before = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_bn").over(by_group)
    )

    picks = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * float(p)
        picks.append((name, F.floor(pos), F.ceil(pos)))

    def any_rank(low: Column, high: Column) -> Column:
        return reduce(Column.__or__, [(low <= k) & (k < high) for _, *ends in picks for k in ends])

    # Written, so that Spark knows how few buckets there are and need not shuffle the values to find theirs.
    buckets = materialize(totals.where(any_rank(F.col("_off"), F.col("_off") + F.col("_bn"))).drop("_bn"), "buckets")
    in_bucket = Window.partitionBy(*gk, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vc.join(buckets, [*gk, "_b"]).withColumn("_cum", F.sum("_c").over(in_bucket))
    hi_rank = F.col("_off") + F.col("_cum")
    lo_rank = hi_rank - F.col("_c")
    hits = ranked.where(any_rank(lo_rank, hi_rank))

    def at(k: Column) -> Column:
        return F.max(F.when((lo_rank <= k) & (k < hi_rank), F.col("_v")))

    aggs = [F.max("_n").alias("_n")]
    for name, k_lo, k_hi in picks:
        aggs += [at(k_lo).alias(f"__lo_{name}"), at(k_hi).alias(f"__hi_{name}")]
    grouped = hits.groupBy(*gk).agg(*aggs)
    outs = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * float(p)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        outs.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return _decode_keys(grouped.select(*gk, *outs), spec)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (``percentile_approx``): each is one of the group's
    values, with rank error at most about n / accuracy. Memory per group is
    bounded by the sketch size, so hot groups stay cheap."""
    names = list(probs)
    v = F.col(value).cast("double")
    arr = F.percentile_approx(
        F.when(~F.isnan(v), v), [float(probs[n]) for n in names], accuracy
    ).alias("_q")
    out = df.groupBy(*keys).agg(arr).filter(F.col("_q").isNotNull())
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
