"""Rule evaluation, quarantine rows and quality checks.

All rules of a dataset are evaluated in one projection: each row carries the
array of reasons it fails, so clean rows (empty array) and quarantine rows
(one per failed rule) come from a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DATASET_COL, REASON_COL
from ..functions.rules import DROP, FLAG, Rule, any_null, bad_prefix_format, not_allowed, out_of_range

REASONS = "_reasons"


def tag_violations(df: DataFrame, rules: Sequence[Rule], col: str = REASONS) -> DataFrame:
    """Add ``col``: the reasons of every rule the row fails, in rule order."""
    flags = F.array(*[F.when(r.violated, F.lit(r.reason)) for r in rules])
    return df.withColumn(col, F.array_compact(flags))


def with_actions(rules: Sequence[Rule], actions: Mapping[str, str]) -> list[Rule]:
    """The rules with the action (``DROP`` or ``FLAG``) that ``actions`` names for their reason; others keep theirs."""
    unknown = set(actions) - {rule.reason for rule in rules}
    if unknown or not set(actions.values()) <= {DROP, FLAG}:
        raise ValueError(f"unknown reasons {sorted(unknown)}, or actions other than {DROP} and {FLAG}: {dict(actions)}")
    return [replace(rule, action=actions.get(rule.reason, rule.action)) for rule in rules]


def apply_actions(df: DataFrame, rules: Sequence[Rule], col: str = "flags") -> DataFrame:
    """Drop rows that fail a dropping rule; ``col`` lists, in order, the reasons of the flagging rules that others fail."""
    kept = df
    for rule in rules:
        if rule.action == DROP:
            kept = kept.where(~rule.violated)
    tagged = tag_violations(kept, [rule for rule in rules if rule.action == FLAG], col)
    return tagged.withColumn(col, F.array_sort(F.col(col).cast("array<string>")))


def clean_part(tagged: DataFrame, col: str = REASONS) -> DataFrame:
    return tagged.filter(F.size(col) == 0).drop(col)


def quarantine_part(tagged: DataFrame, columns: Sequence[str], dataset: str, col: str = REASONS) -> DataFrame:
    """One row per (row, failed rule): source columns, reason and dataset name."""
    return tagged.filter(F.size(col) > 0).select(
        *columns,
        F.explode(col).alias(REASON_COL),
        F.lit(dataset).alias(DATASET_COL),
    )


def with_reason(df: DataFrame, columns: Sequence[str], reason: str, dataset: str) -> DataFrame:
    return df.select(*columns, F.lit(reason).alias(REASON_COL), F.lit(dataset).alias(DATASET_COL))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; key columns come from the left side."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def looked_up(table: DataFrame) -> DataFrame:
    """``table``, with about one row per key, as the right side of a join that must not broadcast it.

    Spark judges a table by its files, and those of identifiers are many times
    smaller than their rows in memory. Each task builds a hash table of its own
    share instead, so neither side is sorted.
    """
    return table.hint("shuffle_hash")


# Checks returning the violating rows --------------------------------------


def check_nulls(df: DataFrame, mandatory: dict[str, bool]) -> DataFrame:
    """Rows where any listed column is NULL (NaN too for floating columns)."""
    return df.filter(any_null(mandatory))


def repeated_key_flag(df: DataFrame, keys: Sequence[str], flag: str = "_repeated") -> DataFrame:
    """Add ``flag``: true on every row whose key occurs on more than one row.

    Counts are aggregated first (map-side combine) and joined back with
    NULL-equal keys; a hot key costs one row on the small side.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    marked = null_safe_join(df, counts, keys, "left")
    return marked.withColumn(flag, F.col("__n").isNotNull()).drop("__n")


def check_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of a repeated key, the first included; NULL keys are equal."""
    return repeated_key_flag(df, keys).filter("_repeated").drop("_repeated")


def line_copies(df: DataFrame, columns: Sequence[str], count_col: str = "_copies") -> DataFrame:
    """Distinct rows over ``columns`` with their number of copies (NULLs equal)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))


def repeat_rows(df: DataFrame, count: str, first: int = 1, name: str = "_k") -> DataFrame:
    """Each row once for every number from ``first`` to its ``count``, which is no smaller; ``name`` holds the number.

    The numbers come in two steps, so no array is longer than about the square root of the count.
    """
    step = F.ceil(F.sqrt(count)).cast("long")
    blocks = df.withColumn("_from", F.explode(F.sequence(F.lit(first).cast("long"), F.col(count), step)))
    numbers = F.sequence(F.col("_from"), F.least(F.col("_from") + step - 1, F.col(count)))
    return blocks.withColumn(name, F.explode(numbers)).drop("_from")


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hint: Callable[[DataFrame], DataFrame] = lambda copies: copies,
    parts: int = 16,
) -> DataFrame:
    """Join with a table of one row per key, splitting the rows of each key over ``parts`` tasks.

    A join on the keys alone would send all rows of a frequent key to one task,
    and a later grouping by the keys would keep them there. After this join, such
    a grouping aggregates first and shuffles only the partial results. The copies
    of ``other`` come from a cross join, whose size Spark does not underestimate,
    so it broadcasts them only if all of them together are small. ``hint`` may be
    ``looked_up`` for an ``other`` that can be large.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    numbers = rows.sparkSession.range(parts).select(F.col("id").cast("int").alias("_part"))
    copies = hint(other.crossJoin(F.broadcast(numbers)))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"], how).drop("_part")


def check_exact_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Second and later copies of rows equal in all ``columns``; the first survives."""
    g = line_copies(df, columns).filter(F.col("_copies") > 1)
    return repeat_rows(g, "_copies", first=2).select(*columns)


def check_value_range(df: DataFrame, col: str, lo, hi, is_float: bool = False) -> DataFrame:
    """Values below ``lo`` or above ``hi``; the bounds and NULL pass."""
    return df.filter(out_of_range(F.col(col), lo, hi, is_float))


def check_format(df: DataFrame, col: str, pattern: str, full_match: bool = False) -> DataFrame:
    """Values not starting with ``pattern``; NULL fails."""
    return df.filter(bad_prefix_format(F.col(col), pattern, full_match))


def check_allowed_values(df: DataFrame, col: str, allowed) -> DataFrame:
    """Values outside ``allowed`` (exact, case-sensitive); NULL fails."""
    return df.filter(not_allowed(F.col(col), allowed))


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def check_referential_integrity(
    df: DataFrame, fk: str | Sequence[str], ref: DataFrame, pk: str | Sequence[str]
) -> DataFrame:
    """Rows, whole and unchanged, whose key of one or more columns is absent from the parent's (NULL matches NULL)."""
    keys = _names(fk)
    parent = ref.select(*[F.col(p).alias(k) for p, k in zip(_names(pk), keys, strict=True)]).distinct()
    return null_safe_join(df, parent, keys, "left_anti")


def orphan_keys(df: DataFrame, fk: str | Sequence[str], ref: DataFrame, pk: str | Sequence[str]) -> DataFrame:
    """Distinct keys of ``df`` that the parent lacks (NULL matches NULL), with the number of rows that have them.

    Rows are counted first, so a key with very many rows is one row in the join.
    """
    counts = df.groupBy(*_names(fk)).agg(F.count(F.lit(1)).alias("n_rows"))
    return check_referential_integrity(counts, fk, ref, pk)


def flag_high_frequency(df: DataFrame, keys: Sequence[str], threshold: int = 5) -> DataFrame:
    """Groups with more than ``threshold`` rows, as keys + ``order_count``; NULL keys dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("order_count"))
        .filter(F.col("order_count") > threshold)
    )


def reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy(DATASET_COL, REASON_COL).agg(F.count(F.lit(1)).alias("violations"))


def any_rule(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.violated
    return out
