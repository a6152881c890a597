"""Column expressions that clean raw values. All are JVM built-ins (no UDF)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: map it to NULL so null checks and aggregates see it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_case(c: Column | str) -> Column:
    """Title-case each run of cased letters: first upper, the rest lower.

    ``extra-large`` becomes ``Extra-Large`` and ``SMMT`` becomes ``Smmt``;
    characters between runs are kept.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[{_CASED}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def normalize_label(c: Column | str) -> Column:
    """Strip white space, then title-case."""
    return title_case(strip_ws(c))


def map_literal(mapping: Mapping) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def map_lookup(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Whole-value lookup in a literal map; a miss (or NULL) gives ``default``."""
    hit = F.try_element_at(map_literal(mapping), _col(c))
    if default is None:
        return hit
    return F.coalesce(hit, F.lit(default))


def replace_aliases(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace whole values found in ``aliases``; other values pass unchanged."""
    return F.coalesce(F.try_element_at(map_literal(aliases), _col(c)), _col(c))


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_int(c: Column | str, default: int = 0) -> Column:
    """Parse text as a number and truncate toward zero; junk and NULL give ``default``."""
    text = strip_ws(c)
    # A cast alone would also read type suffixes, as in "3d".
    as_double = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.coalesce(as_double.try_cast("int"), F.lit(default))


def utc_date(c: Column | str) -> Column:
    """The date in UTC of an ISO 8601 date-time with offset, seconds being optional; junk gives NULL.

    It comes from the epoch day, so it does not depend on the session time zone.
    """
    ts = F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"))
    return F.date_from_unix_date(F.floor(ts.cast("long") / 86400).cast("int"))


def round4(c: Column | str) -> Column:
    """Round to 4 decimals, halves up; one formula everywhere so ties agree."""
    return F.floor(_col(c) * 10000.0 + 0.5 + 1e-6) / 10000.0


def period_label(year: Column | str, month: Column | str) -> Column:
    """'YYYY-MM' with the month zero-padded."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def year_weight(year: Column | str, weights: Mapping[int, float], default: float) -> Column:
    return map_lookup(year, weights, default)
