"""Mends slips in raw tables that would otherwise cost their rows.

Identifiers lose outer white space, and their letters and digits take one
form; repeated rows of the outlet master count once; exchanged coordinates
are put right. Mending mended tables again changes nothing.
"""

from __future__ import annotations

import sys
import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, OUTLET_COLUMNS, TXN_COLUMNS, ScoreConfig
from ..functions.cleaning import strip_ws
from ..sources.sinks import materialize
from . import features as FE
from . import silver as S
from .silver import has_swapped_coordinates

ID_COLUMNS = ("Outlet_ID", "Distributor_ID", "SKU_ID")
DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")


def mended_id(c: Column | str) -> Column:
    """``c`` without outer white space, in ASCII capitals, with the digits of any script as ASCII digits."""
    plain = "".join(str(unicodedata.digit(d)) for d in DIGITS)
    return F.translate(strip_ws(c), ascii_lowercase + DIGITS, ascii_uppercase + plain)


def _mended_values(raw: DataFrame) -> dict[str, Column]:
    """New values of the columns that mending may change."""
    values = {c: mended_id(c) for c in raw.columns if c in ID_COLUMNS}
    if {"Outlet_ID", "Latitude", "Longitude"} <= set(raw.columns):
        swapped = has_swapped_coordinates()
        values["Latitude"] = F.when(swapped, F.col("Longitude")).otherwise(F.col("Latitude"))
        values["Longitude"] = F.when(swapped, F.col("Latitude")).otherwise(F.col("Longitude"))
    return values


def mended(raw: DataFrame) -> DataFrame:
    """A raw table with its slips mended; rows of the outlet master that are then equal count once."""
    rows = raw.withColumns(_mended_values(raw))
    return rows.dropDuplicates(list(OUTLET_COLUMNS)) if set(OUTLET_COLUMNS) <= set(raw.columns) else rows


def mended_rows(raw: DataFrame) -> DataFrame:
    """For review: each distinct row that mending changes or merges, as it was and as it is, with its number of copies.

    ``raw`` is a table with identifiers.
    """
    values = _mended_values(raw)
    new = F.struct(*(values.get(c, F.col(c)).alias(c) for c in raw.columns))
    rows = raw.select(F.struct(*raw.columns).alias("old"), new.alias("new"))
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    copies = F.count(F.lit(1)).alias("n_rows")
    if not set(OUTLET_COLUMNS) <= set(raw.columns):
        return rows.where(changed).groupBy("old", "new").agg(copies)
    counted = rows.groupBy("old", "new").agg(copies)
    merged = counted.groupBy(F.col("new").alias("_new")).agg(F.sum("n_rows").alias("_all")).where("_all > 1")
    return counted.join(merged, F.col("new").eqNullSafe(F.col("_new")), "left").where(
        changed | F.col("_all").isNotNull()
    ).select("old", "new", "n_rows")


def line_features_both_ways(
    raw_txn: DataFrame, delivered_outlets: DataFrame, mended_outlets: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE
) -> tuple[DataFrame, DataFrame]:
    """``line_features`` of the order lines as delivered and as mended, each with its clean outlet master.

    The lines are shuffled once: all spellings of an outlet go to the task of
    its mended identifier, where each line is taken both as it was and as it is.
    """
    home = mended_id("Outlet_ID")
    large = materialize(S.large_outlets(raw_txn.select(home.alias("Outlet_ID"))), "large-outlets")
    large = F.broadcast(large.withColumnRenamed("Outlet_ID", "_home"))
    lines = S.comparable_lines(raw_txn.dropna(subset=["Outlet_ID"])).drop("_nan").withColumn("_home", home)
    together = lines.join(large, "_home", "left_anti").repartition(*S.task_count(raw_txn, forms=2), "_home")

    values = _mended_values(raw_txn)
    delivered = F.struct(F.lit(False).alias("_mended"), *TXN_COLUMNS)
    mended_line = F.struct(F.lit(True).alias("_mended"), *(values.get(c, F.col(c)).alias(c) for c in TXN_COLUMNS))
    groups = S.judged_groups(together.select("_home", F.inline(F.array(delivered, mended_line))), "_home", "_mended")
    found = FE.features_of_whole_outlets(groups, cfg, keys=["_home", "_mended", "Outlet_ID"])
    found = materialize(found.drop("_home"), "line-features")

    theirs = theirs_mended = None
    if not large.isEmpty():
        theirs = raw_txn.withColumn("_home", home).join(large, "_home", "left_semi").drop("_home")
        theirs = materialize(theirs, "lines-of-large-outlets")
        theirs_mended = mended(theirs)
    return (
        FE.features_of_known_outlets(found.where("not _mended").drop("_mended"), theirs, delivered_outlets, cfg),
        FE.features_of_known_outlets(found.where("_mended").drop("_mended"), theirs_mended, mended_outlets, cfg),
    )
