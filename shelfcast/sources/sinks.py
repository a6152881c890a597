"""Writers of lake layers, quarantine tables and delivery CSV files."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import scratch_table_path
from .published import current, delete_folder, publish

EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_written = threading.local()  # ``tables``: what ``materialize`` has written inside ``temporary_tables``


def layer_path(lake_root: str, layer: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/{layer}/{name}"


def write_layer(df: DataFrame, lake_root: str, layer: str, name: str) -> str:
    """Replace one table of a layer (bronze, silver, gold, rejected) by ``df`` as Parquet; the folder of this run."""
    return publish(df.sparkSession, layer_path(lake_root, layer, name), df.write.parquet)


def read_layer(spark: SparkSession, lake_root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(current(spark, layer_path(lake_root, layer, name)))


def export_csv(df: DataFrame, path: str, single_file: bool = False, order_by: tuple[str, ...] = ()) -> str:
    """Write a headered CSV folder for this run below ``path``, and return it; ``single_file`` writes one part file.

    One file means one writing task, so ask for it only for delivery files
    that a person or another system reads whole.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    return publish(df.sparkSession, path, out.write.options(**EXACT_TEXT).csv)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read what ``export_csv`` or ``write_quarantine`` wrote, value for value.

    Text keeps its outer spaces, quotes and line breaks, and empty text (written
    as ``""``) stays apart from NULL (written as nothing).
    """
    options = EXACT_TEXT | {"multiLine": True, "nullValue": "\x00"}
    return spark.read.options(**options).schema(schema).csv(path)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint area and read it back.

    Used where a plan is read several times and at layer boundaries: later
    plans stay small, nothing is recomputed per use, and a lost executor does
    not send the work back to the raw inputs. One write job, unlike an
    uncached ``checkpoint()``, which computes its input twice.
    """
    path = scratch_table_path(df.sparkSession, label)
    df.write.parquet(path)
    if getattr(_written, "tables", None) is not None:
        _written.tables.append(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete in the end what ``materialize`` writes inside, in this thread. Nothing may read it afterwards."""
    outer, _written.tables = getattr(_written, "tables", None), []
    try:
        yield
    finally:
        tables, _written.tables = _written.tables, outer
        for path in tables:
            delete_folder(spark, path)
