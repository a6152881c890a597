"""Gap-free row numbers in a global order without a single-task window.

Rows are range-partitioned and sorted on the order columns, and written once
to the shared checkpoint folder with their partition and their position in it.
Each row's number is that position plus the number of rows in all earlier
partitions; the offsets table has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_id", start: int = 1) -> DataFrame:
    """Add ``name``: 1, 2, ... without gaps in the order of ``order`` (ties arbitrary).

    Choosing the ranges reads ``df`` once more, so write an expensive input first.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ordered.withColumns({"__pid": F.spark_partition_id(), "__local": position}), "numbered")
    counts = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)).alias("__off"))
    # One row per partition: the broadcast is bounded by the partition count.
    out = placed.join(F.broadcast(offsets), "__pid")
    number = (F.col("__off") + F.col("__local") + F.lit(start)).cast("long")
    return out.withColumn(name, number).drop("__pid", "__local", "__off")
