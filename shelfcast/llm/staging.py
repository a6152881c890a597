"""Cut the lineage of a DataFrame in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that ``spark.checkpoint.dir`` names.

    Lost executors don't lose it, and Spark deletes it once it is no longer
    used if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
