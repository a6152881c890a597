"""Order lines that arrive month by month.

Each delivery has Silver and quarantine tables of its own, so a new month
costs its own lines, not a rewrite of all earlier ones, and a delivery taken
in twice replaces itself. Gold and the predictions depend on all lines and
are replaced as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, ScoreConfig
from ..operators import delivery as D
from ..operators import silver as S
from ..operators.quality import clean_part, looked_up, tag_violations
from ..session import default_lake_root
from ..sources.published import published_below
from ..sources.sinks import read_layer, temporary_tables, write_layer
from ..sources.tables import RawInputs
from .layers import GoldLayer, SilverLayer

SILVER, REJECTED = "silver/txn_deliveries", "rejected/txn_deliveries"


class InputsWithLines(RawInputs):
    """The tables of ``inputs`` with other order lines."""

    def __init__(self, inputs: RawInputs, lines: DataFrame):
        super().__init__(inputs.spark, inputs.root, inputs.fmt)
        self.inputs, self.lines = inputs, lines

    def table(self, name: str) -> DataFrame:
        return self.lines if name == "txn_history" else self.inputs.table(name)


class DeliveredSilver(SilverLayer):
    """Silver with the order lines of all deliveries that a lake has taken in."""

    def __init__(self, raw: RawInputs, lake_root: str):
        super().__init__(raw)
        self.lines = delivered(raw.spark, lake_root, SILVER)


def delivered(spark: SparkSession, lake_root: str, layer: str) -> DataFrame:
    """The rows of all deliveries in ``SILVER`` or ``REJECTED``."""
    return spark.read.parquet(*published_below(spark, f"{lake_root}/{layer}"))


def take_in(delivery: RawInputs, lake_root: str, name: str) -> None:
    """Check the order lines of one delivery against its other tables; add them to Silver and the quarantine.

    Copies are found within a delivery, so all lines of a month belong in the
    same one. The same ``name`` replaces what it brought before.
    """
    with temporary_tables(delivery.spark):
        silver = SilverLayer(delivery, materialize=True)
        write_layer(silver.lines, lake_root, SILVER, name)
        write_layer(silver.txn_rejects, lake_root, REJECTED, name)


def refresh_predictions(received: RawInputs, lake_root: str, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Replace Gold and the predictions by those of all lines taken in so far; the predictions as written.

    ``received`` holds the raw lines of all deliveries, which reorder rates count.
    """
    spark = received.spark
    with temporary_tables(spark):
        layer = GoldLayer(DeliveredSilver(received, lake_root), cfg, materialize=False)
        write_layer(layer.gold, lake_root, "gold", "outlet_features")
        scores = layer.scores_from(read_layer(spark, lake_root, "gold", "outlet_features"))
        write_layer(D.best_per_outlet(scores), lake_root, "gold", "outlet_predictions")
    return read_layer(spark, lake_root, "gold", "outlet_predictions")


def latest_month(silver: SilverLayer) -> tuple[int, int] | None:
    """Year and month of the latest clean order line; copies don't matter, so only the latest month of each outlet is shuffled."""
    passing = clean_part(tag_violations(S.comparable_lines(silver.raw.txn), S.txn_row_rules()))
    latest = passing.groupBy("Outlet_ID").agg(F.max(F.col("Year") * 12 + F.col("Month") - 1).alias("_month"))
    known = latest.join(looked_up(S.master_ids(silver.outlets)), "Outlet_ID", "left_semi")
    last = known.agg(F.max("_month").alias("last")).first().last
    return None if last is None else (last // 12, last % 12 + 1)


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """How the latest month of order lines changed the prediction of each outlet.

    All earlier lines are taken in and scored first, then those of the latest
    month. An outlet without new lines can change too, since its peers do.
    """
    raw = RawInputs(spark, root)
    lake_root = f"{default_lake_root(spark, root)}/refresh-{uuid.uuid4().hex}"
    last = latest_month(SilverLayer(raw))
    year, month = last or (None, None)
    is_new = F.coalesce((F.col("Year") == year) & (F.col("Month") == month), F.lit(False))
    before = InputsWithLines(raw, raw.txn.where(~is_new))
    take_in(before, lake_root, "earlier")
    previous = refresh_predictions(before, lake_root).withColumnRenamed("Maximum_Monthly_Liters", "previous_liters")

    take_in(InputsWithLines(raw, raw.txn.where(is_new)), lake_root, "latest")
    present = refresh_predictions(raw, lake_root)
    new_lines = read_layer(spark, lake_root, SILVER, "latest").groupBy("Outlet_ID").agg(F.count(F.lit(1)).alias("n_new_lines"))
    rows = present.join(previous, "Outlet_ID", "left").join(new_lines, "Outlet_ID", "left").fillna(0, ["n_new_lines"])
    return rows.select("Outlet_ID", "previous_liters", "Maximum_Monthly_Liters", "n_new_lines")
