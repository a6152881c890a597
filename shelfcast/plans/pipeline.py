"""The batch pipeline: raw inputs -> Bronze -> Silver (+ quarantine) -> Gold -> predictions.

Every stage replaces its outputs, so a rerun after a stop never doubles
quarantine rows, while tables returned earlier stay readable. Later stages read earlier layers back
from the lake, which cuts lineage at each layer boundary.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..config import DEFAULT_SCORE, ScoreConfig
from ..operators import delivery as D
from ..operators import silver as S
from ..sources.published import current
from ..sources.sinks import export_csv, layer_path, read_exported_csv, read_layer, temporary_tables, write_layer
from ..sources.tables import RAW_SCHEMAS, RawInputs, read_csv_table, read_raw
from .layers import GoldLayer, SilverLayer

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("Outlet_ID", T.StringType()),
        T.StructField("Maximum_Monthly_Liters", T.DoubleType()),
    ]
)
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("Outlet_ID", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("SKU_ID", T.StringType()),
        T.StructField("order_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Lake:
    """Every table that runs write below one root."""

    root: str

    def path(self, layer: str, name: str) -> str:
        """Folder of a table as the last run wrote it."""
        return current(SparkSession.active(), layer_path(self.root, layer, name))

    def bronze(self, name: str) -> str:
        return self.path("bronze", name)


class BronzeInputs(RawInputs):
    """The raw inputs as a lake has copied them."""

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake.root)
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.lake.bronze(name))


def bronze_ingest(spark: SparkSession, raw_root: str, lake: Lake, fmt: str = "parquet", tables=C.RAW_TABLES) -> DataFrame:
    """Copy each raw input unchanged into Bronze and report rows and columns read.

    Inputs are read with their explicit schema; the report counts the Bronze
    copies (Parquet footers), so it equals what was written.
    """
    return copy_to_bronze(spark, {name: read_raw(spark, raw_root, name, fmt) for name in tables}, lake)


def copy_to_bronze(spark: SparkSession, inputs: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write each input to Bronze; one row per input with its rows and columns."""
    parts = []
    for name, df in inputs.items():
        write_layer(df, lake.root, "bronze", name)
        back = BronzeInputs(spark, lake).table(name)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("source"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_outlets_stage(silver: SilverLayer, lake: Lake) -> None:
    write_layer(silver.outlets, lake.root, "silver", "outlet_master")
    write_layer(silver.outlet_rejects, lake.root, "rejected", C.DS_OUTLETS)


def write_coordinates_stage(silver: SilverLayer, lake: Lake) -> None:
    write_layer(silver.coords, lake.root, "silver", "outlet_coords")
    write_layer(silver.coord_rejects, lake.root, "rejected", C.DS_COORDINATES)


def write_seasonality_stage(silver: SilverLayer, lake: Lake) -> None:
    write_layer(silver.season, lake.root, "silver", "dist_seasonality")
    write_layer(silver.season_rejects, lake.root, "rejected", C.DS_SEASONALITY)


def write_holidays_stage(silver: SilverLayer, lake: Lake) -> None:
    write_layer(silver.holidays_per_month, lake.root, "silver", "holidays_per_month")


def write_review_list(silver: SilverLayer, lake: Lake) -> str:
    return export_csv(silver.high_frequency, layer_path(lake.root, "reports", "high_frequency_review"))


def read_review_list(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_exported_csv(spark, lake.path("reports", "high_frequency_review"), REVIEW_SCHEMA)


def write_transactions_stage(silver: SilverLayer, lake: Lake) -> None:
    """Silver lines, the transactions quarantine and the review list.

    The distinct-line table feeds both the clean and the quarantine outputs, so
    ``silver`` should write it when first used (``materialize``).
    """
    write_layer(silver.lines, lake.root, "silver", "txn_history")
    write_layer(silver.txn_rejects, lake.root, "rejected", C.DS_TRANSACTIONS)
    write_review_list(silver, lake)


class LakeSilver(SilverLayer):
    """Silver layer read back from a lake; raw inputs come from Bronze."""

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(BronzeInputs(spark, lake))
        self.spark = spark
        self.lake = lake

    def _read(self, layer: str, name: str) -> DataFrame:
        return read_layer(self.spark, self.lake.root, layer, name)

    @property
    def outlets(self) -> DataFrame:
        return self._read("silver", "outlet_master")

    @property
    def lines(self) -> DataFrame:
        return self._read("silver", "txn_history")

    @property
    def coords(self) -> DataFrame:
        return self._read("silver", "outlet_coords")

    @property
    def season(self) -> DataFrame:
        return self._read("silver", "dist_seasonality")

    @property
    def holidays_per_month(self) -> DataFrame:
        return self._read("silver", "holidays_per_month")

    @property
    def txn_rejects(self) -> DataFrame:
        return self._read("rejected", C.DS_TRANSACTIONS)


def run_silver(spark: SparkSession, lake: Lake) -> LakeSilver:
    """Build every Silver table and quarantine from Bronze and write them."""
    staged = SilverLayer(BronzeInputs(spark, lake))
    write_outlets_stage(staged, lake)
    write_coordinates_stage(staged, lake)
    write_seasonality_stage(staged, lake)
    write_holidays_stage(staged, lake)
    back = LakeSilver(spark, lake)
    # Order lines are checked against the clean master and seasonality as written.
    txn_stage = SilverLayer(back.raw, materialize=True)
    txn_stage.__dict__["outlets"] = back.outlets
    txn_stage.__dict__["season"] = back.season
    write_transactions_stage(txn_stage, lake)
    return back


def run_pipeline(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    cfg: ScoreConfig = DEFAULT_SCORE,
    fmt: str = "parquet",
) -> DataFrame:
    """Whole flow from the raw inputs to numbered predictions.

    Writes Bronze copies, Silver tables and quarantines, the review list, the
    Gold table (before scoring), the scores, and predictions as one headered
    CSV file; returns the predictions read back from that file.
    """
    lake = Lake(lake_root)
    bronze_ingest(spark, raw_root, lake, fmt, C.PREDICTION_TABLES).collect()
    return _deliver(spark, D.predictions(_scores_from_bronze(spark, lake, cfg)), lake)


def run_from_csv_files(
    spark: SparkSession,
    files: Mapping[str, str],
    lake_root: str,
    template: str | None = None,
    template_column: str | None = None,
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    """The same flow from CSV files under any names, cut to a template if there is one.

    ``files`` gives the path of each of the five tables in
    ``config.PREDICTION_TABLES``. ``template`` is a CSV file of requested
    outlets, which are delivered in its order; ``template_column`` names the
    column that holds them, if its name doesn't tell.
    """
    lake = Lake(lake_root)
    inputs = {name: read_csv_table(spark, files[name], RAW_SCHEMAS[name]) for name in C.PREDICTION_TABLES}
    copy_to_bronze(spark, inputs, lake).collect()
    scores = _scores_from_bronze(spark, lake, cfg)
    if template is None:
        return _deliver(spark, D.predictions(scores), lake)
    requested = D.read_template(spark, template, template_column)
    return _deliver(spark, D.filter_to_template(D.best_per_outlet(scores), requested), lake)


def _scores_from_bronze(spark: SparkSession, lake: Lake, cfg: ScoreConfig) -> DataFrame:
    """Build and write Silver, the quarantines, Gold and the scores; the scores as written."""
    with temporary_tables(spark):
        silver = run_silver(spark, lake)
        gold_layer = GoldLayer(silver, cfg, materialize=False)
        write_layer(gold_layer.gold, lake.root, "gold", "outlet_features")
        gold = read_layer(spark, lake.root, "gold", "outlet_features")
        write_layer(gold_layer.scores_from(gold), lake.root, "gold", "outlet_scores")
    return read_layer(spark, lake.root, "gold", "outlet_scores")


def _deliver(spark: SparkSession, preds: DataFrame, lake: Lake) -> DataFrame:
    """Write numbered predictions as one headered CSV file; the file read back."""
    where = layer_path(lake.root, "delivery", "predictions")
    with temporary_tables(spark):
        path = export_csv(preds, where, single_file=True, order_by=("row_id",))
    return read_exported_csv(spark, path, PREDICTION_SCHEMA)
