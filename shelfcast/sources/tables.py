"""Explicit schemas of the raw inputs and readers for Parquet or CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "txn_history": T.StructType(
        [
            T.StructField("Outlet_ID", T.StringType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("Month", T.IntegerType()),
            T.StructField("Distributor_ID", T.StringType()),
            T.StructField("SKU_ID", T.StringType()),
            T.StructField("Volume_Liters", T.DoubleType()),
            T.StructField("Total_Bill_Value", T.DoubleType()),
        ]
    ),
    "outlet_master": T.StructType(
        [
            T.StructField("Outlet_ID", T.StringType()),
            T.StructField("Outlet_Size", T.StringType()),
            T.StructField("Cooler_Count", T.StringType()),
            T.StructField("Outlet_Type", T.StringType()),
        ]
    ),
    "outlet_coords": T.StructType(
        [
            T.StructField("Outlet_ID", T.StringType()),
            T.StructField("Latitude", T.DoubleType()),
            T.StructField("Longitude", T.DoubleType()),
        ]
    ),
    "dist_seasonality": T.StructType(
        [
            T.StructField("Distributor_ID", T.StringType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("Month", T.IntegerType()),
            T.StructField("Seasonality_Index", T.StringType()),
        ]
    ),
    "holiday_list": T.StructType(
        [
            T.StructField("Date", T.StringType()),
            T.StructField("Holiday_Name", T.StringType()),
            T.StructField("Holiday_Type", T.StringType()),
        ]
    ),
    "poi_nodes": T.StructType(
        [
            T.StructField("poi_id", T.LongType()),
            T.StructField("Latitude", T.DoubleType()),
            T.StructField("Longitude", T.DoubleType()),
            T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        ]
    ),
    "submission_template": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("Outlet_ID", T.StringType()),
            T.StructField("Maximum_Monthly_Liters", T.DoubleType()),
        ]
    ),
}

# Field texts that stand for a missing value in CSV files.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with an explicit schema (no inference, column pruning kept)."""
    return spark.read.schema(schema).parquet(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headered CSV file as text; null tokens become NULL.

    Fields may hold commas, doubled quotes, line breaks and outer spaces, so a
    file is read by one task. Split large inputs into several files of a folder.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw = spark.read.options(**options).csv(path)
    quoted = {name: F.col("`" + name.replace("`", "``") + "`") for name in raw.columns}
    return raw.select(*(F.when(~c.isin(*CSV_NULL_TOKENS), c).alias(name) for name, c in quoted.items()))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.MapType):
        return F.from_json(text, dtype)
    if isinstance(dtype, T.IntegralType):  # exports write whole numbers as 3.0 where others are missing
        text = F.regexp_replace(text, r"\.0+$", "")
    return text.try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found by name in a headered CSV file; values of another type become NULL.

    Maps are read from JSON objects.
    """
    raw = read_csv_text(spark, path)
    return raw.select(*(_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields))


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input table ``<root>/<name>.<fmt>`` with its explicit schema."""
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        return read_parquet_table(spark, table_path(root, name, fmt), schema)
    if fmt == "csv":
        return read_csv_table(spark, table_path(root, name, fmt), schema)
    raise ValueError(f"unsupported format {fmt!r}")


class RawInputs:
    """Lazy handles on the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt)

    @property
    def txn(self) -> DataFrame:
        return self.table("txn_history")

    @property
    def outlets(self) -> DataFrame:
        return self.table("outlet_master")

    @property
    def coords(self) -> DataFrame:
        return self.table("outlet_coords")

    @property
    def seasonality(self) -> DataFrame:
        return self.table("dist_seasonality")

    @property
    def holidays(self) -> DataFrame:
        return self.table("holiday_list")

    @property
    def pois(self) -> DataFrame:
        return self.table("poi_nodes")

    @property
    def template(self) -> DataFrame:
        return self.table("submission_template")
