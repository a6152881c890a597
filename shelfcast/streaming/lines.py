"""Order lines cleaned and aggregated as they arrive.

* Clean lines and their quarantine come from one query. A streaming
  aggregation counts the copies of every line (no watermark, so a copy is
  recognised however late it comes) and notes when the first one arrived.
  Each micro-batch gives the lines that got new copies. With the number of
  earlier copies they go through the batch rules, which sort them into clean
  lines, rule failures, copies and orphans as they arrive.
* Running aggregates (volume per outlet-month, high-frequency groups) use
  update-mode aggregations; the current table is the latest row per key.

Each micro-batch writes to its own ``epoch=<id>`` folder of a table and
replaces that folder if the batch is replayed after a failure. Every query
keeps its state and progress under ``checkpoint_root``, so a restart after a
stop resumes without losing or repeating lines. The state holds every distinct
line, so it is kept on disk, in RocksDB, unless the session names another
store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import silver as S
from ..operators.quality import clean_part, null_safe_join, tag_violations
from ..sources.sinks import materialize, temporary_tables
from ..sources.tables import RAW_SCHEMAS


@dataclass(frozen=True)
class StreamPaths:
    """Sinks and checkpoints of the streaming jobs under one root folder."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/sinks/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def current_paths(spark: SparkSession, root: str, source: str) -> StreamPaths:
    """Sinks and checkpoints for the files under ``source``; new ones once a file that was read has been replaced.

    A stream tells files apart by path alone, so it would never read the new
    content. New files are no reason to start again.
    """
    log = f"{root.rstrip('/')}/inputs"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    now = files.select("path", F.struct("modificationTime", "length").alias("version"))
    try:
        known = spark.read.parquet(log)
    except AnalysisException:  # nothing has been read yet
        known = now.withColumn("start", F.lit(0)).limit(0)
    start = known.agg(F.max("start")).first()[0] or 0
    read = known.where(F.col("start") == start).withColumnRenamed("version", "old")
    if not now.join(read, "path").where("version <> old").isEmpty():
        start += 1
    now.withColumn("start", F.lit(start)).write.mode("append").parquet(log)
    return StreamPaths(f"{root.rstrip('/')}/{start}")


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines as a stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["txn_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def clean_line_stream(raw: DataFrame, outlets: DataFrame) -> DataFrame:
    """First copies of lines that pass the row rules and whose outlet is known."""
    passing = clean_part(tag_violations(raw.select(*C.TXN_COLUMNS), S.txn_row_rules()))
    return passing.dropDuplicates(list(C.TXN_COLUMNS)).join(outlets.select("Outlet_ID"), "Outlet_ID", "left_semi")


def _epoch_writer(path: str, transform=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


_STATE = "spark.sql.streaming.stateStore"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"  # Spark's default
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(spark: SparkSession, writer):
    """Start a query with its state on disk. A query copies the session's settings, which are put back."""
    own = {} if spark.conf.get(f"{_STATE}.providerClass", None) not in (None, _IN_MEMORY) else STATE_ON_DISK
    before = {name: spark.conf.get(name, None) for name in own}
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(query, wait: bool = True):
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def arrived_copies(raw: DataFrame) -> DataFrame:
    """Every distinct line with its copies so far, and when the first and the last of them arrived.

    Lines of one micro-batch arrive at one time, which a replay repeats. Few
    lines have copies, so lines are sent to their task before any are counted:
    a file can hold more distinct lines than fit in memory.
    """
    arrived = S.comparable_lines(raw).withColumn("_at", F.current_timestamp())
    times = [F.min("_at").alias("_first_at"), F.max("_at").alias("_last_at")]
    return arrived.repartition(*C.TXN_COLUMNS).groupBy(*C.TXN_COLUMNS).agg(*S.copy_counts(), *times)


def new_copies(counts: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Of one micro-batch's ``counts`` only the copies that it brought, with the number of those before.

    ``earlier`` holds what previous batches noted: the copies of repeated lines
    and of those with a missing number. Other lines had one copy if they had any.
    """
    none = F.array(*[F.lit(0).cast("long")] * 3)
    once = (F.col("_first_at") < F.col("_last_at")).cast("long")
    if earlier is None:
        noted = counts.withColumns({"_before": F.lit(None).cast("long"), "_nans_before": none})
    else:
        noted = null_safe_join(counts, earlier, C.TXN_COLUMNS, "left")
    before = F.coalesce("_before", once)
    nans = F.zip_with(S.NANS, F.coalesce("_nans_before", none), lambda now, then: now - then)
    columns = [*C.TXN_COLUMNS, (F.col(S.COPIES) - before).alias(S.COPIES), nans.alias(S.NANS), before.alias(S.SEEN)]
    columns.append(F.col(S.NANS).alias("_nans_now"))
    return tag_violations(noted.select(*columns), S.txn_row_rules())


def _line_writer(spark: SparkSession, paths: StreamPaths, outlets: DataFrame, season: DataFrame):
    noted = paths.sink("repeated_lines")

    def write(batch: DataFrame, epoch_id: int) -> None:
        with temporary_tables(spark):
            write_lines(batch, epoch_id)

    def write_lines(batch: DataFrame, epoch_id: int) -> None:
        missing = F.col("Volume_Liters").isNull() | F.col("Total_Bill_Value").isNull()
        earlier = None
        if epoch_id:
            log = spark.read.parquet(noted).where(F.col("epoch") < epoch_id)
            earlier = log.groupBy(*C.TXN_COLUMNS).agg(F.max_by(F.struct("_before", "_nans_before"), "epoch").alias("_v"))
            earlier = earlier.select(*C.TXN_COLUMNS, "_v.*")
        # The batch is read once: reading it again would repeat the work on its state.
        groups = materialize(S.with_known_outlets(new_copies(batch, earlier), outlets), "new-copies")
        lines = S.silver_transactions_from(groups, outlets)
        rejects = S.transaction_rejects_from(groups, outlets, lines, season)
        copies = F.col(S.SEEN) + F.col(S.COPIES)
        repeated = groups.where((copies > 1) | missing)
        repeated = repeated.select(*C.TXN_COLUMNS, copies.alias("_before"), F.col("_nans_now").alias("_nans_before"))
        for table, path in ((repeated, noted), (rejects, paths.sink("quarantine")), (lines, paths.sink("clean_lines"))):
            table.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def latest_per_key(log: DataFrame, keys, value_cols) -> DataFrame:
    """Latest row per key of an epoch-partitioned update log."""
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def stream_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The quarantine of all lines that have arrived: one row per copy and failed rule, orphans included."""
    return spark.read.parquet(paths.sink("quarantine")).drop("epoch")


def run_clean_transactions(
    spark: SparkSession, source: str, outlets: DataFrame, season: DataFrame, paths: StreamPaths
) -> DataFrame:
    """Process every line that has arrived under ``source``; the clean lines so far.

    The quarantine grows with them, as ``stream_quarantine`` returns it.
    """
    w = arrived_copies(read_line_stream(spark, source)).writeStream.outputMode("update")
    w = w.foreachBatch(_line_writer(spark, paths, outlets, season))
    _run(_start(spark, w.option("checkpointLocation", paths.checkpoint("lines")).trigger(availableNow=True)))
    return spark.read.parquet(paths.sink("clean_lines")).drop("epoch")


def run_outlet_month_volume(spark: SparkSession, source: str, outlets: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running clean volume and lines per (outlet, year, month); late lines update old months."""
    keys = ["Outlet_ID", "Year", "Month"]
    agg = clean_line_stream(read_line_stream(spark, source), outlets).groupBy(*keys).agg(
        F.sum("Volume_Liters").alias("Volume_Liters"), F.count(F.lit(1)).alias("n_lines")
    )
    w = agg.writeStream.outputMode("update").foreachBatch(_epoch_writer(paths.sink("outlet_month_volume")))
    w = w.option("checkpointLocation", paths.checkpoint("outlet_month_volume"))
    _run(_start(spark, w.trigger(availableNow=True)))
    log = spark.read.parquet(paths.sink("outlet_month_volume"))
    return latest_per_key(log, keys, ["Volume_Liters", "n_lines"])


def run_high_frequency_alerts(spark: SparkSession, source: str, paths: StreamPaths, threshold: int = 5) -> DataFrame:
    """Outlet-month-SKU groups raised once they pass ``threshold`` raw lines."""
    keys = ["Outlet_ID", "Year", "Month", "SKU_ID"]
    counts = (
        read_line_stream(spark, source)
        .select(*keys)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    alerts = _epoch_writer(paths.sink("high_frequency_alerts"), lambda b: b.filter(F.col("order_count") > threshold))
    w = counts.writeStream.outputMode("update").foreachBatch(alerts)
    w = w.option("checkpointLocation", paths.checkpoint("high_frequency_alerts"))
    _run(_start(spark, w.trigger(availableNow=True)))
    log = spark.read.parquet(paths.sink("high_frequency_alerts"))
    return latest_per_key(log, keys, ["order_count"])
