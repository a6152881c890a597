"""Tables that a new run replaces without disturbing whoever reads the old one.

Every run writes into a folder of its own below the table's path. A small
pointer file beside them names the current one and is replaced in one step,
so a table is never half written, and a DataFrame returned earlier stays
readable. Superseded runs are left for their owner to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

POINTER = "_current"


def _files(spark: SparkSession, path: str):
    """Hadoop's access to files, and ``path`` in its terms."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jvm.org.apache.hadoop.fs.FileContext.getFileContext(where.toUri(), spark.sparkContext._jsc.hadoopConfiguration()), where


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current one of ``path``; the new folder."""
    run = f"run-{uuid.uuid4().hex}"
    write(f"{path}/{run}")
    jvm, files, pointer = _files(spark, f"{path}/{POINTER}")
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}-{run}")
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    flags = jvm.java.util.EnumSet.of(jvm.org.apache.hadoop.fs.CreateFlag.CREATE)
    creation = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.CreateOpts, 0)
    stream = files.create(draft, flags, creation)
    stream.write(run.encode())
    stream.close()
    files.rename(draft, pointer, options)
    return f"{path}/{run}"


def current(spark: SparkSession, path: str) -> str:
    """The folder that the last finished run of ``path`` wrote."""
    jvm, files, pointer = _files(spark, f"{path}/{POINTER}")
    stream = files.open(pointer)
    try:
        return f"{path}/{jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def published_below(spark: SparkSession, path: str) -> list[str]:
    """The current folders of all tables directly below ``path``, by name; none if there is no such path."""
    jvm, files, where = _files(spark, path)
    if not files.util().exists(where):
        return []
    tables = sorted(str(found.getPath().getName()) for found in files.util().listStatus(where) if found.isDirectory())
    finished = (t for t in tables if files.util().exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{t}/{POINTER}")))
    return [current(spark, f"{path}/{t}") for t in finished]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    _, files, where = _files(spark, path)
    files.delete(where, True)
