"""Folders written by streaming micro-batches, visible once complete.

Each write goes to a new folder ``v=<batch id>-<random>``; Spark's ``_SUCCESS`` marker makes it
visible. Nothing written earlier is changed or removed, so a batch that stopped half-way leaves
no trace for readers, and a replayed batch adds a second folder with the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Complete folders under ``root`` as (batch id, folder), oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                found.append((int(name[2:].split("-")[0]), st.getPath().toString()))
    return sorted(found)


def commit(df: DataFrame, root: str, batch_id: int) -> str:
    """Write the rows of ``batch_id`` to a new folder under ``root`` and return that folder."""
    path = f"{root.rstrip('/')}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path
