"""Sinks that are safe to rerun and to resume.

Outputs are written once into a fresh attempt folder and recorded in a small
ledger; a rerun finds the recorded attempt and reuses it, and a crashed
attempt is simply never recorded.  Nothing is deleted or overwritten, so a
restart after a lost executor or driver cannot lose or duplicate rows.
Paths go through the Hadoop file system API, so any shared store Spark can
write (HDFS, object stores) works.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payrisk.session import shared_dir

LEDGER_SCHEMA = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at_ms", T.LongType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def new_attempt(path: str) -> str:
    return f"{path.rstrip('/')}/attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def read_ledger(spark: SparkSession, ledger: str) -> dict[str, str]:
    """unit -> path of its first recorded attempt (the ledger is one row per finished unit)."""
    if not exists(spark, ledger):
        return {}
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).collect()
    out: dict[str, tuple[int, str]] = {}
    for r in rows:
        if r.unit not in out or r.written_at_ms < out[r.unit][0]:
            out[r.unit] = (r.written_at_ms, r.path)
    return {u: p for u, (_, p) in out.items()}


def record(spark: SparkSession, ledger: str, unit: str, path: str) -> None:
    record_all(spark, ledger, [unit], path)


def record_all(spark: SparkSession, ledger: str, units: list[str], path: str) -> None:
    """Record several units that one attempt finished, all or none of them."""
    now = int(time.time() * 1000)
    rows = [(unit, path, now) for unit in units]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)


def write_unit(spark: SparkSession, df: DataFrame, folder: str, ledger: str, unit: str,
               fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` for ``unit`` unless the ledger already has it; return the committed path."""
    done = read_ledger(spark, ledger)
    if unit in done:
        return done[unit]
    path = new_attempt(f"{folder.rstrip('/')}/{unit}")
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    record(spark, ledger, unit, path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the cluster's shared folder: lineage ends there, and a lost executor costs nothing."""
    path = f"{shared_dir(df.sparkSession)}/payrisk/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
