"""Spark session settings the library relies on, and the shared work folder.

Times in the payment feed carry no zone and are read as UTC, so every job
pins ``spark.sql.session.timeZone`` to UTC.  Stateful jobs (stores, day-by-day
state, models, stream checkpoints) keep their files below the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "payrisk",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the hot merchant and the shared guest email
    rely on the skew split when whole-period statistics are joined back.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Read zone-less payment times as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or from the context's checkpoint
    directory.  Raises when neither is set: writing state to a local folder
    would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; stateful payrisk jobs keep their files there")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one input, so reruns resume.

    The folder name hashes the input paths: the same job over the same input
    always finds its earlier state, different inputs never share it.
    """
    digest = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p
                                      for p in inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/payrisk/{job}/{digest}"


def result_dir(spark: SparkSession, job: str, data_dir: str, *tables: str, ending: str = ".parquet") -> str:
    """A folder for one job over the present content of its tables.

    A rerun over unchanged tables finds its earlier results; once a file is
    added, replaced or removed, the job gets a new folder and starts afresh.
    Only names, sizes and modification times are read, by Spark's own listing.
    """
    paths = [f"{data_dir.rstrip('/')}/{t}{ending}" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(each), F.lit(0))).first()
    return f"{job_dir(spark, job, data_dir)}/input-{count}-{int(total) % (1 << 64):016x}"
