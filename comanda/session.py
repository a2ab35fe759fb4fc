"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "comanda", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the folder already
    given to ``SparkContext.setCheckpointDir``). Only a local session with
    neither gets a fresh folder of its own, so a single machine can run the
    jobs; on a cluster the setting is required.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if configured:
        if not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="comanda-work-"))
    return context.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder under the work folder for one job's output tables.

    With ``source`` (the input folder) each input gets its own folder, so
    runs over different inputs never mix their partitions.
    """
    if source is None:
        return f"{work_dir(spark)}/comanda/{job}"
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/comanda/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (streaming checkpoints, staging)."""
    return f"{work_dir(spark)}/comanda/{job}/run-{uuid.uuid4().hex[:12]}"


def at_once(job: Callable, names: Iterable[str]) -> list:
    """Run one job per table side by side and return their results.

    Most of a small write is waiting for its files; the jobs share the session's tasks.
    """
    names = list(names)
    with ThreadPoolExecutor(len(names)) as pool:
        return list(pool.map(job, names))
