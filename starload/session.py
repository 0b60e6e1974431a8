"""Spark session settings and the shared scratch folder.

Jobs that publish tables or cut lineage need a folder that every executor
can reach.  That folder is the cluster's ``spark.checkpoint.dir``; only in
local mode, where the driver's disk is the executors' disk, is a private
temporary folder created when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings that suit the jobs in this package: adaptive execution re-plans
# joins and coalesces shuffle partitions at run time, and splits skewed join
# partitions (one dealer may hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "starload",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the recommended settings.

    On a cluster, size ``shuffle_partitions`` so that one partition of the
    largest shuffle stays around 128-256 MB; adaptive execution coalesces
    small ones at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Read from ``spark.checkpoint.dir`` (or a directory set earlier with
    ``SparkContext.setCheckpointDir``).  When neither is set and the master
    is local, a private temporary folder is created and registered; on a
    cluster a missing setting is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="starload-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/starload/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: list[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run independent driver-side steps in threads, so their Spark jobs share the cluster.

    Each task submits its own jobs; Spark schedules jobs from several threads
    side by side, which keeps executors busy when each job alone is small.
    Results come back in task order; the first failure is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
