"""Session helpers: where durable intermediate tables go, and how lineage is cut."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

#: Partitions of a materialised table at least, so that small tables are also fitted by several tasks.
LEAST_PARTITIONS = 8


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). A local session without one gets a fresh temporary folder; a
    cluster session without one is a configuration error, since machine-local
    folders do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="hearth-ckpt-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running hearth jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint directory for a written table."""
    return f"{checkpoint_dir(spark)}/hearth-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, key: str, rows_per_task: int = 250_000) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the re-read plan.

    Used before iterative work (many model fits over one table) so that a lost
    executor re-reads checkpoint files instead of recomputing the whole lineage.
    Rows are dealt out by a hash of ``key`` and ordered by it, to as many partitions as their number asks
    for. Forests and k-means draw from partitions in order, so a fit depends neither on
    how the input was partitioned nor on the number of cores.
    """
    checkpoint_dir(df.sparkSession)
    parts = max(LEAST_PARTITIONS, -(-df.count() // rows_per_task))
    return df.repartition(parts, key).sortWithinPartitions(key).checkpoint(eager=True)


def run_all(spark: SparkSession, tasks: list[Callable[[], object]], parallelism: int) -> list:
    """Run the fitting tasks, at most ``parallelism`` at a time, keeping their order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(t)) for t in tasks]
        return [f.result() for f in futures]


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Within it, a finished query's shuffle files go at once, so that steps don't pile theirs up."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
