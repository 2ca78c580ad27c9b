"""Cluster utilities: Spark sessions, checkpointing, bounded collects and concurrent jobs."""

import os
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskweave.errors import MissingCheckpointDirError, TooManyRowsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

MAX_CONCURRENT_JOBS = 16

# Tuning only: job results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Over TCP, each JVM-Python round trip can stall on a delayed ACK, which makes a training pass take 50% longer.
# Clusters can also enable Unix domain sockets if the socket path on the executors is short enough.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If ``master`` is omitted, it is left to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if master and _is_local(master) else {}
    builder = SparkSession.builder.appName("riskweave").config(
        map={**SESSION_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    In local mode only, fall back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(sc.master):
        raise MissingCheckpointDirError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskweave-"))
    return sc.getCheckpointDir()


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the SparkContext's checkpoint directory if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table. Raise rather than truncate if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} rows of {description}.")
    return table


@contextmanager
def concurrently(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark action to a thread pool. Wait for all submitted actions on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda job: pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with concurrently(spark) as submit:
        return [future.result() for future in list(map(submit, jobs))]


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
