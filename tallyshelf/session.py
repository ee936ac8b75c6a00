"""Spark session helpers and the shared checkpoint directory for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect job results. They improve performance, clean up checkpoints
# and enable CSV encodings such as windows-1251.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; spark-submit usually sets the master."""
    builder = SparkSession.builder.appName("tallyshelf")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply ``settings`` to the clone, so other jobs are unaffected."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        if clone.conf.isModifiable(name) or not name.startswith("spark."):
            clone.conf.set(name, value)
    for name, value in settings.items():
        clone.conf.set(name, value)
    return clone


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which lies under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tallyshelf-")
        )
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return ``out_dir/name``, defaulting to a unique path under the checkpoint directory."""
    root = out_dir or f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"
    return f"{root}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return concurrently(dfs[0].sparkSession, (partial(checkpoint, df) for df in dfs))


def concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    shared_folder(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
