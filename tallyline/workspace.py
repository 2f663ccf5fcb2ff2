"""Intermediate data, kept in the shared folder `spark.checkpoint.dir` so that it outlives any executor."""

import logging
import tempfile
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyline.sources import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNKNOWN_SIZE = 1 << 63
_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local master may leave the setting out. It then gets a temporary folder, removed when Spark ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            paths.qualify(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                paths.TemporaryFolder(
                    spark, f"file://{tempfile.gettempdir()}", "tallyline"
                ).path
            )
        return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession, label: str) -> paths.TemporaryFolder:
    """Create an empty subdirectory of the shared directory that is deleted when its `with` block exits."""
    return paths.TemporaryFolder(spark, shared_folder(spark), label)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the shared directory for results read later. It is kept until Spark shutdown."""
    return temporary_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint to avoid recomputation or truncate a long lineage."""
    spark = rows.sparkSession
    shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < _UNKNOWN_SIZE:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply these estimates. In a loop the estimate would
    # soon have millions of digits and stall the optimizer, so discard it once it is no longer meaningful.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and delete its shuffle files without waiting for GC. Use this after large shuffles."""
    checkpointed_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Any], /, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Run `action` on `rows` and return its result along with the aggregate `metrics` observed in the same pass.

    The metrics stay exact under task retries as long as `action` adds no shuffle of its own.
    """
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def log_metrics(job: str, /, **metrics: Any) -> dict[str, Any]:
    """Log a job's metrics to the `tallyline` logger at INFO level and return them."""
    logging.getLogger("tallyline").info("%s: %s", job, metrics)
    return metrics


def run_together(
    spark: SparkSession, actions: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent actions concurrently to make use of idle cores, and block until all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
