"""Session set-up, size limits and the shared scratch space."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from brimline.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_lock = threading.Lock()


@dataclass(frozen=True)
class TuningThreshold:
    """A size at which an operator changes strategy. It affects speed, never results."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# The largest measured table that is sent to every executor.
BROADCAST_BYTES = TuningThreshold("spark.brimline.broadcastBytes", 64 * 1024 * 1024)
# A join key with more rows than this is spread over several tasks.
ROWS_PER_KEY = TuningThreshold("spark.brimline.rowsPerKey", 500_000)
# A tile of a spatial search with more queries than this is spread over several tasks.
QUERIES_PER_TILE = TuningThreshold("spark.brimline.queriesPerTile", 50_000)
# The most values that one task may buffer for an exact quantile.
QUANTILE_BUFFER = TuningThreshold("spark.brimline.quantileBuffer", 100_000)
# About how many outlets share one partition of a new incrementally updated table.
OUTLETS_PER_BUCKET = TuningThreshold("spark.brimline.outletsPerBucket", 1_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session suited to these jobs. Without ``master``, ``spark-submit`` decides."""
    builder = SparkSession.builder.appName("brimline").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            # A task can then write clean and rejected rows side by side, without sorting them.
            "spark.sql.maxConcurrentOutputFileWriters": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, registered on first use.

    Spark deletes a checkpoint once nothing refers to it. The rest is left to whoever named the
    folder, and can go when the application has ended. Without the setting, a new folder on the
    default file system is used and is deleted at exit. On a cluster, that must not be a local disk.
    """
    context = spark.sparkContext
    with _checkpoint_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or _app_checkpoint_dir(spark)
            )
        return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path in the shared checkpoint folder, for output that need not outlive the session."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps side by side and return their results in order.

    Their Spark jobs share the cluster, so one step's short or narrow stages leave no core idle.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(_inherit_job_group(spark, step)) for step in steps]
        return [future.result() for future in futures]


def computed_once(method: Callable[[Any], Any]) -> property:
    """Like ``cached_property``, but concurrent steps wait for one result and do not repeat it."""

    def get(owner: Any) -> Any:
        with vars(owner).setdefault(f"_{method.__name__}_lock", threading.Lock()):
            if method.__name__ not in vars(owner):
                vars(owner)[method.__name__] = method(owner)
        return vars(owner)[method.__name__]

    return property(get, doc=method.__doc__)


def _app_checkpoint_dir(spark: SparkSession) -> str:
    folder = Folder.temporary(spark) / f"brimline-{uuid.uuid4().hex}"
    is_one_machine = spark.sparkContext.master.partition("[")[0] == "local"
    if folder.uri().startswith("file:") and not is_one_machine:
        raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder all executors share")
    folder.create_until_exit()
    return folder.path


def _inherit_job_group(
    spark: SparkSession, step: Callable[[], Any]
) -> Callable[[], Any]:
    # Without pinned threads PySpark hands back its argument in place of a decorator.
    decorate = inheritable_thread_target(spark)
    return step if decorate is spark else decorate(step)
