"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clinimart.paths import allocate_owned_folder, remove_own_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streaming queries and hierarchy traversals repeat their plans, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a load write its few outcome partitions concurrently, without sorting the rows first.
    OPEN_WRITERS_SETTING: "4",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()
_scratch_scopes: list[ExitStack] = []


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the library does not require them."""
    builder = SparkSession.builder.appName("clinimart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers unless the session already configures them.

    By default, a task sorts all its rows by partition before writing. The setting is never reset,
    since that would break a write that another thread has already planned without the sort.
    """
    if spark.conf.get(OPEN_WRITERS_SETTING, None) is None:
        spark.conf.set(
            OPEN_WRITERS_SETTING, DEFAULT_SESSION_SETTINGS[OPEN_WRITERS_SETTING]
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
        return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="clinimart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder for a job's temporary data."""
    path = allocate_owned_folder(get_shared_folder(spark), purpose)
    register_scratch_cleanup(remove_own_folder, spark, path)
    return path


def register_scratch_cleanup(callback: Callable[..., object], *args: object) -> None:
    if _scratch_scopes:
        _scratch_scopes[-1].callback(callback, *args)


@contextmanager
def clearing_scratch() -> Iterator[None]:
    """Delete this block's scratch data on exit. DataFrames are lazy, so consume them inside it."""
    with ExitStack() as scope:
        _scratch_scopes.append(scope)
        scope.callback(_scratch_scopes.remove, scope)
        yield


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to survive executor loss, preserving partitions and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to give later steps column pruning and size statistics."""
    path = allocate_scratch_folder(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that short ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
