"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Spark's local property that names the folder of intermediate results of the work at hand.
_INTERMEDIATE = "staffgrid.intermediate.folder"

# Settings every job assumes; a cluster deployment sets them in its own config.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Without the call site of every column expression, wide plans are built several times faster.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (one row per employee or request) lives off-heap and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "staffgrid",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false", **(extra or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if set.

    Jobs that cut long lineage write there; on a cluster it must be shared
    storage that survives the loss of any executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder iterative jobs write to.

    Uses ``spark.checkpoint.dir`` (or one already set on the context). When
    neither is set and Spark runs in local mode, a fresh folder is made under
    the system temporary directory; on a cluster the setting is required,
    because a machine-local folder does not survive the loss of an executor.
    """
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    import tempfile
    folder = tempfile.mkdtemp(prefix="staffgrid-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def at_once(job: Callable, items: Iterable) -> list:
    """``job`` of every item, with their Spark jobs submitted side by side, eight at a time."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(inheritable_thread_target(job), items))


def _path(spark: SparkSession, folder: str):
    """A Hadoop path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


@contextmanager
def intermediate_results(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`reliable_checkpoint` writes inside the block when the block ends.

    For work that repeats in an application without end, such as micro-batches. Nothing built on those results may be
    used afterwards. Threads started through Spark's ``inheritable_thread_target`` belong to the block.
    """
    context = spark.sparkContext
    before = context.getLocalProperty(_INTERMEDIATE)
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/intermediate/{uuid.uuid4().hex}"
    context.setLocalProperty(_INTERMEDIATE, folder)
    try:
        yield
    finally:
        context.setLocalProperty(_INTERMEDIATE, before)
        path, files = _path(spark, folder)
        files.delete(path, True)


def reliable_checkpoint(df):
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used where a plan would otherwise recompute an expensive input for
    several branches, and by iterative jobs after every round. The result is
    a plain Parquet relation: lineage is cut (a lost executor re-reads the
    files, not the source tables), and, unlike ``DataFrame.checkpoint``, the
    new relation carries no constraints inherited from the old plan, which
    keeps planning of wide projections built on top of it fast. The folder is
    removed when the application ends, or the block of :func:`intermediate_results` around it.
    """
    spark = df.sparkSession
    block = spark.sparkContext.getLocalProperty(_INTERMEDIATE)
    path = f"{block or require_checkpoint_dir(spark).rstrip('/') + '/materialized'}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if not block:
        folder, files = _path(spark, path)
        files.deleteOnExit(folder)
    return spark.read.parquet(path)
