"""Session settings and shared work locations.

The library never creates a session for a job; the caller owns it.
``build_session`` is a convenience for scripts and notebooks with the
settings these jobs are tuned for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_IN_BATCH = 1000

#: Folders that ``materialize`` has made inside the innermost ``temporary_folders``.
_made: ContextVar[list[tuple[str, DataFrame]] | None] = ContextVar("made_folders", default=None)


def build_session(master: str | None = None, app_name: str = "triplake", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and the settings the jobs assume.

    Adaptive execution coalesces the small shuffles of the marts and splits
    skewed partitions at run time; 256 MB input splits halve the scan tasks
    of a very large trip table; zone-less timestamps keep trip times as
    wall-clock values whatever the session time zone. For the one large
    shuffle (the clean table's rebalance) set ``shuffle_partitions`` near
    the clean data size divided by 128 MB; adaptive execution coalesces
    what is left over.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128MB")
        .config("spark.sql.files.maxPartitionBytes", "256MB")
        .config("spark.sql.timestampType", "TIMESTAMP_NTZ")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint folder; None when unset or when the session has no local context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote (Spark Connect) session exposes no SparkContext
        return None


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for work data.

    The checkpoint folder named by the cluster (``spark.checkpoint.dir``)
    when it is set, else the session's warehouse folder.
    """
    checkpoint = _checkpoint_dir(spark) or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/triplake-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut a plan's lineage by storing its rows in shared storage and reading them back.

    The rows are written once as Parquet under the session's shared folder
    (the checkpoint folder when set). Unlike an eager ``checkpoint()``,
    which runs the plan once to count and again to save, the plan runs a
    single time, and a lost executor afterwards recomputes nothing upstream.
    """
    spark = df.sparkSession
    path = work_location(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    if (made := _made.get()) is not None:
        made.append((path, stored))
    return stored


def text_batches(work: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Let what ``work`` stores hand whole texts to Python in small batches.

    At Spark's default of 10,000 rows, a batch of long documents takes much of
    an executor's memory, both in the JVM and in every Python worker. The session's
    own setting is back afterwards, and stays if it is smaller.
    """
    @wraps(work)
    def run(docs: DataFrame) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(BATCH_ROWS)
        if 0 < int(before) <= TEXTS_IN_BATCH:
            return work(docs)
        conf.set(BATCH_ROWS, str(TEXTS_IN_BATCH))
        try:
            return work(docs)
        finally:
            conf.set(BATCH_ROWS, before)
    return run


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete what ``materialize`` stores inside the block when it ends.

    Yields a function that keeps one of the stored tables; it then belongs to
    the surrounding block, if there is one. Nothing lazy that still reads other stored
    tables may leave the block. Only folders made inside are touched.
    """
    outer, made = _made.get(), []
    token = _made.set(made)

    def keep(stored: DataFrame) -> DataFrame:
        entry = next(e for e in made if e[1] is stored)
        made.remove(entry)
        if outer is not None:
            outer.append(entry)
        return stored

    try:
        yield keep
    finally:
        _made.reset(token)
        for path, _ in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
