"""Session helpers: a local session for development and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Whether shuffle files go as soon as the query that wrote them ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Paths that ``stored`` wrote inside each open ``temporary_tables`` block, the innermost last.
_TABLES: list[list[str]] = []


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "feedworks") -> SparkSession:
    """A session for laptops and tests: UTC clock, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream or store jobs")
    root = tempfile.mkdtemp(prefix="feedworks-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of one job; the writer creates it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Later steps read the files: lineage ends here, a lost executor costs nothing
    before this point, and the planner knows the table's size, so it broadcasts
    small tables and shuffles large ones. The shuffles behind it leave the disks.
    The table stays until the ``temporary_tables`` block around the call ends, or for good.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    if _TABLES:
        _TABLES[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` wrote inside this block when it ends.

    Results are computed late and read those tables, so write what is to stay inside the
    block, to a path of your own.
    """
    _TABLES.append([])
    try:
        yield
    finally:
        for table in _TABLES.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
