"""Session settings, shared work folders and size-checked broadcasts.

The pipeline is planned for a large cluster: adaptive execution on, shuffle
width sized by the caller, and every broadcast of a derived table guarded by a
row count, with a shuffle join beyond it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest derived table broadcast to every task.  Lookup-sized results
# (products x years, per-product statistics, centroid sets) sit far below it.
BROADCAST_MAX_ROWS = 200_000

# Largest list of files broadcast to every task, at about 130 bytes a file in an
# executor's memory.  The other side of its joins is the raw archive, which
# would be shuffled and sorted whole to meet a longer list.
FILES_MAX_ROWS = 4_000_000

WORKDIR_CONF = "spark.agrilens.workdir"


def local_session(cores: int = 8, app: str = "agrilens", memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the pipeline is tuned for.

    On a cluster, build the session with the same ``spark.sql.*`` settings and
    a shuffle width sized to the data (about 128-256 MB per shuffle partition).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # The raw archive is text that Parquet dictionary-encodes to a few bytes
        # a row, so a default 128 MB split decodes to tens of millions of rows.
        # Smaller splits keep each task's partial aggregate in memory; a small
        # open cost lets one small file split across all local cores.
        .config("spark.sql.files.maxPartitionBytes", "32m")
        .config("spark.sql.files.openCostInBytes", "1m")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and streaming progress when no path is given.

    Order: the ``spark.agrilens.workdir`` setting, ``spark.checkpoint.dir``, then a folder in the
    session's warehouse. Executors and the driver all see each of these.
    """
    for key in (WORKDIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/agrilens-work"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root, one per run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: How to give back what was cached or written for later steps: for this process, or inside ``temporary_tables``.
_everything: list[Callable[[], None]] = []
_to_release: ContextVar[list[Callable[[], None]]] = ContextVar("to_release", default=_everything)


def release(made: list[Callable[[], None]] | None = None) -> None:
    """Drop cached tables and written intermediates of this process, once no result needs them any more."""
    made = _everything if made is None else made
    while made:
        made.pop()()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release at the end what was cached or written inside; for work that is over by then, such as a stream's batch."""
    made: list[Callable[[], None]] = []
    token = _to_release.set(made)
    try:
        yield
    finally:
        _to_release.reset(token)
        release(made)


def hold(df: DataFrame) -> DataFrame:
    """Cache a table that several steps read, until ``release``."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    _to_release.get().append(lambda: cached.unpersist())
    return cached


def _remove_on_release(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made, on ``release``."""
    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    _to_release.get().append(remove)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the work root and read it back.

    Used for a table that later steps read several times (the panel, the
    features): its whole upstream plan runs once, the lineage is cut, and a
    lost executor costs a re-read of the written files, not a rebuild from the
    raw archive.  Reads of the copy still get column pruning and pushed
    filters. The folder stays until ``release``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    _remove_on_release(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_sorted(df: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """As ``materialize``, but dealt into buckets by ``keys`` and sorted by them.

    Joins and groupings on the keys take the copy as it lies and don't shuffle it again. The
    session's catalog knows the copy under a name of its own until ``release``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).format("parquet").saveAsTable(name)
    _remove_on_release(spark, path)
    _to_release.get().append(lambda: spark.sql(f"DROP TABLE IF EXISTS {name}"))
    return spark.table(name)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` for the next join only if it has at most ``max_rows`` rows.

    The table is cached and counted first, so the check is on the real size,
    not an estimate.  A larger table is returned as is and the join shuffles
    both sides; adaptive execution still handles skewed keys there.
    """
    cached = hold(df)
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached
