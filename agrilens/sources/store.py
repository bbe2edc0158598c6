"""Stored tables that change as a whole: a reader sees the old table or the new one, never a mix.

A table is a folder of Parquet folders, one per product and write, and of numbered manifests. The
highest manifest names the folders that make up the table now. A write puts its data in a new folder and then
publishes it with one rename, so a job stopped half-way leaves the table as it was, and products that a
write doesn't touch keep their folders. A manifest also records which version of its source each
product was computed from, which tells a later job what is out of date.

Earlier folders and manifests stay for readers that have begun with them; delete them by age.
Paths go through the Hadoop file system of the session, so the same code works on a local disk, HDFS or
object storage.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("product", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in ("planted_area", "harvested_area", "quantity", "yield_rate", "output_value")]
)

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("product", T.StringType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "mean_quantity", "mean_area", "median_yield", "mean_value", "volatility", "cagr_quantity",
            "cagr_yield", "slope", "relative_slope", "mean_share", "mean_area_loss",
        )
    ]
)

SEGMENTS_SCHEMA = T.StructType(FEATURES_SCHEMA.fields + [T.StructField("cluster", T.IntegerType())])


MANIFEST = "manifest-"
WHOLE = "all"


@dataclass(frozen=True)
class Manifest:
    """The folders of a table by product, and the source folders each was computed from."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    sources: dict[str, str] = field(default_factory=dict)


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The current manifest of the table at ``path``; None if nothing was ever published there."""
    found = [n for n in _names(spark, path) if n.startswith(MANIFEST)]
    if not found:
        return None
    fs, p = _fs_path(spark, f"{path}/{max(found)}")
    stream = fs.open(p)
    try:
        return Manifest(**json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def is_stored(spark: SparkSession, path: str) -> bool:
    """True when a table has been published at ``path``."""
    return manifest(spark, path) is not None


def _publish(spark: SparkSession, path: str, new: Manifest) -> None:
    fs, unseen = _fs_path(spark, f"{path}/.{uuid.uuid4().hex}")
    stream = fs.create(unseen)
    stream.write(bytearray(json.dumps(asdict(new)).encode()))
    stream.close()
    _, final = _fs_path(spark, f"{path}/{MANIFEST}{new.number:012d}")
    if fs.exists(final) or not fs.rename(unseen, final):
        raise RuntimeError(f"another job has written {path} meanwhile")


def write_data(df: DataFrame, path: str, partition_by: str | None = "product") -> dict[str, str]:
    """Write ``df`` to a new folder of the table without publishing it; returns its parts by product."""
    folder = f"data-{uuid.uuid4().hex[:12]}"
    if partition_by is None:
        df.write.parquet(f"{path}/{folder}")
        return {WHOLE: folder}
    df.withColumn("_part", F.col(partition_by)).write.partitionBy("_part").parquet(f"{path}/{folder}")
    names = [n for n in _names(df.sparkSession, f"{path}/{folder}") if n.startswith("_part=")]
    return {n.removeprefix("_part="): f"{folder}/{n}" for n in names}


def publish(spark: SparkSession, path: str, parts: dict[str, str], sources: dict[str, str] | None = None, whole: bool = True) -> None:
    """Make written parts the table: all of it, or (``whole=False``) only the products they hold."""
    old = manifest(spark, path) or Manifest()
    keep = Manifest() if whole else old
    _publish(spark, path, Manifest(old.number + 1, keep.parts | parts, keep.sources | (sources or {})))


def read_parts(spark: SparkSession, path: str, parts: dict[str, str], schema: T.StructType) -> DataFrame:
    """Rows of some parts of a table, with its declared schema. NaN is read as NULL, so aggregates skip it."""
    if not parts:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(*(f"{path}/{folder}" for folder in sorted(parts.values())))
    return df.withColumns({
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast("double")) for f in schema.fields if isinstance(f.dataType, T.DoubleType)
    })


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the table as it is now; a missing table is an error."""
    current = manifest(spark, path)
    if current is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return read_parts(spark, path, current.parts, schema)


def write_table(df: DataFrame, path: str, partition_by: str | None = "product", sources: dict[str, str] | None = None) -> None:
    """Replace the whole table."""
    publish(df.sparkSession, path, write_data(df, path, partition_by), sources)


def append_table(df: DataFrame, path: str, partition_by: str | None = "product") -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
