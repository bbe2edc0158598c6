"""Distributed 1-based positions within groups, without a single-task sort.

A ``row_number()`` window puts each whole group (or, with no group, the whole
table) on one task.  Here rows are range-partitioned on (group, order), sorted
within each partition, and numbered locally; a small table of row counts per
(partition, group) then gives each partition's offset in its group.  Work and
memory per task stay bounded however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.config import hold, small_side


def number_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: the row's 1-based position within its group by ``order``.

    ``order`` must make rows of a group unique (end it with the key columns),
    so positions are distinct and do not depend on partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + order
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = hold(ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    stats = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    renamed = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
    offsets = small_side(stats.select(F.col("_pid").alias("_opid"), *renamed, "_before", "_first"))
    join_on = [F.col("_pid") == F.col("_opid")] + [
        F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)
    ]
    joined = tagged.join(offsets, join_on, "inner")
    position = (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return joined.select(*df.columns, position.alias(name))
