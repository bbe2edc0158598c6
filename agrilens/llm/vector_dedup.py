"""Find near-duplicate vectors by cosine with an epsilon grid order join.

On unit vectors, a cosine of at least c means a distance of at most epsilon = sqrt(2 - 2c), also after
projection on any few orthogonal directions. Vectors are sorted by their grid cells of width
epsilon along the leading principal directions and cut into blocks. Two blocks are joined only if
their boxes lie within epsilon of each other, and each join splits both sides again and again,
skipping distant halves, until small pieces are left whose cosines are computed outright.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.components import Groups, connected_components

DIRECTIONS = 4
#: Distances are allowed this much rounding before a block counts as distant.
SLACK = 1e-6
#: Pieces of at most so many vectors are compared outright.
PIECE = 512


def unit_vectors(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of unit length in double precision; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def principal_directions(vectors: DataFrame, size: int, n: int) -> np.ndarray:
    """The n directions along which unit vectors spread most, from partition-wise sums."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            u = np.column_stack([unit_vectors(batch.column(0), size), np.ones(len(batch))])
            total += u.T @ u
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1) ** 2)
        for batch in batches:
            for one in batch.column(0):
                total += np.frombuffer(one.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    partial = vectors.select("embedding").mapInArrow(sums, "sums binary").repartition(8).mapInArrow(add, "sums binary")
    total = np.sum([np.frombuffer(r[0]) for r in partial.collect()], axis=0).reshape(size + 1, size + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :n]


def join_intervals(p: np.ndarray, q: np.ndarray, epsilon: float, same: bool, a: int = 0, b: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """Pairs of small pieces, as (start, end, start, end), that may hold near vectors.

    ``p`` and ``q`` are the projections of the two intervals, which start at ``a`` and ``b``. With ``same``, both are one interval
    and each pair of its pieces comes once.
    """
    gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
    if math.sqrt((gap * gap).sum()) > epsilon + SLACK:
        return
    if len(p) <= PIECE and len(q) <= PIECE:
        yield a, a + len(p), b, b + len(q)
        return
    m, n = (len(p) + 1) // 2, (len(q) + 1) // 2
    halves = [(p[:m], a), (p[m:], a + m)] if len(p) > PIECE else [(p, a)]
    others = [(q[:n], b), (q[n:], b + n)] if len(q) > PIECE else [(q, b)]
    for x, (one, at) in enumerate(halves):
        for y, (other, to) in enumerate(others):
            if not same or x <= y:
                yield from join_intervals(one, other, epsilon, same and x == y, at, to)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, block: int = 8192) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of at least ``min_cosine``, in double precision.

    Returns one row for each input row: vec_id; n_links, how many other vectors it is linked with;
    component_id, the smallest vec_id that links lead to, itself included. Vectors that are null or
    empty, all zeros, or hold null or non-finite numbers have no links. Equal vectors are compared
    once and counted each. A shorter vector counts as filled up with zeros. Other columns are
    ignored, and an empty table gives an empty table.
    """
    epsilon = math.sqrt(2 - 2 * min_cosine)
    usable = (
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    keyed = materialize(
        vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")).select(
            "vec_id", "embedding", F.xxhash64("embedding").alias("hash_a"), F.hash(F.lit(1), "embedding").alias("hash_b")
        ),
        "vectors",
    )
    key = ["hash_a", "hash_b"]
    classes = (
        keyed.filter(F.col("embedding").isNotNull()).groupBy(*key)
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    distinct = materialize(
        keyed.join(classes, key).filter(F.col("vec_id") == F.col("first_id")).dropDuplicates(key)
        .select("vec_id", "copies", "embedding"),
        "distinct-vectors",
    )
    n, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    directions = principal_directions(distinct, size or 0, DIRECTIONS) if n else np.zeros((0, 0))
    axes = directions.shape[1]
    places = [f"p{i}" for i in range(axes)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = unit_vectors(batch.column(2), size) @ directions
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(at[:, i]) for i in range(axes))], [*batch.schema.names, *places])

    links = None
    if n:
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
        cells = [F.floor(F.col(c) / epsilon) for c in places]
        blocks = math.ceil(n / block)
        ordered = materialize(
            distinct.mapInArrow(project, kinds + "".join(f", {c} double" for c in places))
            .repartitionByRange(blocks, *cells, *places, "vec_id")
            .withColumn("block", F.spark_partition_id()),
            "ordered-vectors",
        )
        links = materialize(_joined_blocks(ordered, places, size, min_cosine, epsilon), "vector-links")
    if links is None:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    counts = links.filter("linked is null").groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.filter("linked is not null").select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    by_class = (
        classes.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(*key, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    )
    lone = F.col("embedding").isNull()
    return keyed.join(by_class, key, "left").select(
        "vec_id",
        F.when(lone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(lone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _joined_blocks(ordered: DataFrame, places: list[str], size: int, min_cosine: float, epsilon: float) -> DataFrame:
    """For each pair of near blocks: how many vectors each one is linked with, and links that tie groups together."""
    boxes = ordered.groupBy("block").agg(
        *(F.min(c).alias(f"{c}_low") for c in places), *(F.max(c).alias(f"{c}_high") for c in places)
    )
    cell = lambda c, d=0: F.floor(F.col(c) / epsilon) + d
    some = boxes.select("*", F.explode(F.sequence(cell("p0_low", -1), cell("p0_high", 1))).alias("cell"))
    other = boxes.select(
        *(F.col(c).alias(f"other_{c}") for c in boxes.columns),
        F.explode(F.sequence(cell("p0_low"), cell("p0_high"))).alias("cell"),
    )

    def near(low: str, high: str, other_low: str, other_high: str) -> Column:
        """Whether two boxes lie within epsilon of each other; each name stands for a column per direction."""
        gaps = [
            F.greatest(F.lit(0.0), F.col(low.format(c)) - F.col(other_high.format(c)), F.col(other_low.format(c)) - F.col(high.format(c)))
            for c in places
        ]
        return F.sqrt(sum((g * g for g in gaps), F.lit(0.0))) <= epsilon + SLACK

    bounds = [f"{c}_{end}" for c in places for end in ("low", "high")]
    pairs = (
        some.join(other, "cell").filter(F.col("block") <= F.col("other_block"))
        .filter(near("{}_low", "{}_high", "other_{}_low", "other_{}_high"))
        .drop("cell").distinct()
    )
    # Of each block, only the vectors within epsilon of the other one's box go to their meeting.
    own = F.struct(F.col("block").alias("side"), *(F.col(f"other_{b}").alias(b) for b in bounds))
    others = F.struct(F.col("other_block").alias("side"), *bounds)
    sides = pairs.select("block", "other_block", F.explode(F.array_distinct(F.array(own, others))).alias("to")).select(
        "block", "other_block", "to.*"
    )
    rows = (
        sides.join(ordered.withColumnRenamed("block", "side"), "side").filter(near("{}", "{}", "{}_low", "{}_high"))
        .select("block", "other_block", "side", *(c for c in ordered.columns if c != "block"))
    )

    def join(group: pa.Table) -> pa.Table:
        right_side = group["other_block"][0].as_py()
        same = group["block"][0].as_py() == right_side
        of_right = group["side"].to_numpy() == right_side
        p = np.column_stack([group[c].to_numpy() for c in places])
        cells = np.floor(p / epsilon)
        order = np.lexsort([group["vec_id"].to_numpy(), *p.T[::-1], *cells.T[::-1]])
        order = order if same else np.concatenate([order[~of_right[order]], order[of_right[order]]])
        ids, copies = group["vec_id"].to_numpy()[order], group["copies"].to_numpy()[order]
        u, p = unit_vectors(group["embedding"], size)[order], p[order]
        cut = 0 if same else int((~of_right).sum())
        counts, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        left, right = (p, p) if same else (p[:cut], p[cut:])
        for a, b, c, d in join_intervals(left, right, epsilon, same, 0, cut) if len(left) and len(right) else ():
            near = u[a:b] @ u[c:d].T >= min_cosine
            if same and a == c:
                np.fill_diagonal(near, False)
            counts[a:b] += near @ copies[c:d]
            if not (same and a == c):
                counts[c:d] += copies[a:b] @ near
            i, j = np.nonzero(near & (groups.first[a:b, None] != groups.first[c:d]))
            groups.merge(i + a, j + c)
        some = np.flatnonzero(counts)
        one, other = groups.links()
        none = pa.nulls(len(some), pa.int64())
        return pa.table({
            "vec_id": np.concatenate([ids[some], ids[one]]),
            "linked": pa.chunked_array([none, pa.array(ids[other], pa.int64())]),
            "n": np.concatenate([counts[some], np.zeros(len(one), np.int64)]),
        })

    return rows.groupBy("block", "other_block").applyInArrow(join, "vec_id long, linked long, n long")
