"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found through a coarse grid. All points of a grid cell lie in one box, so an entry that is
farther from the whole box than another one is at most can't be the nearest of any of them. The entries that are
left are remembered for each cell, and only they are compared with its points.

Components are whole numbers and all sums are exact, so the result doesn't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize, small_side

#: A power of two near the usual spread of the scaled components.
CELL_SIDE = 512
#: Cells remembered at a time, which bounds a task's memory.
MAX_CELLS = 1 << 19


class CellMemo:
    """Nearest entries of one part's codebook, with the entries that matter remembered for each grid cell."""

    def __init__(self, entries: np.ndarray, side: int = CELL_SIDE):
        self.entries = entries
        self.side = side
        self.known: dict[bytes, bytes] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be nearest to some point of its box."""
        low = (cells * self.side)[:, None, :]
        high = low + self.side - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        return (least * least).sum(2) <= (most * most).sum(2).min(1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (of equal ones the first) and squared distance."""
        cells = np.ascontiguousarray(points // self.side)
        keys = cells.view(f"V{cells.shape[1] * cells.itemsize}").ravel().tolist()
        if len(self.known) > MAX_CELLS:
            self.known.clear()
        new = {key: i for i, key in enumerate(keys) if key not in self.known}
        if new:
            found = self.candidates(cells[[*new.values()]])
            self.known.update(zip(new, (row.tobytes() for row in found)))
        open_ = np.frombuffer(b"".join([self.known[key] for key in keys]), bool).reshape(len(points), -1)
        point, entry = np.nonzero(open_)
        apart = points[point] - self.entries[entry]
        distance = (apart * apart).sum(1)
        best = np.minimum.reduceat(distance, np.searchsorted(point, np.arange(len(points))))
        hits = np.flatnonzero(distance == best[point])
        return entry[hits[np.searchsorted(point[hits], np.arange(len(points)))]], best


def largest_component(sizes: np.ndarray) -> np.ndarray:
    """How large components may be for squared distances of vectors to fit into 64 bits."""
    return 2.0 ** np.floor(30 - np.log2(np.maximum(sizes, 1)) / 2)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, the scaled components as 64-bit integers and their number, without broken vectors."""
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            offsets = lists.offsets.to_numpy()
            values = np.floor(lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]] * scale)
            offsets = offsets - offsets[0]
            sizes = np.diff(offsets)
            good = np.abs(values) <= np.repeat(largest_component(sizes), sizes)  # False for NaN, which nulls are read as
            broken = np.concatenate([[0], np.cumsum(~good)])
            kept = (broken[offsets[1:]] == broken[offsets[:-1]]) & (sizes > 0)
            whole = np.where(good, values, 0).astype(np.int64)
            chosen = np.flatnonzero(kept)
            some = batch.take(pa.array(chosen))
            yield pa.RecordBatch.from_pydict({
                "vec_id": some.column("vec_id"), "label": some.column("label"), "size": pa.array(sizes[chosen], pa.int32()),
                "components": pa.array([whole[offsets[i] : offsets[i + 1]].tobytes() for i in chosen], pa.binary()),
            })

    types = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.mapInArrow(scaled, f"vec_id {types['vec_id']}, label {types['label']}, size int, components binary")


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int64).reshape(batch.num_rows, -1)


def refined(rows: DataFrame, codebooks: list[np.ndarray], edges: np.ndarray) -> list[np.ndarray]:
    """Codebooks whose entries are moved to the mean, rounded down, of the parts nearest to them.

    Every task sums its own rows; Spark adds up the sums, which are as many as the codebooks have components.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(c) for c in codebooks]
        totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch)
                for memo, total, low, high in zip(memos, totals, edges, edges[1:]):
                    entry, _ = memo.nearest(points[:, low:high])
                    np.add.at(total, entry, np.column_stack([points[:, low:high], np.ones(len(points), np.int64)]))
        for part, total in enumerate(totals):
            entry, position = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(total.size, part), pa.int32()), "entry": pa.array(entry.ravel(), pa.int32()),
                "position": pa.array(position.ravel(), pa.int32()), "total": pa.array(total.ravel(), pa.int64()),
            })

    totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
    found = rows.mapInArrow(sums, "part int, entry int, position int, total long")
    for r in found.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect():
        totals[r["part"]][r["entry"], r["position"]] = r["total"]
    return [
        np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), old)
        for total, old in zip(totals, codebooks)
    ]


def encoded(rows: DataFrame, codebooks: list[np.ndarray], edges: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every scaled vector."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(c) for c in codebooks]
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, len(memos)), np.uint8), np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                points = matrix(batch)
                for part, (memo, low, high) in enumerate(zip(memos, edges, edges[1:])):
                    codes[:, part], distance = memo.nearest(points[:, low:high])
                    error += distance
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array([row.tobytes().hex() for row in codes], pa.string()), "error": pa.array(error, pa.int64()),
            })

    types = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.mapInArrow(coded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace each of ``parts`` consecutive parts of every vector by the number of its nearest codebook entry.

    Components are multiplied by ``scale`` and rounded down. A codebook begins as that part of the vectors with
    the ``entries`` smallest vec_ids and is refined ``rounds`` times; entries that no part is nearest to stay as they are.

    Returns the codes and the codebooks (for each part, a row per entry). Codes have one row per vector: vec_id, label, code
    (two hex digits a part), error (the squared distances to the entries, summed) and label_error (the error of all vectors
    with the same label, nulls being one label).

    Vectors that are null, empty or hold a null or non-finite component are left out, and so are those too large for
    exact distances (see ``largest_component``) and those whose length isn't the commonest. Where the length isn't a multiple of
    ``parts``, the first parts are one longer; vectors shorter than ``parts`` have a part for each component. Repeated
    rows count each time. With fewer than ``entries`` vectors, codebooks have one entry for each. An empty table gives an
    empty table and empty codebooks; other columns are ignored.
    """
    rows = materialize(scaled_vectors(vectors, scale), "scaled-vectors")
    length = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else parts
    rows = rows.filter(F.col("size") == size)
    first = rows.orderBy("vec_id", "components").limit(entries).select("components").collect()
    start = np.array([np.frombuffer(r["components"], np.int64) for r in first], np.int64).reshape(len(first), size)
    edges = np.concatenate([[0], np.cumsum([len(p) for p in np.array_split(np.arange(size), min(parts, size))])])
    codebooks = [start[:, low:high] for low, high in zip(edges, edges[1:])]
    for _ in range(rounds if first else 0):
        codebooks = refined(rows, codebooks, edges)

    codes = materialize(encoded(rows, codebooks, edges), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    codes = codes.join(small_side(by_label), F.col("label").eqNullSafe(F.col("same_label")), "left").drop("same_label")
    return codes, codebooks
