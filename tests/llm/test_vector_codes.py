"""Vector codes against comparing every part with every entry."""

import math
import random
from collections import Counter

import pytest

from agrilens.llm import vector_codes


def plainly(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(x * scale) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    codes, errors, books = {i: "" for i, *_ in kept}, Counter(), []
    for p in range(parts):
        points = [v[p * width : (p + 1) * width] for _, v, _ in kept]
        book = points[:entries]

        def nearest(point):
            return min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            groups = {}
            for point in points:
                groups.setdefault(nearest(point)[1], []).append(point)
            book = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
        for (i, *_), point in zip(kept, points):
            distance, entry = nearest(point)
            codes[i] += f"{entry:02x}"
            errors[i] += distance
        books.append(book)
    by_label = Counter()
    for i, _, label in kept:
        by_label[label] += errors[i]
    return {i: (codes[i], errors[i], by_label[label]) for i, _, label in kept}, books


@pytest.mark.parametrize("side, cells", [(vector_codes.CELL_SIDE, 1 << 19), (8, 5)])
def test_codes_match_comparing_all_entries(spark, monkeypatch, side, cells):
    monkeypatch.setattr(vector_codes.CellMemo.__init__, "__defaults__", (side,))
    monkeypatch.setattr(vector_codes, "MAX_CELLS", cells)
    rng = random.Random(3)
    rows = [(i * 3, [rng.choice([0.0, 0.25, -0.5, rng.gauss(0, 0.2)]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(200)]
    rows += [(1000 + i, rows[i][1], 2) for i in range(20)]
    broken = [None, [], [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [-math.inf] * 8]
    rows += [(-1 - i, v, 1) for i, v in enumerate(broken)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, label int, code string, size string")
    codes, books = vector_codes.compress_vectors(table.repartition(3), parts=4, entries=6, rounds=3, scale=64)
    expected, expected_books = plainly(rows, 4, 6, 3, 64)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in codes.collect()} == expected
    assert [book.tolist() for book in books] == expected_books


def test_few_short_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5, 1.0, 2.0], None), (2, [1.0], None)] * 2, schema))
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} <= {(1, "000000", 0), (2, "00", 0)}
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and all(len(book) == 0 for book in books)
