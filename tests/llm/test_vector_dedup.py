"""Near-duplicate vectors against all cosines, and connected components against a plain search."""

import random

import numpy as np
from llm.plain import groups

from agrilens.llm.components import connected_components
from agrilens.llm.vector_dedup import near_duplicate_vectors


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    links = [(a * 7919 % 1009, b * 7919 % 1009) for a, b in links]
    rng.shuffle(links)
    table = spark.createDataFrame(links + [(5, 5), (None, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(table).collect()))
    assert {i: found.get(i, i) for i in range(1009)} == groups(range(1009), links)
    assert connected_components(table.limit(0)).count() == 0


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [2.0, 0.0, 0.0]]
    vectors = odd + rng.normal(size=(1500, 3)).astype(np.float32).tolist() + [[1.0, 2.0, 3.0]] * 40
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>").selectExpr("*", "1 n", "2 block")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, 0.998, block=200).collect()}
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    filled = np.array([vectors[i] + [0.0] * (3 - len(vectors[i])) for i in usable])
    unit = filled / np.linalg.norm(filled, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.998
    np.fill_diagonal(near, False)
    found = groups(range(len(vectors)), [(usable[a], usable[b]) for a, b in zip(*np.nonzero(near))])
    counts = dict(zip(usable, near.sum(axis=1).tolist()))
    assert got == {i: (counts.get(i, 0), found[i]) for i in range(len(vectors))}
    assert near_duplicate_vectors(table.limit(0)).count() == 0
