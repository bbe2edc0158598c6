"""Slow, plain versions of what the corpus operators compute, and texts that tests share."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Made up for the tests: null, empty and blank texts, odd spaces, characters of several bytes.
ODD_TEXTS = [None, "", " ", "\n", "\n\n\t", "a", "A", "a b", "é", "日本語 テスト", "a\x1cb\x85c\xa0d", "x" * 3000, "ab " * 900, "👍🏽 ok"]


def groups(items: Iterable, links: Iterable[tuple]) -> dict:
    """The smallest item that each item reaches by links."""
    above = {i: i for i in items}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {i: top(i) for i in above}


def noisy_copies(seed: int, n: int, sizes: tuple[int, ...]) -> list[str]:
    """Random texts with copies that differ in some words, and a phrase that many of them share."""
    rng = random.Random(seed)
    words = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    phrase = rng.choices(words, k=12)
    out: list[str] = []
    while len(out) < n:
        base = rng.choices(words, k=rng.choice(sizes))
        if rng.random() < 0.4:
            base[len(base) // 2 : len(base) // 2] = phrase
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out[:n]


def documents(spark, texts: list[str | None], first: int = 0):
    """doc_id and text, with other columns whose names operators use for their own."""
    rows = [(first + i, t, "x", 1.5, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score double, key string")
