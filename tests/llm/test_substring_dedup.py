"""Repeated byte strings against a dictionary of all of them."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from llm.plain import ODD_TEXTS, documents

from agrilens.llm import substring_dedup


def plainly(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for k in range(len(d) - length + 1):
            seen[d[k : k + length]] = seen.get(d[k : k + length], 0) + 1
    out = []
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans, at = [], 0
        for g, run in groupby(gone):
            n = len([*run])
            spans += [(at, n)] * g
            at += n
        out.append((i, len(d), bytes(b for b, g in zip(d, gone) if not g), spans))
    return out


def collected(table):
    return sorted((r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in table.collect())


@pytest.mark.parametrize("block, bucket", [(8 << 20, 4 << 20), (9000, 3000)])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(substring_dedup, "BUCKET_SIZE", bucket)
    rng = random.Random(2)
    passages = ["".join(rng.choices("abé ", k=rng.choice([20, 45, 60, 120]))) for _ in range(50)]
    own = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(0, 60)))
    texts = ODD_TEXTS + [
        "".join(rng.choice(passages)[rng.choice([0, 0, 3]) :] if rng.random() < 0.5 else own() for _ in range(rng.randint(0, 6)))
        for _ in range(600)
    ]
    texts += texts[20:24]
    got = substring_dedup.remove_repeated_strings(documents(spark, texts).repartition(4), 50)
    assert collected(got) == plainly(texts, 50)


def test_strings_with_one_equal_fingerprint_are_told_apart():
    """A first fingerprint of three values only: the second one has to tell the strings apart."""
    block = substring_dedup.TextBlock(pa.array(["abcd" * 20 + "x", "y" + "abcd" * 20, "z" * 60]), 50)
    suffixes = block.suffixes([np.arange(len(data) - 49) for _, data in block.slices])
    strings = [bytes(data[k : k + 50]) for _, data in block.slices for k in range(len(data) - 49)]
    suffixes["first"] %= np.uint64(3)
    assert substring_dedup.with_equals(suffixes).tolist() == [strings.count(s) > 1 for s in strings]


def test_whole_characters_and_empty_table(spark):
    # The shared string begins inside the first character: é and è differ in their second byte only.
    texts = ["1é" + "x" * 60, "2ĩ" + "x" * 60]
    table = substring_dedup.remove_repeated_strings(documents(spark, texts), 50, whole_characters=True)
    assert {bytes(r.kept) for r in table.collect()} == {b"1", b"2"}
    assert substring_dedup.remove_repeated_strings(documents(spark, [])).count() == 0


def test_every_two_positions_meet_on_the_cover():
    for most in (13, 50, 73, 200, 500):
        period, cover = substring_dedup.difference_cover(most)
        assert period <= most
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
