"""Repeated passages against a dictionary of all runs of words."""

import random
from itertools import groupby

import pytest
from llm.plain import ODD_TEXTS, WORD, documents

from agrilens.llm import word_repeats


def plainly(rows, length):
    split = [(i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - length + 1):
            run = tuple(words[k : k + length])
            first[run] = min(i, first.get(run, i))
    out = []
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < i:
                gone[k : k + length] = [True] * length
        spans, at = [], 0
        for g, run in groupby(gone):
            n = len([*run])
            spans += [(at, n)] * g
            at += n
        out.append((i, len(words), " ".join(w for w, g in zip(words, gone) if not g), spans))
    return sorted(out)


@pytest.mark.parametrize("length, block", [(13, 32 << 20), (5, 2000), (2, 32 << 20), (1, 5000)])
def test_removed_words_match_a_plain_search(spark, monkeypatch, length, block):
    monkeypatch.setattr(word_repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(word_repeats, "BUCKET_SIZE", 300)
    rng = random.Random(4)
    passages = [rng.choices(["a", "b", "é", "D"], k=rng.choice([6, 13, 14, 30])) for _ in range(40)]
    own = lambda: [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 9))]
    texts = ODD_TEXTS + ["a " * 40] + [
        rng.choice([" ", "\n", " \t "]).join(w for _ in range(rng.randint(0, 6)) for w in rng.choice([rng.choice(passages), own()]))
        for _ in range(500)
    ]
    texts += texts[20:60] + [texts[30] + " more"]
    got = word_repeats.remove_repeated_passages(documents(spark, texts).repartition(4), length)
    found = sorted((r.doc_id, r.n_words, r.kept, [tuple(s) for s in r.spans]) for r in got.collect())
    assert found == plainly([*enumerate(texts)], length)


def test_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (4, text), (4, text), (4, text + " end"), (7, text + " end"), (9, text)]
    got = word_repeats.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, sum(s.length for s in r.spans)) for r in got.collect()) == [
        (0, 20, 0), (4, 20, 0), (4, 20, 0), (4, 21, 0), (7, 21, 21), (9, 20, 20)]
    assert word_repeats.remove_repeated_passages(documents(spark, [])).count() == 0
