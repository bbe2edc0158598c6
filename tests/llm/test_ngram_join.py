"""Similar documents against a comparison of all pairs of shingle sets."""

from collections import Counter

import pytest
from llm.plain import LOWER, ODD_TEXTS, WORD, documents, groups, noisy_copies

from agrilens.llm import ngram_join


def plainly(texts, n, percent):
    sets, holders = [], {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        grams = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} - {()}
        sets.append(grams)
        for g in grams:
            holders.setdefault(g, []).append(i)
    links = [
        (i, j)
        for i, grams in enumerate(sets)
        for j, shared in Counter(j for g in grams for j in holders[g]).items()
        if j > i and 100 * shared >= percent * (len(grams) + len(sets[j]) - shared)
    ]
    found = groups(range(len(texts)), links)
    return [(i, len(s), found[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("n, percent, block", [(4, 85, 1_000_000), (5, 80, 4000)])
def test_groups_match_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    texts = ODD_TEXTS + noisy_copies(percent, 1500, (3, 5, 9, 20, 40, 150))
    got = ngram_join.similar_documents(documents(spark, texts).repartition(5), n, percent)
    assert sorted(map(tuple, got.collect())) == plainly(texts, n, percent)


def test_empty_table(spark):
    assert ngram_join.similar_documents(documents(spark, [])).count() == 0


def test_common_signatures_spread_over_tasks(spark):
    rows = [(i, [1, i % 3 + 10] if i < 3000 else [i + 100_000]) for i in range(4000)] + [(-5, [12, 10**12]), (7000, [10**12]), (7001, [])]
    table = spark.createDataFrame(rows, "doc_id long, signatures array<long>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        links = [tuple(r) for r in ngram_join.tie_by_signature(table).collect()]
    finally:
        spark.conf.set(coalesce, before)
    ids = {i for i, _ in rows}
    found = groups(ids | {n for link in links for n in link}, links)
    together = {found[i] for i in [*range(3000), -5, 7000]}
    alone = [found[i] for i in [*range(3000, 4000), 7001]]
    assert len(together) == 1 and len(set(alone)) == len(alone) and not together & set(alone)
    assert max(Counter(b for _, b in links).values()) < 3000


def test_parts_outnumber_differences():
    for percent in (80, 85):
        largest, differing = ngram_join.size_classes(percent)
        for size in range(1, 400):
            top = size * 100 // percent
            most = (size + top) * (100 - percent) // (100 + percent)
            assert differing[int((largest < size).sum())] >= most


def test_chance_phrases_do_not_tie_large_blocks(spark):
    # Made-up texts: each shares a phrase of six words with the next one, and every tenth has a near copy.
    own = [[f"w{i}x{k}" for k in range(60)] for i in range(300)]
    texts = [" ".join(own[i] + own[(i + 1) % 300][:6]) for i in range(300)]
    texts += [texts[i] + " more" for i in range(0, 300, 10)]
    sets = ngram_join.rarest_shared(documents(spark, texts), 5, 80).collect()
    tied = {r["doc_id"]: set(r["signatures"]) for r in sets if r["signatures"]}
    assert set(tied) == {*range(0, 300, 10), *range(300, 330)}
    assert all(tied[i * 10] & tied[300 + i] for i in range(30))
