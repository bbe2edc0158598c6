"""Filter interactions against applying every order to every document."""

import random
from collections import Counter
from itertools import permutations

from llm.plain import ODD_TEXTS, WORD, documents

from agrilens.llm import filter_audit

NAMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text, copied, min_words):
    words = WORD.findall(text)
    tests = {
        "A": len(words) < min_words,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": copied,
    }
    return {name for name, fails in tests.items() if fails}


def plainly(rows, labels, min_words=5):
    """rows: (doc_id, text, part); labels: doc_id to (quality, toxic)."""
    first, out = {}, Counter()
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    kinds = [(part or "", failed_filters(text or "", first[text or ""] < i, min_words), labels.get(i, (0, 0))) for i, text, part in rows]
    shares = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, failed, marks in kinds:
            gone = False
            for step, name in enumerate(order, 1):
                key, fails = (part, order, step), name in failed
                out[key, "kept"] += not fails and not gone
                out[key, "removed"] += fails and not gone
                out[key, "redundant"] += fails and gone
                out[key, "unique_fails"] += failed == {name}
                out[key, "good_lost"] += fails and not gone and marks[0] == 1
                out[key, "toxic_lost"] += fails and not gone and marks[1] == 1
                shares[part, name] += fails and not gone
                gone |= fails
    keys = {key for key, _ in out}
    return {(p, o, s): (*(out[(p, o, s), n] for n in NAMES), shares[p, o[s - 1]]) for p, o, s in keys}


def test_every_order_matches_applying_the_filters_one_by_one(spark):
    rng = random.Random(5)
    words = ["a", "b", "Ab", "ABCD", "é", "é%", "日本", "x" * 9, "x" * 33, "x" * 32 + "y", "y" * 40, "#1"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words[: rng.choice([3, 12])], k=rng.randint(0, 14))) for _ in range(120)]
    texts += rng.choices(texts, k=60)
    rows = [(i, t, rng.choice([None, "", "en", "pt"])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)}
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(table.repartition(3), marks, min_words=5)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()} == plainly(rows, labels)


def test_no_documents_and_documents_without_id(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty = documents(spark, []).withColumnRenamed("key", "lang")
    assert filter_audit.filter_interactions(empty, marks).count() == 0
    nameless = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en")], "doc_id long, text string, lang string")
    last = filter_audit.filter_interactions(nameless, marks, min_words=1).where("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed) == (3, 0)
