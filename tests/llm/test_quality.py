"""Quality scores on documents whose quality is plain to see, and rules per language and source."""

import random

import numpy as np
from llm.plain import ODD_TEXTS, documents
from pyspark.sql import functions as F

from agrilens.llm.quality_classifier import isotonic, score_quality
from agrilens.llm.quality_rules import apply_quality_rules


def prose(rng: random.Random, mark: str = "") -> str:
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) + mark for _ in range(rng.randint(30, 200))]
    return " ".join(words) + "."


def test_unseen_documents_are_scored_right(spark):
    rng = random.Random(3)
    texts = [prose(rng, "$%&" * (i % 4 == 0)) for i in range(800)] + ODD_TEXTS
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(800)] + [(1, None), (-5, 1)], "doc_id long, quality int")
    got = score_quality(documents(spark, texts), labels, F.col("doc_id") % 3 != 1)
    scores = dict(got.select("doc_id", "score").collect())
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    unseen = [i for i in range(800) if i % 3 == 1]
    assert np.mean([(scores[i] >= 0.5) == (i % 4 != 0) for i in unseen]) > 0.97


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(documents(spark, ODD_TEXTS), labels).collect()} == {0.5}
    assert score_quality(documents(spark, []), labels).count() == 0


def test_isotonic_is_the_nearest_rising_sequence():
    assert isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [1.0, 2.25, 2.25, 4.0]


def test_thresholds_follow_each_group(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng), "en", "web") for i in range(200)]
    rows += [(200 + i, prose(rng, "#"), "en", "code") for i in range(200)]  # symbols are normal here
    rows += [(400, prose(rng, "#"), "en", "web"), (401, "one two", "en", "web"), (402, None, None, None), (403, "a b c d e " * 9, "en", "web")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in apply_quality_rules(table).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i].kept for i in range(400)]) > 0.98
    assert not got[400].kept and not got[400].base_failed and got[400].failed_measures == ["symbols_per_char"]
    assert all(got[i].base_failed and not got[i].kept for i in (401, 402, 403))
    assert apply_quality_rules(table.limit(0)).count() == 0
