"""Languages of unseen texts, on invented languages that differ in their syllables."""

import random

from llm.plain import ODD_TEXTS, documents

from agrilens.llm.language_id import identify_languages, language_samples

SYLLABLES = {"aa": "ka lo mi ren tuv", "bb": "ost er und ich bek", "cc": "zh qi xu an wei"}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_unseen_texts(spark):
    rng = random.Random(6)
    known = [(i, sentence(rng, lang, 80), lang) for i, lang in enumerate([*SYLLABLES] * 40)] + [(900, None, "aa"), (901, "x", None)]
    samples = language_samples(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert sorted(samples) == sorted(SYLLABLES)
    langs = [*SYLLABLES] * 30
    texts = [sentence(rng, lang, rng.choice([12, 60, 4000])).upper() for lang in langs]
    got = {r.doc_id: r for r in identify_languages(documents(spark, texts + ODD_TEXTS), samples).collect()}
    assert [got[i].lang_pred for i in range(len(langs))] == langs
    for i, text in enumerate(ODD_TEXTS, len(langs)):
        assert 0 <= got[i].score <= 1
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_without_samples_or_documents(spark):
    assert {r.lang_pred for r in identify_languages(documents(spark, ["abc"]), {}).collect()} == {"und"}
    assert identify_languages(documents(spark, []), {"aa": b"x"}).count() == 0
    assert language_samples(spark.createDataFrame([], "doc_id long, text string, lang string")) == {}
