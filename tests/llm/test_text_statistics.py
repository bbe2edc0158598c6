"""Counts over whole texts against a loop over characters, words and lines."""

import random

import pyarrow as pa
from llm.plain import ODD_TEXTS, WORD, documents

from agrilens.llm.byte_text import text_slices
from agrilens.llm.text_statistics import COUNTS, count_texts, text_statistics


def counted(text: str) -> dict[str, int]:
    words, lines = WORD.findall(text), text.split("\n")
    with_words = [line for line in lines if WORD.search(line)]
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, p in enumerate(phrases) if phrases.count(p) > 1 for k in range(5)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(with_words) - len(set(with_words)), "n_repeat_words": len(again), "n_lines": len(lines),
        "n_chars": len(text), "n_distinct_words": len(set(words)),
    }


def test_counts_match_a_plain_loop():
    rng = random.Random(1)
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000]
    texts += ["".join(rng.choices("ab é\n#\t ", k=rng.randint(0, 60))) for _ in range(1500)]
    seen = 0
    for first, offsets, data in text_slices(pa.array(texts), slice_bytes=500):
        counts = count_texts(data, offsets)
        for k in range(len(offsets) - 1):
            expected = counted(texts[first + k] or "")
            assert {c: counts[c][k] for c in expected} == expected
            seen += 1
    assert seen == len(texts)


def test_every_row_is_counted_once(spark):
    table = text_statistics(documents(spark, ODD_TEXTS), "key")
    assert table.columns == ["doc_id", "key", *COUNTS]
    assert table.count() == len(ODD_TEXTS)
    assert text_statistics(documents(spark, [])).count() == 0
