"""Per-document counts over whole texts: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.byte_text import mix, span_hashes, text_slices, word_spans

SYMBOLS = b"#*$%&|<>"
#: Length in words of the phrases whose repeats are counted.
PHRASE = 5
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_chars", "n_upper", "n_digits", "n_marks", "n_letters", "n_distinct_words",
]
#: Byte values of each plain count. Every character has one byte that isn't a continuation byte.
CLASSES = {
    "n_symbols": [*SYMBOLS],
    "n_chars": [b for b in range(256) if b & 0xC0 != 0x80],
    "n_upper": [*range(ord("A"), ord("Z") + 1)],
    "n_digits": [*range(ord("0"), ord("9") + 1)],
    "n_marks": [*b"!?.,;:\"'"],
    "n_letters": [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC3, 0xF5)],
}


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive entries of ``first``."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[first])


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of the keys, and whether each one in it equals the one before."""
    order = np.argsort(keys, kind="stable")
    return order, np.concatenate([[False], keys[order[1:]] == keys[order[:-1]]])[: len(keys)]


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS for each of the texts that ``offsets`` cuts ``data`` into."""
    n = len(offsets) - 1
    out = {}
    for name, values in CLASSES.items():
        table = np.zeros(256, bool)
        table[values] = True
        out[name] = _sums(table[data], offsets)

    starts, ends, first = word_spans(data, offsets)
    text_of = np.repeat(np.arange(n), np.diff(first))
    own = mix((np.arange(n) + 1).astype(np.uint64))  # keys of different texts differ
    words = span_hashes(data, starts, ends)
    out["n_words"] = np.diff(first)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(characters[ends] - characters[starts])])
    out["word_chars"] = np.diff(in_words[first])
    order, again = _in_order(words + own[text_of])
    out["n_distinct_words"] = np.bincount(text_of[order[~again]], minlength=n)

    phrases = np.zeros(max(0, len(words) - PHRASE + 1), np.uint64)
    for k in range(PHRASE if len(phrases) else 0):
        phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(phrases)]
    whole = text_of[: len(phrases)] == text_of[PHRASE - 1 :] if len(phrases) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    order, again = _in_order(mix(phrases[at]) + own[text_of[at]])
    twice = again | np.concatenate([again[1:], [False]])[: len(again)]
    edges = np.zeros(len(words) + PHRASE + 1, np.int64)
    np.add.at(edges, at[order[twice]], 1)
    np.add.at(edges, at[order[twice]] + PHRASE, -1)
    out["n_repeat_words"] = _sums(np.cumsum(edges)[: len(words)] > 0, first)

    # Only lines with a word count, so the empty line after a final newline needs no care.
    newlines = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], newlines + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    next_newline = np.concatenate([newlines, [len(data)]])[np.searchsorted(newlines, line_starts)]
    line_ends = np.minimum(next_newline, offsets[line_text + 1])
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[has_word], line_ends[has_word], line_text[has_word]
    lines = span_hashes(data, line_starts, line_ends)
    order, again = _in_order(lines + own[line_text])
    out["n_dup_lines"] = np.bincount(line_text[order[again]], minlength=n)
    out["n_lines"] = _sums(data == 10, offsets) + 1
    return out


def text_statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """doc_id and COUNTS (long) for each row of ``documents``, with the columns named in ``keep``.

    A null text counts as an empty one: one line, everything else 0. White space is the ASCII kind.
    """
    names = ["doc_id", *keep]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(names))
            for first, offsets, data in text_slices(texts):
                counts = count_texts(data, offsets)
                rest = [batch.column(i).slice(first, len(offsets) - 1) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [*rest, *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], [*names, *COUNTS]
                )

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema]
    return documents.select(*names, F.col("text").alias("__text")).mapInArrow(
        count, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)])
    )
