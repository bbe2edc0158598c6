"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

Texts are cut into words by the vocabulary's split pattern. Inside a word, the pair of neighbours
with the lowest merge rank is joined, leftmost first, until no pair has a rank. A segment tree over
the ranks of adjacent pairs finds that pair at its root, and each merge changes three leaves, so a
word of n bytes takes n log n steps. Many words advance together, one merge each per numpy pass;
every distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before white space or the end doesn't open a word; all other spaces do.
LOOSE_SPACE = re.compile(r" (?=\s|$)")
WORD_SPACE = re.compile(r" (?=\S)")
#: Words and spaced chunks remembered between texts; both are forgotten beyond this many.
REMEMBERED = 400_000
#: Words that advance together, by the width of their tree.
TOGETHER = 1 << 20
#: The widest tree for words that advance together; longer words go one by one.
WIDEST = 64
#: Documents whose new words are encoded together.
DOCUMENTS_TOGETHER = 1000
NO_RANK = np.int64(1) << 50


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_by_tree(symbols: list[int], ranks: dict[tuple[int, int], int], merged: np.ndarray) -> list[int]:
    """Encode one word of any length: the segment tree in plain Python."""
    n = len(symbols)
    width = 1 << (n - 1).bit_length()
    none = (len(merged), 0)

    def leaf(i: int, j: int) -> tuple[int, int]:
        rank = ranks.get((symbols[i], symbols[j])) if 0 <= i and j < n else None
        return none if rank is None else (rank, i)

    tree = [none] * (2 * width)
    tree[width : width + n] = [leaf(i, i + 1) for i in range(n)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = [*range(1, n + 1)], [*range(-1, n)]
    while tree[1] != none:
        rank, i = tree[1]
        j = after[i]
        k = after[i] = after[j]
        before[k] = i
        symbols[i], symbols[j] = int(merged[rank]), -1
        for at, value in ((j, none), (i, leaf(i, k)), (before[i], leaf(before[i], i))):
            if at >= 0:
                node = width + at
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return [s for s in symbols if s >= 0]


class BytePairVocabulary:
    """Tokens, merges and special tokens of a byte-level vocabulary; can be sent to tasks."""

    def __init__(self, description: str):
        """``description`` is the content of a tokenizer's JSON file."""
        spec = json.loads(description)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.token_bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in vocabulary.items()}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.pair_ids = np.array([(vocabulary[a], vocabulary[b]) for a, b in pairs], np.int64).reshape(-1, 2)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())


class BytePairEncoder:
    """Encodes and decodes texts; remembers the words it has met."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.vocabulary = vocabulary
        keys = vocabulary.pair_ids[:, 0] << 32 | vocabulary.pair_ids[:, 1]
        self._rank_of_key = np.argsort(keys, kind="stable")
        self._keys = np.concatenate([keys[self._rank_of_key], [np.iinfo(np.int64).max]])
        self._special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._words: dict[str, bytes] = {}
        self._spaced: dict[str, bytes] = {}

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {(a, b): i for i, (a, b) in reversed([*enumerate(self.vocabulary.pair_ids.tolist())])}

    def _pair_leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """A leaf is rank * width + position, so that the least one is the leftmost of the lowest rank."""
        key = left << 32 | right
        found = np.searchsorted(self._keys, key)
        known = (self._keys[found] == key) & (left >= 0) & (right >= 0)
        rank = self._rank_of_key[np.where(known, found, 0)] if len(self._rank_of_key) else found
        return np.where(known, rank * width + at, NO_RANK)

    def _merge_together(self, words: list[bytes], width: int) -> list[bytes]:
        """Encode words of 2 to ``width`` bytes, one merge in each word per pass."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        place = np.arange(width)
        inside = place < lengths[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :-1][inside] = self.vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.tile(place + 1, (n, 1)), lengths[:, None])
        after[after == lengths[:, None]] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.empty((n, 2 * width), np.int64)
        tree[:, width:] = self._pair_leaves(symbols[:, :-1], symbols[:, 1:], place, width)
        half = width
        while half > 1:
            tree[:, half // 2 : half] = np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2])
            half //= 2
        rows = np.flatnonzero(tree[:, 1] < NO_RANK)
        while len(rows):
            rank, i = np.divmod(tree[rows, 1], width)
            j = after[rows, i]
            k = after[rows, j]
            p = before[rows, i]
            after[rows, i] = k
            before[rows, k] = i
            symbols[rows, i] = joined = self.vocabulary.merged[rank]
            symbols[rows, j] = -1
            tree[rows, width + j] = NO_RANK
            tree[rows, width + i] = self._pair_leaves(joined, symbols[rows, k], i, width)
            has = p >= 0
            tree[rows[has], width + p[has]] = self._pair_leaves(symbols[rows[has], p[has]], joined[has], p[has], width)
            nodes = [width + j, width + i, width + np.maximum(p, 0)]
            for _ in range(width.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NO_RANK]
        left = symbols >= 0
        ids = symbols[left].astype("<u4").tobytes()
        ends = np.cumsum(left.sum(axis=1) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn_words(self, words: Iterable[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(max(2, 1 << (len(word.encode()) - 1).bit_length()), []).append(word)
        for width, group in by_width.items():
            if width > WIDEST:
                for word in group:
                    ids = self.vocabulary.byte_ids[np.frombuffer(word.encode(), np.uint8)].tolist()
                    self._words[word] = np.array(merge_by_tree(ids, self._ranks, self.vocabulary.merged), "<u4").tobytes()
                continue
            for first in range(0, len(group), TOGETHER // width):
                some = group[first : first + TOGETHER // width]
                self._words.update(zip(some, self._merge_together([w.encode() for w in some], width)))

    def _learn(self, heads: set[str], spaced: set[str]) -> dict[str, bytes]:
        """Encode unknown chunks; returns those that start texts and remembers those after a space."""
        cut = {True: {c: WORD.findall(" " + c) for c in spaced}, False: {c: WORD.findall(c) for c in heads}}
        self._learn_words({w for chunks in cut.values() for words in chunks.values() for w in words} - self._words.keys())
        ids = self._words.__getitem__
        self._spaced.update((c, b"".join(map(ids, words))) for c, words in cut[True].items())
        return {c: b"".join(map(ids, words)) for c, words in cut[False].items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._special and any(map(self._special.search, texts)):
            return [self._encode_with_special(t) for t in texts]
        if len(self._words) > REMEMBERED or len(self._spaced) > REMEMBERED:
            self._words, self._spaced = {}, {}
        chunks = [WORD_SPACE.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        first = [c.pop(0) for c in chunks]
        heads = self._learn(set(first), set().union(*chunks) - self._spaced.keys())
        ids = self._spaced.__getitem__
        return [heads[head] + b"".join(map(ids, rest)) for head, rest in zip(first, chunks)]

    def _encode_with_special(self, text: str) -> bytes:
        """Special tokens are cut out first; what stands between them is encoded on its own."""
        special = self.vocabulary.special
        parts = [p for p in self._special.split(text) if p]
        plain = iter(self.encode([p for p in parts if p not in special]))
        return b"".join(special[p].to_bytes(4, "little") if p in special else next(plain) for p in parts)

    def decode(self, ids: bytes) -> str:
        tokens = map(self.vocabulary.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text and decode it again from its ids.

    ``vocabulary`` is the content of a byte-level tokenizer file. Returns doc_id, ids (little-endian
    unsigned 32-bit integers) and decoded, one row for each row of ``documents`` (doc_id, text;
    other columns are ignored). A null text is encoded as an empty one.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(sent.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first in range(0, len(texts), DOCUMENTS_TOGETHER):
                ids = encoder.encode(texts[first : first + DOCUMENTS_TOGETHER])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(ids)), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> BytePairEncoder:
    """One encoder per Python worker, so that the words met in earlier tasks stay known."""
    return BytePairEncoder(BytePairVocabulary(vocabulary))
