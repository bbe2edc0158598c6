"""Token ids against the tokenizers library, round trips, and packing within capacities."""

import math
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from llm.plain import ODD_TEXTS, documents
from tokenizers import Tokenizer

from agrilens.llm import byte_pairs
from agrilens.llm.packing import Capacities, best_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def made_up_texts():
    rng = random.Random(3)
    special = ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "  a", " a  b ", "a\n b", "it's  don't 'll", "12 345٣٤ ²½"]
    return ODD_TEXTS + special + ["".join(rng.choices("ab é\n\t  's1<|\xa0\x1cß.,日", k=rng.randint(0, 80))) for _ in range(800)]


def test_ids_match_the_library(spark, library, vocabulary):
    texts = made_up_texts()
    got = {r.doc_id: r for r in byte_pairs.encode_documents(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encode_documents(documents(spark, []), vocabulary).count() == 0


def test_one_word_and_many_words_merge_alike(vocabulary):
    encoder = byte_pairs.BytePairEncoder(byte_pairs.BytePairVocabulary(vocabulary))
    words = [b"unbelievable", b"aaaaaaaaaaaaa", b"thethethe", b"xq"]
    together = encoder._merge_together(words, 16)
    for word, ids in zip(words, together):
        start = encoder.vocabulary.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        alone = byte_pairs.merge_by_tree(start, encoder._ranks, encoder.vocabulary.merged)
        assert np.frombuffer(ids, "<u4").tolist() == alone


def test_pieces_lie_gapless_in_sequences(spark, library, vocabulary):
    texts = made_up_texts() + ["word " * 2000]
    rows = pack_documents(documents(spark, texts), vocabulary, Capacities(tokens=256), keep_ids=True).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        piece = np.frombuffer(r.ids, "<u4")
        assert r.start == len(found.setdefault(r.doc_id, [])) and len(piece) == r.length <= 256
        assert r.ids_crc32 == zlib.crc32(r.ids) and (r.piece == 0 or r.length == 256)
        found[r.doc_id] += piece.tolist()
    assert found == ids
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        assert [r.offset for r in held] == [0, *accumulate(r.length for r in held)][:-1]
        assert sum(r.length for r in held) <= 256
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / 256) + 1
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_every_capacity_holds():
    lengths = np.array([60, 50, 40, 30, 20, 10, 5, 5, 5, 5])
    limits = Capacities(tokens=100, documents=3, attention=5000)
    sequence, offset = best_fit(lengths, limits)
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 5000
    with pytest.raises(ValueError):
        best_fit(np.array([90]), limits)
