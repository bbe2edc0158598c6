"""How filters on texts overlap: what each one removes wherever it stands in the order of all of them.

Texts are measured by a table-driven transducer over their UTF-8 bytes. A byte's class and the state
before it (inside or outside a word) give the next state and what the byte counts as: start or end
of a word, capital, first byte of a code point, symbol. The next state depends on the class alone, so
numpy takes all bytes of a slice at once. The word spans go into a hash table whose hits are verified byte by byte,
which counts the different words of each text exactly.

Every document then is one of few kinds: the set of filters it fails, its part of the corpus and its
labels. Orders of filters are compared on the counts of these kinds, never on documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.byte_text import SPACES, mix, span_hashes, text_slices

#: Symbols that clean prose has no use for.
SYMBOLS = "#$%&*|"

# Byte classes, states, and what a byte counts as.
OTHER, BLANK, CAPITAL, SYMBOL, TRAILING = range(5)
OUTSIDE, INSIDE = 0, 1
STARTS_WORD, ENDS_WORD, IS_CAPITAL, IS_CODE_POINT, IS_SYMBOL = 1, 2, 4, 8, 16


def byte_classes(symbols: str = SYMBOLS) -> np.ndarray:
    classes = np.full(256, OTHER, np.uint8)
    classes[SPACES] = BLANK
    classes[ord("A") : ord("Z") + 1] = CAPITAL
    classes[[*symbols.encode()]] = SYMBOL
    classes[0x80:0xC0] = TRAILING  # second and later bytes of a UTF-8 code point
    return classes


#: The state after a byte of each class.
NEXT_STATE = np.array([INSIDE, OUTSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
#: By the state before a byte and its class.
OUTPUT = np.array([
    [STARTS_WORD | IS_CODE_POINT, IS_CODE_POINT, STARTS_WORD | IS_CODE_POINT | IS_CAPITAL,
     STARTS_WORD | IS_CODE_POINT | IS_SYMBOL, STARTS_WORD],
    [IS_CODE_POINT, ENDS_WORD | IS_CODE_POINT, IS_CODE_POINT | IS_CAPITAL, IS_CODE_POINT | IS_SYMBOL, 0],
], np.uint8)

#: Words up to this many bytes are compared eight bytes at a time, longer ones (which are rare) one by one.
SHORT_WORD = 32


def equal_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether span ``a[i]`` has the same bytes as span ``b[i]``. ``data`` has eight bytes to spare at its end."""
    equal = lengths[a] == lengths[b]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    for done in range(0, SHORT_WORD, 8):
        open_ = np.flatnonzero(equal & (lengths[a] > done))
        if not len(open_):
            return equal
        x, y = a[open_], b[open_]
        beyond = np.uint64(8) * np.maximum(0, 8 - (lengths[x] - done)).astype(np.uint64)
        equal[open_] = ((eights[starts[x] + done] ^ eights[starts[y] + done]) << beyond) == 0
    for i in np.flatnonzero(equal & (lengths[a] > SHORT_WORD)):
        x, y, n = starts[a[i]], starts[b[i]], lengths[a[i]]
        equal[i] = np.array_equal(data[x : x + n], data[y : y + n])
    return equal


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """How many different spans each owner has, counted by a hash table with open addressing.

    All spans look at their slot together. An empty slot takes one of them; a span with the same owner and bytes
    as the one in its slot is a repeat; all others move on to the next slot. Equal spans begin at
    the same slot and so stay together.
    """
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    lengths = ends - starts
    slots = 1 << int(2 * len(starts) + 1).bit_length()
    slot = mix(span_hashes(data, starts, ends) + mix(owner.astype(np.uint64) + np.uint64(1))) & np.uint64(slots - 1)
    slot = slot.astype(np.int64)
    table = np.full(slots, -1, np.int64)
    first = np.zeros(len(starts), bool)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slot[waiting]
        empty = table[at] < 0
        table[at[empty]] = waiting[empty]
        held = table[at]
        first[waiting[held == waiting]] = True
        other = held != waiting
        waiting, held = waiting[other], held[other]
        repeat = owner[held] == owner[waiting]
        repeat[repeat] = equal_spans(data, starts, lengths, held[repeat], waiting[repeat])
        waiting = waiting[~repeat]
        slot[waiting] = (slot[waiting] + 1) & (slots - 1)
    return np.bincount(owner[first], minlength=owners)


def measure(texts: pa.Array, classes: np.ndarray) -> dict[str, np.ndarray]:
    """Words, different words, capitals, code points and symbols of each text."""
    counts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in COUNTS}
    for _, offsets, data in text_slices(texts):
        kinds = classes[data]
        state = np.concatenate([[np.uint8(OUTSIDE)], NEXT_STATE[kinds]])
        last = state[offsets[1:]] == INSIDE
        last &= np.diff(offsets) > 0
        before = state[:-1]
        before[offsets[:-1][np.diff(offsets) > 0]] = OUTSIDE  # each text begins outside a word
        output = OUTPUT[before, kinds]

        def places(kind: int) -> np.ndarray:
            return np.flatnonzero(output & kind)

        def per_text(at: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(at, offsets))

        starts = places(STARTS_WORD)
        ends = np.sort(np.concatenate([places(ENDS_WORD), offsets[1:][last]]), kind="stable")
        words = per_text(starts)
        owner = np.repeat(np.arange(len(words)), words)
        counts["n_words"].append(words)
        counts["n_distinct"].append(distinct_spans(data, starts, ends, owner, len(words)))
        counts["n_capitals"].append(per_text(places(IS_CAPITAL)))
        counts["n_code_points"].append(per_text(places(IS_CODE_POINT)))
        counts["n_symbols"].append(per_text(places(IS_SYMBOL)))
    return {name: np.concatenate(parts) for name, parts in counts.items()}


COUNTS = ("n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols")


def text_measures(documents: DataFrame, part: str, symbols: str = SYMBOLS) -> DataFrame:
    """doc_id, part and the counts of every text, with 128 bits of its digest in text_a and text_b."""
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text"))
    classes = byte_classes(symbols)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            digests = b"".join(hashlib.blake2b(t.as_buffer(), digest_size=16).digest() for t in texts)
            keys = np.frombuffer(digests, np.int64).reshape(-1, 2)
            counts = measure(texts, classes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"),
                **{name: pa.array(counts[name], pa.int64()) for name in COUNTS},
                "text_a": pa.array(keys[:, 0]), "text_b": pa.array(keys[:, 1]),
            })

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part string, "
    return rows.mapInArrow(measured, schema + ", ".join(f"{c} long" for c in (*COUNTS, "text_a", "text_b")))


def later_copies(measured: DataFrame) -> DataFrame:
    """``measured`` with ``copied``: whether a smaller doc_id has the same text.

    A hash aggregate finds the first document of each text. The answer comes back by doc_id, so a text
    with very many copies is never gathered in one task.
    """
    keys = ["doc_id", "text_a", "text_b"]
    first = measured.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("doc_id")).select(*keys, F.lit(True).alias("first"))
    return measured.join(first, keys, "left").withColumn("copied", F.col("first").isNull() & F.col("doc_id").isNotNull())


def filter_interactions(
    documents: DataFrame, labels: DataFrame, part: str = "lang", min_words: int = 200, min_distinct_percent: int = 50,
    max_capital_percent: int = 3, symbols: str = SYMBOLS,
) -> DataFrame:
    """What five filters remove from each part of a corpus, at every step of each of their 120 orders.

    A text fails filter A with fewer than ``min_words`` words; B if less than ``min_distinct_percent`` of its words
    are different; C if more than ``max_capital_percent`` of its characters are A-Z; D if it has any of ``symbols``;
    E if a smaller doc_id has the same text, removed or not.

    Returns for each value of the column ``part`` (null: empty), filter_order and step: kept, the documents left after the
    step; removed, those that go at it; redundant, those that fail its filter but went earlier;
    unique_fails, those that fail no other filter; good_lost and toxic_lost, those removed that
    ``labels`` (doc_id, quality, toxic) marks so; shapley, what the filter removes summed over all orders.

    Null and empty texts have no words. Rows without doc_id are nobody's copy. Repeated rows count each time, and are not
    copies of each other. A document with several labels is good or toxic if one of them says so. An empty
    table gives no rows; ``documents`` may have any other columns.
    """
    measured = later_copies(materialize(text_measures(documents, part, symbols), "text-measures"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    fails = {
        "A": F.col("n_words") < min_words,
        "B": 100 * F.col("n_distinct") < min_distinct_percent * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > max_capital_percent * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("copied"),
    }
    kinds = measured.join(marks, "doc_id", "left").groupBy(
        "part", F.concat(*(F.when(failed, name).otherwise("") for name, failed in fails.items())).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    ).agg(F.count(F.lit(1)).alias("documents"))
    return compare_orders(kinds, "".join(fails))


def compare_orders(kinds: DataFrame, filters: str) -> DataFrame:
    """Every order of ``filters`` applied to counted kinds of documents (part, failed, good, toxic, documents).

    ``failed`` holds the letters of the filters that documents of a kind fail.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = kinds.select("*", F.explode(F.split(F.lit(",".join(orders)), ",")).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    now = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", now)
    gone = F.call_function("translate", earlier, F.col("failed"), F.lit("")) != earlier

    def documents(which: Column) -> Column:
        return F.sum(F.when(which, F.col("documents")).otherwise(0))

    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.when(fails, F.col("documents") * F.expr(f"{len(orders)} div length(failed)")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~gone).alias("kept"),
        documents(fails & ~gone).alias("removed"),
        documents(fails & gone).alias("redundant"),
        documents(F.col("failed") == now).alias("unique_fails"),
        documents(fails & ~gone & F.col("good")).alias("good_lost"),
        documents(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )
