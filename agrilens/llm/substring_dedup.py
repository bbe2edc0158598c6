"""Remove long byte strings that stand anywhere else too, by sorting suffixes in blocks.

Sorting all suffixes of a corpus at once needs many times its size. Here suffixes are sorted bucket by
bucket, and only those that can tie over the whole length take part:

1. A difference cover is a small set of remainders such that any two positions can be shifted by the
   same amount, less than its period, to land on it. Positions on the cover are ranked first, by the
   string that follows them. If a long string stands at two places, one shift takes both to cover
   positions with the same rank.
2. So a suffix whose following cover positions all have a rank of their own ties with no other. The
   suffixes that remain are dealt into buckets by their leading bytes' fingerprint, and each bucket is
   sorted on its own; neighbours with equal fingerprints are repeats.

Texts are read in blocks of bounded size. A block sends each bucket one row of fingerprints and
gets back one bit for each. Only equality at a fixed length matters here, so suffixes are compared
by fingerprints of that length and not letter by letter: a 64-bit one, confirmed by a second one of 32 bits
that is made independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.byte_text import BASE, INVERSE, SLICE_BYTES, byte_weights, mix, powers, text_slices

BLOCK_BYTES = 8 << 20
#: Fingerprints that a bucket is meant to hold.
BUCKET_SIZE = 4 << 20
COVER, REPEATED = 1, 2
#: A second polynomial to confirm what the first finds equal.
OTHER_BASE = 0xC2B2AE3D27D4EB4F
OTHER_INVERSE = pow(OTHER_BASE, -1, 1 << 64)
#: What is sent for a suffix.
SUFFIX = np.dtype([("first", "<u8"), ("second", "<u4")])


@cache
def difference_cover(most: int) -> tuple[int, np.ndarray]:
    """A period of at most ``most`` (13 or more) and its cover, by the gaps of Colbourn and Ling."""
    r = max(0, int((math.sqrt(1296 - 96 * (13 - most)) - 36) / 48)) if most > 13 else 0
    gaps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.concatenate([[0], np.cumsum(gaps)])


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int, base: int = BASE, inverse: int = INVERSE) -> np.ndarray:
    """A fingerprint of the ``length`` bytes from each start, in bounded working memory."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = int(np.searchsorted(starts, low + SLICE_BYTES))
        part = data[low : int(starts[last - 1]) + length]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(byte_weights()[part] * powers(base, len(part)), out=sums[1:])
        at = starts[first:last] - low
        out[first:last] = mix((sums[at + length] - sums[at]) * powers(inverse, len(part))[at])
        first = last
    return out


class TextBlock:
    """The different texts of a block, with the positions whose strings are compared."""

    def __init__(self, texts: pa.Array, length: int):
        self.slices = [(offsets, data) for _, offsets, data in text_slices(texts)]
        self.length = length
        self.period, self.cover = difference_cover(length // 2)
        self.on_cover = [self._cover_positions(offsets) for offsets, _ in self.slices]

    def _cover_positions(self, offsets: np.ndarray) -> np.ndarray:
        """Positions on the cover, counted from each text's start, that the compared string fits behind."""
        room = np.diff(offsets) - (self.length - self.period)
        rounds = np.maximum(0, -(-room // self.period))
        text = np.repeat(np.arange(len(rounds)), rounds)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(rounds) - rounds, rounds)
        place = (turn * self.period)[:, None] + self.cover
        return (offsets[text][:, None] + place)[place < room[text][:, None]]

    def cover_hashes(self) -> np.ndarray:
        """Ranks of the cover positions: what follows them, as far as every shift leaves it inside."""
        parts = [string_hashes(d, at, self.length - self.period + 1) for (_, d), at in zip(self.slices, self.on_cover)]
        return np.concatenate([np.zeros(0, np.uint64), *parts])

    def open_positions(self, shared: np.ndarray) -> list[np.ndarray]:
        """Starts of whole strings with a shared cover position less than a period ahead."""
        out, first = [], 0
        for (offsets, data), at in zip(self.slices, self.on_cover):
            before = np.zeros(len(data) + self.period + 1, np.int32)
            before[at[shared[first : first + len(at)]] + 1] = 1
            first += len(at)
            np.cumsum(before, out=before)
            near = before[self.period : self.period + len(data)] > before[: len(data)]
            ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, offsets[:-1], 1)
            np.add.at(inside, ends, -1)
            out.append(np.flatnonzero(near & (np.cumsum(inside)[:-1] > 0)))
        return out

    def suffixes(self, starts: list[np.ndarray]) -> np.ndarray:
        """What is sent for the strings at ``starts``."""
        out = np.empty(sum(map(len, starts)), SUFFIX)
        first = 0
        for (_, data), at in zip(self.slices, starts):
            own = out[first : first + len(at)]
            own["first"] = string_hashes(data, at, self.length)
            own["second"] = string_hashes(data, at, self.length, OTHER_BASE, OTHER_INVERSE) >> np.uint64(32)
            first += len(at)
        return out


def deal(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts hashes of a bucket side by side, the buckets that have any, and where each begins in it."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
    in_order = bucket[order]
    first = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]])[: len(order)])
    return order, in_order[first], np.concatenate([first, [len(order)]])


def sent(block: int, hashes: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket with the values that belong to its hashes."""
    order, found, edge = deal(hashes, buckets)
    values = values[order]
    return pa.table({
        "bucket": pa.array(found, pa.int32()), "block": pa.array(np.full(len(found), block), pa.int64()),
        "strings": pa.array([values[i:j].tobytes() for i, j in zip(edge, edge[1:])], pa.binary()),
    })


def returned(answers: pa.Table, step: int, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Which of the hashes a block has sent were found more than once."""
    order, buckets_sent, edge = deal(hashes, buckets)
    found = np.zeros(len(hashes), bool)
    for kind, bucket, bits in zip(*(answers[c].to_pylist() for c in ("step", "bucket", "bits"))):
        if kind == step:
            i = np.searchsorted(buckets_sent, bucket)
            found[order[edge[i] : edge[i + 1]]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=edge[i + 1] - edge[i])
    return found


def with_equals(values: np.ndarray) -> np.ndarray:
    """Which values of a bucket it holds more than once. Suffixes are equal if both fingerprints are."""
    order = np.lexsort((values["second"], values["first"])) if values.dtype == SUFFIX else np.argsort(values)
    equal = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    return found


def sort_buckets(strings: DataFrame, step: int, kind: np.dtype) -> DataFrame:
    """Sort one bucket of fingerprints per group; a bit for each tells whether it has an equal."""
    def repeated(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s.as_py(), kind) for s in bucket["strings"]]
        own = np.split(with_equals(np.concatenate(parts)), np.cumsum([len(p) for p in parts])[:-1])
        some = np.array([o.any() for o in own])
        bits = [np.packbits(o).tobytes() for o in own if o.any()]
        return pa.table({
            "block": bucket["block"].filter(pa.array(some)), "step": pa.array([step] * len(bits), pa.int32()),
            "bucket": bucket["bucket"].filter(pa.array(some)), "bits": pa.array(bits, pa.binary()),
        })

    return strings.groupBy("bucket").applyInArrow(repeated, "block long, step int, bucket int, bits binary")


def remove_repeated_strings(
    documents: DataFrame, length: int = 400, whole_characters: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8; strings lie within one text but may repeat in the same one and overlap.
    They are judged on the input: all their places are cleared, the first too.

    Returns one row for each row of ``documents`` (doc_id, a whole number, and text; of other columns, only those in ``carry`` come
    along, in a struct named ``carried``): doc_id; n_bytes; kept, the remaining bytes; spans, the removed runs as (start, length) in order. A repeated
    string may begin or end inside a character; the rest of that character stays in ``kept`` unless
    ``whole_characters`` is asked for. A null text is empty. Repeated rows are copies of each other. An empty table gives an empty table.
    """
    named = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("text").alias("text_hash"), F.hash(F.lit(1), "text").alias("text_check"),
        *[F.struct(*(F.col(c) for c in carry)).alias("carried")] * bool(carry),
    )
    along = ["carried"] * bool(carry)
    keys = materialize(named.select("doc_id", "text_hash", "text_check", F.octet_length("text").cast("long").alias("n_bytes")), "text-keys")
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES) or 1
    buckets = math.ceil(total / BUCKET_SIZE) or 1
    period, cover = difference_cover(length // 2)
    cover_buckets = math.ceil(total * len(cover) / period / BUCKET_SIZE) or 1
    block_of = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")

    # Of equal texts, one takes part; all of them go if they are long enough.
    firsts = (
        keys.filter(F.col("n_bytes") >= length).groupBy("text_hash", "text_check", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    )
    taking_part = firsts.select(
        block_of, F.col("doc_id").cast("long").alias("doc_id"), "text_hash", F.lit(0).alias("step"),
        F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("bits"),
        (F.col("copies") > 1).alias("copied"),
    )
    texts = named.select(block_of, F.col("doc_id").cast("long").alias("doc_id"), "text_hash", "text", *along).groupBy("block")

    def with_answers(*answers: DataFrame) -> DataFrame:
        rows = taking_part
        for a in answers:
            rows = rows.unionByName(a, allowMissingColumns=True)
        return rows.groupBy("block")

    def open_block(left: pa.Table, right: pa.Table) -> tuple[pa.Table, list[int], set[int], TextBlock]:
        """A block's rows in a fixed order, those that take part, those of them without copies, and their texts."""
        left = left.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        first = right.filter(pc.equal(right["step"], 0))
        chosen = dict(zip(zip(first["doc_id"].to_pylist(), first["text_hash"].to_pylist()), first["copied"].to_pylist()))
        rows, single = [], set()
        for i, key in enumerate(zip(left["doc_id"].to_pylist(), left["text_hash"].to_pylist())):
            if key in chosen:
                rows.append(i)
                if not chosen.pop(key):
                    single.add(i)
        some = left["text"].take(pa.array(rows, pa.int64())).cast(pa.large_string()).combine_chunks()
        if isinstance(some, pa.ChunkedArray):
            some = pa.concat_arrays(some.chunks) if some.num_chunks else pa.array([], pa.large_string())
        return left, rows, single, TextBlock(some, length)

    def number(left: pa.Table) -> int:
        return left["block"][0].as_py() if len(left) else -1

    def rank_cover(left: pa.Table, right: pa.Table) -> pa.Table:
        *_, block = open_block(left, right)
        hashes = block.cover_hashes()
        return sent(number(left), hashes, hashes.astype(np.uint32), cover_buckets)

    def send_suffixes(left: pa.Table, right: pa.Table) -> pa.Table:
        *_, block = open_block(left, right)
        shared = returned(right, COVER, block.cover_hashes(), cover_buckets)
        suffixes = block.suffixes(block.open_positions(shared))
        return sent(number(left), suffixes["first"], suffixes, buckets)

    def clear(left: pa.Table, right: pa.Table) -> pa.Table:
        left, rows, single, block = open_block(left, right)
        starts = block.open_positions(returned(right, COVER, block.cover_hashes(), cover_buckets))
        again = returned(right, REPEATED, block.suffixes(starts)["first"], buckets)
        spans: list[list[tuple[int, int]]] = [[]] * len(left)
        first = text = 0
        for (offsets, data), at in zip(block.slices, starts):
            hits = at[again[first : first + len(at)]]
            first += len(at)
            opens = np.concatenate([[True], hits[1:] > hits[:-1] + length])[: len(hits)]
            edge = np.searchsorted(hits, offsets)
            for i in range(len(offsets) - 1):
                own, new = hits[edge[i] : edge[i + 1]], opens[edge[i] : edge[i + 1]].copy()
                new[:1] = True
                begin = np.flatnonzero(new)
                ends = own[np.concatenate([begin[1:] - 1, [len(own) - 1]])] + length if len(own) else own
                spans[rows[text]] = [*zip((own[begin] - offsets[i]).tolist(), (ends - own[begin]).tolist())]
                text += 1
        kept, removed, sizes = [], [], []
        for i, (one, value) in enumerate(zip(spans, left["text"])):
            data = value.as_py().encode()
            one = one if i in single else [(0, len(data))] * (len(data) >= length)
            edges = [0, *(e for start, n in one for e in (start, start + n)), len(data)]
            pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            kept.append(b"".join(p.decode("utf-8", "ignore").encode() for p in pieces) if whole_characters else b"".join(pieces))
            removed.append([{"start": start, "length": n} for start, n in one])
            sizes.append(len(data))
        return pa.table({
            "doc_id": left["doc_id"], "text_hash": left["text_hash"], "n_bytes": pa.array(sizes, pa.int64()),
            "kept": pa.array(kept, pa.binary()),
            "spans": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            **{c: left[c] for c in along},
        })

    strings = "bucket int, block long, strings binary"
    shared = sort_buckets(texts.cogroup(with_answers()).applyInArrow(rank_cover, strings), COVER, np.dtype(np.uint32))
    again = sort_buckets(texts.cogroup(with_answers(shared)).applyInArrow(send_suffixes, strings), REPEATED, SUFFIX)
    schema = "doc_id long, text_hash long, n_bytes long, kept binary, spans array<struct<start:bigint,length:bigint>>"
    schema += "".join(f", {c} {named.schema[c].dataType.simpleString()}" for c in along)
    return texts.cogroup(with_answers(shared, again)).applyInArrow(clear, schema).drop("text_hash")
