"""Remove passages that an earlier document has too, found through fixed blocks of words.

1. Every text is cut into blocks of ``anchor`` words that don't overlap; these are the reference. All runs of ``anchor`` words,
   at every position, are looked up among them. A repeated passage of ``length`` words, about twice as many, always
   holds a whole reference block, so places without a hit can be left out of what follows.
2. Each hit is extended in every way to ``length`` words, and the extended runs are looked up in turn, for the
   smallest document that has them. Runs that touch or overlap make up the whole repeat.

Looking runs up costs as much as there are runs, where comparing the places of a hit pair by pair would cost the square of a
passage's copies. Texts are read in blocks of bounded size. A block sends each run once, however often
it has it, packed into one row per bucket of fingerprints, and gets back one bit for each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.byte_text import BASE, INVERSE, mix, powers, span_hashes, text_slices, word_spans

#: Text that a task takes at a time, and fingerprints that a bucket is meant to hold. Both grow with neither data nor cluster.
BLOCK_BYTES = 16 << 20
BUCKET_SIZE = 16 << 20

FIRST, ANCHORED, EARLIER = 0, 1, 2
#: A run of words as it is looked up at full length: two fingerprints, 96 bits together, and the smallest document.
RUN = np.dtype([("a", "<u8"), ("b", "<u4"), ("doc", "<i8")])
#: In the lowest bits of a short fingerprint: the run is a reference block, the text block has it twice.
REFERENCE, TWICE = 1, 2


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of the ``length`` words from each position on."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(INVERSE, len(words))[: len(words) - length + 1])


def grouped(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs in order of fingerprint, each with its smallest document, and where each input run is among them."""
    order = np.lexsort((runs["doc"], runs["b"], runs["a"]))
    a, b = runs["a"][order], runs["b"][order]
    new = np.ones(len(runs), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    place = np.empty(len(runs), np.int64)
    place[order] = np.cumsum(new) - 1
    return runs[order[new]], place


class WordBlock:
    """The words of a block's texts, with the document and the position of each."""

    def __init__(self, texts: pa.Array, documents: np.ndarray, length: int):
        self.length, self.anchor = length, (length + 1) // 2
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, offsets, data in text_slices(texts):
            starts, ends, first = word_spans(data, offsets)
            hashes.append(span_hashes(data, starts, ends))
            sizes.append(np.diff(first))
        self.words = np.concatenate(hashes)
        sizes = np.concatenate(sizes)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.document = np.repeat(documents, sizes)
        place = np.arange(len(self.words))
        self.before = place - np.repeat(self.first[:-1], sizes)
        self.after = np.repeat(self.first[1:], sizes) - place

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all runs of ``anchor`` words, their different fingerprints, which of them each has, and the bits to send along."""
        starts = np.flatnonzero(self.after >= self.anchor)
        keys, place, times = np.unique(run_hashes(self.words, self.anchor)[starts], return_inverse=True, return_counts=True)
        marks = np.where(times > 1, TWICE, 0).astype(np.uint32)
        marks[place[self.before[starts] % self.anchor == 0]] |= REFERENCE
        return starts, keys, place, marks

    def extended(self, starts: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of the full-length runs that hold a hit anchor."""
        hits = np.zeros(len(self.words) + 1, np.int64)
        hits[starts[hit] + 1] = 1
        np.cumsum(hits, out=hits)
        places = np.flatnonzero(self.after >= self.length)
        places = places[hits[places + self.length - self.anchor + 1] > hits[places]]
        runs = np.empty(len(places), RUN)
        runs["a"] = run_hashes(self.words, self.length)[places]
        runs["b"] = run_hashes(mix(self.words), self.length)[places] >> np.uint64(32)
        runs["doc"] = self.document[places]
        return places, runs

    def covered(self, starts: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each text, the runs of words that the full-length runs at ``starts`` cover, as (first word, words)."""
        depth = np.zeros(len(self.words) + 1, np.int64)
        depth[starts] = 1
        depth[starts + self.length] -= 1
        inside = np.cumsum(depth) > 0
        outside_before = np.concatenate([[True], ~inside[:-1]])
        outside_before[self.first] = True  # a run ends with its text
        begin = np.flatnonzero(inside & outside_before)
        stops = np.union1d(np.flatnonzero(~inside), self.first)
        end = stops[np.searchsorted(stops, begin, "right")]
        edge = np.searchsorted(begin, self.first)
        return [
            [*zip((begin[i:j] - low).tolist(), (end[i:j] - begin[i:j]).tolist())]
            for i, j, low in zip(edge, edge[1:], self.first)
        ]


def bucket_edges(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted fingerprints fall into, by their leading bits, and where each begins."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    found, first = np.unique(bucket, return_index=True)
    return found, np.concatenate([first, [len(keys)]])


def sent(block: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with the values of a block's sorted fingerprints."""
    found, edge = bucket_edges(keys, buckets)
    return pa.table({
        "bucket": pa.array(found, pa.int64()), "block": pa.array(np.full(len(found), block), pa.int64()),
        "runs": pa.array([values[i:j].tobytes() for i, j in zip(edge, edge[1:])], pa.binary()),
    })


def returned(answers: pa.Table, step: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bits that came back for the sorted fingerprints a block has sent."""
    found, edge = bucket_edges(keys, buckets)
    out = np.zeros(len(keys), bool)
    for kind, bucket, bits in zip(*(answers[c].to_pylist() for c in ("step", "bucket", "bits"))):
        if kind == step:
            i = np.searchsorted(found, bucket)
            out[edge[i] : edge[i + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=edge[i + 1] - edge[i])
    return out


def anchored(values: np.ndarray) -> np.ndarray:
    """Which short fingerprints are a reference block and stand at more than one place."""
    _, place, times = np.unique(values >> 2, return_inverse=True, return_counts=True)
    reference = np.zeros(len(times), bool)
    reference[place[values & REFERENCE > 0]] = True
    twice = times > 1
    twice[place[values & TWICE > 0]] = True
    return (reference & twice)[place]


def has_earlier(runs: np.ndarray) -> np.ndarray:
    """Which runs another block has in a smaller document."""
    firsts, place = grouped(runs)
    return firsts["doc"][place] < runs["doc"]


def look_up(sent_runs: DataFrame, step: int) -> DataFrame:
    """Judge all fingerprints of a bucket together; only blocks with some find get an answer."""
    kind, judge = (np.dtype("<u4"), anchored) if step == ANCHORED else (RUN, has_earlier)

    def judged(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(runs.as_py(), kind) for runs in bucket["runs"]]
        found = np.split(judge(np.concatenate(parts)), np.cumsum([len(p) for p in parts])[:-1])
        some = pa.array([bool(f.any()) for f in found])
        return pa.table({
            "block": bucket["block"].filter(some), "step": pa.array([step] * sum(some.to_pylist()), pa.int32()),
            "bucket": bucket["bucket"].filter(some), "bits": pa.array([np.packbits(f).tobytes() for f in found if f.any()], pa.binary()),
        })

    return sent_runs.groupBy("bucket").applyInArrow(judged, "block long, step int, bucket long, bits binary")


def remove_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """Remove each word that lies in ``length`` consecutive words which a document with a smaller doc_id has too.

    Words are what ASCII white space separates, compared as they are. Passages are judged on the input, not on what is left.

    Returns one row for each row of ``documents`` (doc_id, a whole number, and text; other columns are ignored): doc_id; n_words;
    kept, the remaining words joined by one space; spans, the removed runs as (first word, words) in order.
    A null, empty or blank text has no words. A row without doc_id keeps its words and takes none from others. Rows with the same
    doc_id are one document's: they take nothing from each other. An empty table gives an empty table.
    """
    named = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("text_check"),
    )
    keys = materialize(named.select("doc_id", "text_hash", "text_check", F.octet_length("text").alias("n_bytes")), "text-keys")
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    # Small corpora are spread over all tasks.
    blocks = max(math.ceil(total / BLOCK_BYTES), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    buckets = math.ceil(total / 6 / BUCKET_SIZE) or 1
    buckets = max(buckets, min(blocks, 64))
    block_of = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")

    # Of equal texts only the first document takes part: the others lose every word, if they have enough.
    firsts = keys.filter(F.col("doc_id").isNotNull()).groupBy("text_hash", "text_check").agg(F.min("doc_id").alias("doc_id"))
    taking_part = firsts.select(
        block_of, F.lit(FIRST).alias("step"), F.lit(None).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("bits"),
        "doc_id", "text_hash",
    )
    texts = named.select(block_of, "doc_id", "text", "text_hash").groupBy("block")

    def with_answers(*answers: DataFrame):
        rows = taking_part
        for answer in answers:
            rows = rows.unionByName(answer, allowMissingColumns=True)
        return rows.groupBy("block")

    def opened(left: pa.Table, right: pa.Table) -> tuple[int, np.ndarray, WordBlock]:
        """A block's number, which of its rows take part, and their words."""
        first = {*zip(right["doc_id"].to_pylist(), right["text_hash"].to_pylist())}
        part = np.array([key in first for key in zip(left["doc_id"].to_pylist(), left["text_hash"].to_pylist())], bool)
        some = left.filter(pa.array(part, pa.bool_()))
        parts = some["text"].cast(pa.large_string()).chunks
        text = pa.concat_arrays(parts) if parts else pa.array([], pa.large_string())
        number = left["block"][0].as_py() if len(left) else -1
        return number, part, WordBlock(text, some["doc_id"].to_numpy().astype(np.int64), length)

    def extended(right: pa.Table, block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Full-length runs at hits: their starts, the runs, the different ones, and which of those each is."""
        starts, keys, place, _ = block.anchors()
        places, runs = block.extended(starts, returned(right, ANCHORED, keys, buckets)[place])
        return places, runs, *grouped(runs)

    def send_anchors(left: pa.Table, right: pa.Table) -> pa.Table:
        number, _, block = opened(left, right)
        _, keys, _, marks = block.anchors()
        return sent(number, keys, (keys << np.uint64(2)).astype(np.uint32) | marks, buckets)

    def send_extended(left: pa.Table, right: pa.Table) -> pa.Table:
        number, _, block = opened(left, right)
        different = extended(right, block)[2]
        return sent(number, different["a"], different, buckets)

    def clear(left: pa.Table, right: pa.Table) -> pa.Table:
        _, part, block = opened(left, right)
        places, runs, different, which = extended(right, block)
        earlier = returned(right, EARLIER, different["a"], buckets)[which] | (different["doc"][which] < runs["doc"])
        found = iter(block.covered(places[earlier]))
        sizes, kept, spans = [], [], []
        for takes_part, doc_id, text in zip(part, left["doc_id"].to_pylist(), left["text"]):
            words = text.as_py().encode().split()
            copy = doc_id is not None and len(words) >= length
            gone = next(found) if takes_part else [(0, len(words))] * copy
            sizes.append(len(words))
            for first, n in reversed(gone):
                del words[first : first + n]
            kept.append(b" ".join(words).decode())
            spans.append([{"start": first, "length": n} for first, n in gone])
        return pa.table({
            "doc_id": left["doc_id"], "n_words": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.string()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
        })

    runs = "bucket long, block long, runs binary"
    hits = look_up(texts.cogroup(with_answers()).applyInArrow(send_anchors, runs), ANCHORED)
    earlier = look_up(texts.cogroup(with_answers(hits)).applyInArrow(send_extended, runs), EARLIER)
    schema = "doc_id long, n_words long, kept string, spans array<struct<start:bigint,length:bigint>>"
    return texts.cogroup(with_answers(hits, earlier)).applyInArrow(clear, schema)
