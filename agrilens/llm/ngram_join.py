"""Group documents whose sets of word n-grams have a high Jaccard similarity.

Overlaps are the product of the sparse document x n-gram matrix with its own transpose. Computing
it whole would compare all documents with each other, so it is computed in blocks that lose no pair
above the threshold:

1. Equal sets are found by a fingerprint and take part once.
2. If two sets are similar, they differ in at most D n-grams, where D follows from their sizes. With
   all n-grams dealt into more than D parts by their hash, at least one part is the same in both.
   Documents that share such a part form a block; all others are below the bound. This stays true
   if some n-grams are left out of all sets, so the most common ones are: a phrase that very many
   documents quote would tie them all into one block.
3. In a large corpus, single n-grams that texts have in common by chance still tie many documents into
   one block. Large blocks are dealt again by the rarest n-grams of each set: if two sets are similar, they
   share one of those. Texts that are alike by chance only share none.
4. In a block, one row of the product is accumulated at a time over the n-grams' document lists, and
   pairs below the size-derived overlap are discarded. Rows that can't tie further documents
   together are skipped, so a group of near copies costs little more than its size.

Only links that tie documents together leave a block; a group's pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.byte_text import LOWER, mix, powers, span_hashes, text_slices, word_spans
from agrilens.llm.components import Groups, connected_components

#: A block holds about so many n-grams; larger ones are multiplied in pieces.
BLOCK_NGRAMS = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the filter that keeps texts of lone documents from being shuffled. It has a fixed size: with very
#: many members it lets more of them through.
FILTER_BITS = 1 << 24


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; fewer words than n are one n-gram."""
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(LOWER[data], starts, ends)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words if len(grams) else 0):
        grams = grams * STEP + hashes[k : k + len(grams)]
    grams = mix(grams)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a : b - words + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            yield mix((hashes[a:b] * powers(int(STEP), b - a)).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield grams[:0]


class CommonNgrams:
    """A bounded list of common n-grams that is quick to look up."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.hashes >> np.uint64(44)] = True

    def rare(self, grams: np.ndarray) -> np.ndarray:
        """Those of the sorted n-grams that aren't on the list."""
        maybe = np.flatnonzero(self.leading[grams >> np.uint64(44)])
        if not len(maybe):
            return grams
        at = np.minimum(np.searchsorted(self.hashes, grams[maybe]), len(self.hashes) - 1)
        return np.delete(grams, maybe[self.hashes[at] == grams[maybe]])


def common_ngrams(documents: DataFrame, words: int, most: int = 100_000, least: int = 3) -> CommonNgrams:
    """At most ``most`` of the commonest n-grams of all texts.

    Each run of documents counts its own and passes on those found ``least`` times. The list only
    keeps blocks small: results are the same whichever n-grams are on it.
    """
    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.sort(np.concatenate(sets))
        edge = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
        some = np.flatnonzero(np.diff(edge) >= least)
        return pa.RecordBatch.from_arrays(
            [pa.array(grams[edge[some]].view(np.int64)), pa.array(edge[some + 1] - edge[some], pa.int64())], ["ngram", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                for grams in ngram_sets(data, offsets, words):
                    sets.append(grams)
                    held += len(grams)
                if held > BLOCK_NGRAMS:
                    yield often(sets)
                    sets, held = [], 0
        if held:
            yield often(sets)

    counts = documents.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "ngram").limit(most).select("ngram").collect()
    return CommonNgrams(np.array([r[0] for r in rows], np.int64).view(np.uint64))


@cache
def size_classes(percent: int) -> tuple[np.ndarray, list[int]]:
    """For each class of set sizes, its largest size and the most n-grams in which similar sets differ.

    The latter holds for a set of the class and any similar one that is no smaller.
    """
    largest, differing = [], []
    size = 1
    while size < 1 << 40:
        top = max(size, size * 3 // 2 - 1)
        largest.append(top)
        differing.append((top + top * 100 // percent) * (100 - percent) // (100 + percent))
        size = top + 1
    return np.array(largest), differing


@cache
def part_edges(n: int) -> np.ndarray:
    """Hashes at which the second and later of n parts begin."""
    return np.array([(i << 64) // n for i in range(1, n)], np.uint64)


def part_sums(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of each part of a set, and whether anything is in it."""
    edges = np.concatenate([[0], np.searchsorted(grams, part_edges(parts)), [len(grams)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + STEP))])[edges]
    return sums[1:] - sums[:-1], edges[1:] > edges[:-1]


def part_signatures(grams: np.ndarray, percent: int, common: CommonNgrams) -> np.ndarray:
    """What a set shares with each similar one: signatures of its parts, for every size class with partners.

    Parts hold rare n-grams only, and empty ones have no signature. A set with so few filled parts
    that a similar one might differ in all of them adds its parts with all n-grams, and if those are
    too few as well, the empty ones.
    """
    size, rare = len(grams), common.rare(grams)
    largest, differing = size_classes(percent)
    own = int(np.searchsorted(largest, size))
    out = []
    while own >= 0 and largest[own] * 100 >= percent * size:
        most = differing[own]
        n = most + 1 + (most * 15 // 100 + 3 if most else 0)  # some more, as a few parts stay empty
        place = mix((np.arange(n) + (own << 44) + 1).astype(np.uint64))
        sums, filled = part_sums(rare, n)
        out.append(mix(sums * STEP + place)[filled])
        if filled.sum() <= most:
            sums, filled = part_sums(grams, n)
            out.append(mix(sums * STEP - place)[filled | (filled.sum() <= most)])
        own -= 1
    return np.concatenate(out)


def tie_similar(sets: list[np.ndarray], percent: int) -> Groups:
    """Group sets by similarity with rows of the sparse product, in order, until no group can grow."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    sorted_grams, documents = grams[order], owner[order]
    edge = np.flatnonzero(np.concatenate([[True], sorted_grams[1:] != sorted_grams[:-1], [True]]))
    column = np.empty(len(grams), np.int64)
    column[order] = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
    rows = np.concatenate([[0], np.cumsum(sizes)])
    groups, waiting = Groups(m), np.ones(m, bool)
    while True:
        # A pair is settled once either end has had its row, so the largest group needs none.
        main = np.argmax(np.bincount(groups.first, minlength=m))
        left = np.flatnonzero(waiting & (groups.first != main))
        if not len(left):
            return groups
        x = left[0]
        waiting[x] = False
        columns = column[rows[x] : rows[x + 1]]
        start, count = edge[columns], edge[columns + 1] - edge[columns]
        jump = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        overlap = np.bincount(documents[jump + np.arange(len(jump))], minlength=m)
        near = np.flatnonzero(overlap * (100 + percent) >= percent * (sizes[x] + sizes))
        groups.merge(np.full(len(near), x), near)


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (doc_id, text) whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words has
    all of them as its one shingle; one without words, or null, has an empty set and no links.

    Returns one row for each input row: doc_id, n_shingles and component_id, the smallest doc_id
    that links lead to, itself included. Other columns are ignored. Rows that repeat a doc_id are
    taken as documents of their own with the same number. An empty table gives an empty table.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = summarised(documents, words, percent)
    classes = materialize(
        sets.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id")), "ngram-classes"
    )
    members, large = _members(sets, classes)
    if not large.isEmpty():
        texts = materialize(_probable_members(documents, large).join(large.select("doc_id"), "doc_id", "left_semi"), "large-blocks")
        finer, large = _members(rarest_shared(texts, words, percent), classes)
        members = members.unionByName(finer).unionByName(large)

    # A block of several pieces is multiplied piece by piece: each pair of pieces meets in one task.
    own = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    meetings = (
        _probable_members(documents, members).join(members, "doc_id")
        .select("component", "doc_id", "text", own.alias("own"), other.alias("other"))
        .select("component", "doc_id", "text", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )

    def multiply(group: pa.Table) -> pa.Table:
        texts = [t for chunk in group["text"].chunks for t in text_slices(chunk)]
        sets = [s for _, offsets, data in texts for s in ngram_sets(data, offsets, words)]
        ids = group["doc_id"].to_numpy()
        one, other = tie_similar(sets, percent).links()
        return pa.table({"a": ids[one], "b": ids[other]})

    links = meetings.groupBy("component", "left", "right").applyInArrow(multiply, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    tied = classes.join(groups, "first_id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.select("doc_id", "n_shingles", "set_key").join(tied, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def summarised(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set in short: its size, fingerprint and part signatures; written once."""
    common = documents.sparkSession.sparkContext.broadcast(common_ngrams(documents, words))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                ids = batch.column(0).slice(first, len(offsets) - 1)
                yield _summaries(ids, [*ngram_sets(data, offsets, words)], percent, common.value)

    schema = "doc_id long, n_shingles long, set_key long, signatures array<long>, near array<long>"
    return materialize(documents.select("doc_id", "text").mapInArrow(summarise, schema), "ngram-sets")


def rarest_shared(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set in short, with n-grams as signatures of which similar sets share at least one; written once.

    Similar sets have at least ``percent`` % of either in common. So with all n-grams in one order, the first common one is
    among the first 100 - ``percent`` % of both sets, and one more. Rare n-grams come first in that order, and
    those that no other document has needn't be listed. Documents without any others have no row.
    """
    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                sets = [*ngram_sets(data, offsets, words)]
                sizes, keys = _sizes_and_keys(sets)
                ids = batch.column(0).slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(keys.view(np.int64))], ["doc_id", "n_shingles", "set_key"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                sets = [*ngram_sets(data, offsets, words)]
                sizes, keys = _sizes_and_keys(sets)
                grams = np.concatenate([np.zeros(0, np.uint64), *sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, sizes).view(np.int64)), pa.array(grams.view(np.int64))], ["set_key", "ngram"]
                )

    heads = documents.select("doc_id", "text").mapInArrow(head, "doc_id long, n_shingles long, set_key long")
    ngrams = documents.select("text").mapInArrow(spell, "set_key long, ngram long")
    held = ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = ngrams.join(held, "ngram").groupBy("set_key").agg(F.array_sort(F.collect_set(F.struct("n", "ngram"))).alias("shared"))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    alone = F.col("n_shingles") - F.size("shared")
    first = F.greatest(F.lit(0), F.col("n_shingles") - least + 1 - alone).cast("int")
    return materialize(
        heads.join(shared, "set_key").select(
            "doc_id", "n_shingles", "set_key", F.slice("shared", F.lit(1), first)["ngram"].alias("signatures"),
            F.array().cast("array<long>").alias("near"),
        ),
        "ngram-sets",
    )


def tie_by_signature(sets: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all documents of ``sets`` (doc_id, signatures) with a signature in common.

    Signatures are sorted over the cluster, so one that very many documents have spreads over several tasks.
    Each task ties its documents to the first of them. A signature that may go on in the next task is a node of its own
    that holds the tasks' parts together. Should its number be a document's too, a block is larger than need be.
    """
    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, None
        for batch in batches:
            signatures, ids = (c.to_numpy() for c in batch.columns)
            if not len(ids):
                continue
            begins = np.concatenate([[signatures[0] != last], signatures[1:] != signatures[:-1]])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(ids)), -1))
            leaders = np.where(run < 0, leader, ids[run]) if leader is not None else ids[run]
            tied = leaders != ids
            a, b = [ids[tied]], [leaders[tied]]
            if last is None:
                a.append(ids[:1])
                b.append(signatures[:1])
            last, leader = signatures[-1], leaders[-1]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([leader], pa.int64()), pa.array([last], pa.int64())], ["a", "b"])

    held = sets.select(F.explode("signatures").alias("signature"), "doc_id")
    in_order = held.repartitionByRange("signature", "doc_id").sortWithinPartitions("signature", "doc_id")
    return in_order.mapInArrow(tie, "a long, b long").distinct()


def _members(sets: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One document of each set that shares a part with another: those of blocks that fit a task, and the rest.

    Rows are (component, doc_id, pieces); a block is multiplied in so many pieces.
    """
    # Documents that share a part in one slice were tied where they were read; here the slices meet.
    near = sets.select(F.col("doc_id").alias("a"), F.explode("near").alias("b"))
    blocks = connected_components(tie_by_signature(sets).unionByName(near))
    blocks = blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct())
    members = (
        sets.select(F.col("doc_id").alias("node"), "set_key", "n_shingles").join(blocks, "node")
        .join(classes, ["set_key", "n_shingles"])
        .select("component", F.col("first_id").alias("doc_id"), "n_shingles").distinct()
    )
    totals = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS).cast("int").alias("pieces")
    )
    members = materialize(
        members.join(totals.filter("n > 1"), "component").select("component", "doc_id", "pieces"), "ngram-members"
    )
    return members.filter("pieces = 1"), members.filter("pieces > 1")


def _probable_members(documents: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and text of all documents in ``members``, and of some others that share a bit with one."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (
        members.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect()
    )
    held = np.zeros(FILTER_BITS // 64, np.int64)
    held[[w["word"] for w in words]] = [w["bits"] for w in words]
    sent = documents.sparkSession.sparkContext.broadcast(held)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.select(["doc_id", "text"]).filter(pa.array((sent.value[at >> 6] >> (at & 63)) & 1 == 1))

    return documents.select("doc_id", "text", place.alias("place")).mapInArrow(pick, "doc_id long, text string")


def _sizes_and_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams and fingerprint of each set."""
    keys = [int(mix(np.array([mix(s).sum(dtype=np.uint64)]))[0]) for s in sets]
    return np.array([len(s) for s in sets], np.int64), np.array(keys, np.uint64)


def _summaries(ids: pa.Array, sets: list[np.ndarray], percent: int, common: CommonNgrams) -> pa.RecordBatch:
    """Size, fingerprint and part signatures of each set of a slice.

    A signature that an earlier document of the slice has too isn't repeated: ``near`` names that
    document instead. So a part common to very many documents leaves a slice once.
    """
    sizes, keys = _sizes_and_keys(sets)
    fresh = np.zeros(len(sets), bool)
    fresh[np.unique(keys, return_index=True)[1]] = True
    fresh &= sizes > 0
    none = np.zeros(0, np.uint64)
    signatures = [part_signatures(s, percent, common) if f else none for s, f in zip(sets, fresh)]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in signatures])
    values = np.concatenate([none, *signatures])
    _, first, back = np.unique(values, return_index=True, return_inverse=True)
    new = np.zeros(len(values), bool)
    new[first] = True
    pairs = np.unique(owner[~new] * len(sets) + owner[first][back][~new]) if len(values) else none.astype(np.int64)
    one, other = np.divmod(pairs, max(1, len(sets)))
    one, other = one[one != other], other[one != other]

    def lists(of: np.ndarray, items: np.ndarray) -> pa.Array:
        ends = np.cumsum(np.bincount(of, minlength=len(sets))) if len(sets) else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(items, pa.int64()))

    numbers = ids.to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes, pa.int64()), pa.array(keys.view(np.int64)), lists(owner[new], values[new].view(np.int64)),
         lists(one, numbers[other])],
        ["doc_id", "n_shingles", "set_key", "signatures", "near"],
    )
