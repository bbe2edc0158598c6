"""Drop lines that many documents share, with levelled sorted runs of line hashes.

Every batch of documents becomes one run: a sorted table with one row for each line key, holding
in how many documents the key was found and the largest document id. Batches come from the largest ids
down. A key that a run already lists as shared by enough documents has its keeper and needs no more counting, so a new batch is
anti-joined with the runs before it is stored. When ``fanout`` runs have
gathered on a level they are merged into one run of the next level, so a new batch costs its own
size plus a logarithmic share of merging. Runs lie in buckets of hashes, sorted, and are never shuffled again. Documents are then
filtered by joining their lines to the merged runs: lines that the runs don't list as repeated, and
those in their keeping document, stay.

A key is the line without ASCII white space at both ends and with A-Z in lower case. Keys are
compared by 96 bits of hashes. Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize_sorted

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"
HASHES = ["hash_a", "hash_b"]


def lines_of(text: Column) -> Column:
    """The lines of a text, split at each newline; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What lines are compared by. ``lower`` is the faster way wherever a line is plain ASCII."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def hashed(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("hash_a"), F.hash(F.lit("line"), key).alias("hash_b")]


class LineRuns:
    """Sorted runs of line hashes on levels, kept as tables in the session's shared work folder.

    With ``settled_at``, keys that a run lists with that many documents are left out of later batches, which
    must then have smaller document ids.
    """

    def __init__(self, min_chars: int = 40, fanout: int = 2, settled_at: int | None = None):
        self.min_chars = min_chars
        self.fanout = fanout
        self.settled_at = settled_at
        self.levels: list[list[DataFrame]] = []

    def add(self, documents: DataFrame) -> None:
        """Store the line hashes of a batch (doc_id, text) as a new run; merge full levels."""
        keys = F.array_distinct(F.transform(lines_of(F.col("text")), line_key))
        run = (
            documents.select("doc_id", F.explode(F.filter(keys, lambda k: F.char_length(k) >= self.min_chars)).alias("key"))
            .select("doc_id", *hashed("key"))
            .groupBy(*HASHES)
            .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("keeper"))
        )
        for earlier in [run for level in self.levels for run in level] if self.settled_at else []:
            run = run.join(earlier.filter(F.col("n_documents") >= self.settled_at), HASHES, "left_anti")
        self._store(run, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(materialize_sorted(run, "line-run", HASHES))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        """One run from several, by merge joins: they are sorted and lie in the same buckets."""
        def merge(one: DataFrame, other: DataFrame) -> DataFrame:
            more = other.select(*HASHES, F.col("n_documents").alias("more"), F.col("keeper").alias("later"))
            count = F.coalesce("n_documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            return one.join(more, HASHES, "full").select(
                *HASHES, count.alias("n_documents"), F.greatest("keeper", "later").alias("keeper")
            )

        return reduce(merge, runs)

    def repeated(self, min_documents: int) -> DataFrame:
        """Hashes of the keys found in at least ``min_documents`` documents, with the one that keeps them."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if len(runs) == 1 else self._merged(runs)
        return merged.filter(F.col("n_documents") >= min_documents).select(*HASHES, "keeper")


def drop_shared_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove each line of at least ``min_chars`` characters that ``min_documents`` documents share.

    Only the document with the largest ``doc_id`` keeps such a line, each time it stands there.
    ``batches`` is the number of runs the documents are taken in, by ranges of ``doc_id``.

    Returns doc_id, text (the lines that stay, joined by newlines), n_lines and n_dropped, one row
    for each row of ``documents``. Of other input columns, only those in ``carry`` come along, in a struct
    named ``carried``. A null or empty text has one
    empty line, so its text is returned as "". A document that loses all lines has the text "".
    A null doc_id is in no batch: that row's lines neither count nor go. An empty table gives an
    empty table.
    """
    along = ["carried"] * bool(carry)
    documents = documents.select("doc_id", "text", *(F.struct(*(F.col(c) for c in carry)).alias(c) for c in along))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    cuts = sorted(set(cuts or []))
    runs = LineRuns(min_chars, settled_at=min_documents)
    for low, high in reversed([*zip([None, *cuts], [*cuts, None])]):
        batch = documents.filter(F.col("doc_id").isNotNull())
        batch = batch if low is None else batch.filter(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.filter(F.col("doc_id") <= high))

    lines = (
        documents.filter(F.char_length("text") >= min_chars)
        .select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
        .filter(F.char_length("line") >= min_chars)
        .select("doc_id", "position", line_key(F.col("line")).alias("key"))
        .select("doc_id", "position", *hashed("key"))
    )
    dropped = (
        lines.join(runs.repeated(min_documents), HASHES)
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list("position")).alias("dropped"))
    )
    joined = documents.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        lines_of(F.col("text")).alias("lines"),
        "dropped",
        *along,
    )
    # What stays are the slices between dropped positions, so the work is linear in the lines.
    after = F.concat(F.array(F.lit(-1)), F.col("dropped"))
    before = F.concat(F.col("dropped"), F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(after, before, lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        *along,
    )
