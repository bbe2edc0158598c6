"""Cut documents into token pieces and pack them into as few fixed-length sequences as possible.

Every sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths, which is what attention within documents costs). Pieces are taken longest first; each goes
to the open sequence that can hold it under all three capacities and is left with the smallest
weighted residual, or else opens a new one. That runs side by side in groups of a bounded number of
pieces, dealt by a hash, so a group wastes at most part of its last sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.byte_pairs import WORD, BytePairVocabulary


@dataclass(frozen=True)
class Capacities:
    """What one sequence may hold. By default tokens alone decide how many sequences are needed."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    #: Weights of the three residuals, each as a share of its capacity.
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)


def fast_encoding(vocabulary: BytePairVocabulary) -> tiktoken.Encoding:
    """An encoder in which a token's id is also its rank, as it is in vocabularies made by merging."""
    if not bool(np.all(np.diff(vocabulary.merged) > 0)):
        raise ValueError("the ids of merged tokens don't follow the order of the merges")
    special = set(vocabulary.special.values())
    ranks = {token: i for i, token in vocabulary.token_bytes.items() if i not in special}
    return tiktoken.Encoding("corpus", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)


def token_pieces(documents: DataFrame, vocabulary: str, tokens: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The token pieces of each document (doc_id, text).

    ``vocabulary`` is the content of a byte-level tokenizer file. A document is its tokens followed
    by ``end_id``; one longer than ``tokens`` is cut so that all pieces but the first are full. A
    null text is empty and leaves a piece with ``end_id`` alone. Other columns are ignored.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, if asked for, the ids themselves
    as little-endian unsigned 32-bit integers.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = fast_encoding(BytePairVocabulary(sent.value))
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % tokens or min(len(ids), tokens)
                edges = [0, *range(first, len(ids) + 1, tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    own = ids[a:b].tobytes()
                    rows.append((doc.as_py(), k, a, b - a, zlib.crc32(own), *[own] * keep_ids))
            if rows:
                kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
            pa.default_memory_pool().release_unused()  # workers live on between tasks

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacities: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    limits = np.array([capacities.tokens, capacities.documents, capacities.attention], float)
    scale = np.sqrt(np.array(capacities.weights)) / limits
    left = np.empty((3, 1024))
    name = np.empty(1024, np.int64)
    n_open = n_all = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        size = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if (size > limits).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds the capacities of a sequence")
        after = left[:, :n_open] - size[:, None]
        fits = np.flatnonzero((after >= 0).all(axis=0))
        if len(fits):
            rest = after[:, fits] * scale[:, None]
            at = fits[np.argmin((rest * rest).sum(axis=0))]
        else:
            if n_open == left.shape[1]:
                left, name = np.concatenate([left, np.empty_like(left)], axis=1), np.concatenate([name, np.empty_like(name)])
            at = n_open
            left[:, at], name[at] = limits, n_all
            n_open, n_all = n_open + 1, n_all + 1
        sequence[i], offset[i] = name[at], capacities.tokens - left[0, at]
        left[:, at] -= size
        if left[0, at] < 1 or left[1, at] < 1:  # full: the last open one takes its place
            n_open -= 1
            left[:, at], name[at] = left[:, n_open], name[n_open]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacities: Capacities = Capacities(), group_pieces: int = 20_000) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...).

    Pieces of a sequence lie gapless from offset 0. ``group_pieces`` is about how many pieces are
    packed together; it bounds a task's memory and isn't a limit on the data. An empty table gives
    an empty table.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    keys = [F.col(c) for c in ("doc_id", "piece")]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"])
        sequence, offset = best_fit(group["length"].to_numpy(), capacities)
        number = int(group["__group"].iloc[0])
        return group.drop(columns="__group").assign(sequence_id=(number << 32) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("__group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
        .groupBy("__group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(documents: DataFrame, vocabulary: str, capacities: Capacities = Capacities(), keep_ids: bool = False) -> DataFrame:
    """Tokenise documents (doc_id, text), cut them into pieces and pack those into sequences."""
    return pack_pieces(materialize(token_pieces(documents, vocabulary, capacities.tokens, keep_ids=keep_ids), "pieces"), capacities)
