"""From raw documents to packed training sequences, one written stage after another.

Every stage takes (spark, documents, source folder). All but the last return documents with the
same columns, so stages can be left out or put in another order.

Documents need a doc_id; rows without one leave at the first stage. Null texts become empty, and an empty table
passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm import jobs, line_dedup, ngram_join, packing, quality_classifier, substring_dedup

MIN_QUALITY = 0.5
#: Passages that count as repeated: fifty words of four letters and a space.
PASSAGE_BYTES = 50 * 5


def others(documents: DataFrame) -> list[str]:
    """The columns that a change of texts leaves as they are."""
    return [c for c in documents.columns if c not in ("doc_id", "text", "n_chars")]


def with_texts(changed: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """Documents with new texts, their lengths, and the columns that were carried along."""
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.select(*((new[c] if c in new else F.col("carried")[c]).alias(c) for c in columns))


def keep(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is among ``ids``."""
    return documents.join(ids.select("doc_id"), "doc_id", "left_semi").select(*documents.columns)


def drop_low_quality(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below MIN_QUALITY."""
    scores = quality_classifier.score_quality(documents, jobs.table(spark, source_dir, "labels"), ~jobs.held_out())
    return keep(documents, scores.filter(F.col("score") >= MIN_QUALITY))


def drop_shared_lines(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Take long lines out of all but one of the documents that share them."""
    kept = line_dedup.drop_shared_lines(documents, carry=others(documents))
    return with_texts(kept, F.col("text"), documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    groups = ngram_join.similar_documents(documents)
    return keep(documents, groups.filter(F.col("doc_id") == F.col("component_id")))


def drop_repeated_strings(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Cut out long passages that stand in other places too."""
    cleared = substring_dedup.remove_repeated_strings(documents, PASSAGE_BYTES, whole_characters=True, carry=others(documents))
    return with_texts(cleared, F.col("kept").cast("string"), documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Place the token pieces of all documents in training sequences."""
    return packing.pack_documents(documents, jobs.vocabulary())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_strings),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written and read again."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, source_dir), name.replace(" ", "-"))
    return documents
