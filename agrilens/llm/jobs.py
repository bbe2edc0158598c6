"""The corpus operators applied to a folder of tables: documents, labels, embeddings, conversations.

Each job takes (spark, source folder) and returns one row per document, vector, conversation or
piece, with digests of long results in place of the texts themselves.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.llm import (
    byte_pairs,
    chat_format,
    filter_audit,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    vector_codes,
    vector_dedup,
    word_repeats,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, picked by a checksum of their id, that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_documents(table(spark, source_dir, "documents"), words=4, percent=85)


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses to documents that share them, with a digest of the rest."""
    kept = line_dedup.drop_shared_lines(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those not held out."""
    scores = quality_classifier.score_quality(
        table(spark, source_dir, "documents"), table(spark, source_dir, "labels"), learn_from=~held_out()
    )
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the rules of their language and source, with the counts behind the verdict."""
    return quality_rules.apply_quality_rules(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_measures",
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, in strings of 400 bytes, with a digest of the rest."""
    cleared = substring_dedup.remove_repeated_strings(table(spark, source_dir, "documents"))
    return cleared.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.octet_length("kept").cast("long").alias("n_kept"),
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    documents = table(spark, source_dir, "documents")
    samples = language_id.language_samples(documents.filter(~held_out()))
    found = language_id.identify_languages(documents, samples)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the text that comes back."""
    return byte_pairs.encode_documents(table(spark, source_dir, "documents"), vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each token piece of each document lies in the training sequences."""
    return packing.pack_documents(table(spark, source_dir, "documents"), vocabulary())


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many near duplicates each vector has, and whether it is the one that stays of its group."""
    found = vector_dedup.near_duplicate_vectors(table(spark, source_dir, "embeddings"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and digest what the output gives back."""
    turns = conversations.select("conv_id", "turn", "role", F.array(chat_format.part("text", F.col("text"))).alias("content"))
    read = chat_format.format_conversations(turns).select(
        "conv_id", "formatted", chat_format.parse_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("segments")).alias("loss"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each filter removes, per language, at every step of every order of the filters."""
    return filter_audit.filter_interactions(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """A short code for each vector, what it loses, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(table(spark, source_dir, "embeddings"))
    written = ",".join(str(component) for codebook in codebooks for component in codebook.ravel())
    digest = hashlib.sha256(written.encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in passages that an earlier one has, with a digest of the rest."""
    cleared = word_repeats.remove_repeated_passages(table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cleared.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
