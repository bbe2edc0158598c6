"""Tell the language of a text by which language's texts help most to compress it.

For every language, a zstandard dictionary holds raw text of that language. A text is compressed
with each of them; the smallest result names the language. Where the two smallest are nearly the
same size, the answer is marked as rejected. Upper case is read as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
#: Long texts are compressed in blocks of so many bytes, or they would serve as their own dictionary.
BLOCK_BYTES = 8192


def language_samples(documents: DataFrame, per_language: int = 256, sample_bytes: int = 256) -> dict[str, bytes]:
    """Dictionary content for each non-null ``lang``, the commonest language first: the starts of some documents.

    This is the only sample taken: ``per_language`` times ``sample_bytes`` characters for a
    language, from the documents (doc_id, text, lang) with the least hashes of their ids. Many short samples
    are better than few long ones, as a copy of a sampled text would look like its language.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (
        known.select("lang", "doc_id", F.substring("text", 1, sample_bytes).alias("text"))
        .withColumn("place", F.row_number().over(by_hash))
        .filter(F.col("place") <= per_language)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda s: s["text"]), "\n"))
        .collect()
    )
    texts = dict(map(tuple, rows))
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").select("lang").collect()
    return {r["lang"]: texts[r["lang"]].lower().encode() for r in common}


def identify_languages(documents: DataFrame, samples: dict[str, bytes], min_margin: float = 0.02, level: int = 6) -> DataFrame:
    """The likeliest language of each whole text.

    Returns doc_id, lang_pred, score and rejected, one row for each row of ``documents`` (doc_id,
    text; other columns are ignored). ``score`` is the share by which the best language's size
    lies below the second best's, from 0 to 1; below ``min_margin`` the answer is rejected. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if there are no
    samples. Equal sizes go to the language that comes first in ``samples``.
    """
    names = [*samples]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionaries = [
            zstandard.ZstdCompressionDict(samples[n], dict_type=zstandard.DICT_TYPE_RAWCONTENT) for n in names
        ]
        coders = []
        for dictionary in dictionaries:
            dictionary.precompute_compress(level)
            coders.append(zstandard.ZstdCompressor(
                dict_data=dictionary, level=level, write_content_size=False, write_checksum=False, write_dict_id=False
            ))
        for batch in batches:
            best, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if not names or not text or not LETTER.search(text):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                data = text.lower().encode()
                blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in coders])
                order = np.argsort(sizes, kind="stable")
                best.append(names[order[0]])
                scores.append(float(1 - sizes[order[0]] / sizes[order[1]]) if len(order) > 1 else 1.0)
            rejected = pa.array([s < min_margin for s in scores], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()), rejected],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )
