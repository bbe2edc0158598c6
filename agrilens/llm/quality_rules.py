"""Filter documents by thresholds that adapt to each language and source.

What is normal differs between languages and sources, so no threshold is fixed: for every
measure, each (lang, source) group gets a mergeable quantile sketch, and a document fails where it
lies far outside its group's middle half. Sketches have a bounded size and are merged from partial
ones, so a group of any size never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.text_statistics import text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: measure -> (expression, the least spread that a group counts as having). The least spread keeps
#: groups of very even documents from failing small deviations.
MEASURES: dict[str, tuple[str, float]] = {
    "symbols_per_char": ("n_symbols / word_chars", 0.01),
    "chars_per_word": ("word_chars / n_words", 1.0),
    "upper_share": ("n_upper / word_chars", 0.05),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.15),
}


def base_failed() -> Column:
    """Too few words, or too many of them in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def apply_quality_rules(documents: DataFrame, reach: float = 4.0, sketch_k: int = 400) -> DataFrame:
    """Judge each document (doc_id, text, lang, source) against its group's own thresholds.

    A document is kept unless ``base_failed`` holds or a measure lies more than ``reach`` times the
    group's interquartile range outside its quartiles. The sketches cover the documents that pass
    the base rule, so that junk doesn't set the thresholds.

    Returns doc_id, the counts of ``text_statistics``, base_failed, failed_measures (names, in
    order) and kept, one row for each input row. A null text has no words and fails the base rule.
    Null languages and sources are groups like any other. Other columns are ignored.
    """
    counted = materialize(text_statistics(documents, "lang", "source"), "text-statistics")
    measured = counted.select(
        "*", base_failed().alias("base_failed"),
        *(F.when(F.col("n_words") > 0, F.expr(e)).alias(m) for m, (e, _) in MEASURES.items()),
    )
    sketches = (
        measured.filter(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(*(F.kll_sketch_agg_double(m, sketch_k).alias(m) for m in MEASURES))
    )

    def fence(measure: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        room = reach * F.greatest(high - low, F.lit(least))
        return F.struct((low - room).alias("low"), (high + room).alias("high")).alias(f"{measure}_fence")

    fences = sketches.select(
        F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"),
        *(fence(m, least) for m, (_, least) in MEASURES.items()),
    )
    same_group = F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source"))
    failed = F.array_compact(F.array(*(
        F.when(~F.col(m).between(F.col(f"{m}_fence.low"), F.col(f"{m}_fence.high")), F.lit(m)) for m in MEASURES
    )))
    return measured.join(fences, same_group, "left").select(
        *(c for c in counted.columns if c not in ("lang", "source")),
        "base_failed", failed.alias("failed_measures"), (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"),
    )
