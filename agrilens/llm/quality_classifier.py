"""Score documents for quality with a kernel model over simple text statistics.

Random Fourier features turn a Gaussian kernel into a plain linear model: features are fixed random
cosines of the standardised statistics. Ridge regression then needs only sums over the labelled
rows, which every partition builds on its own and which have the same size however many rows there
are. Isotonic calibration turns raw scores into the share of good documents seen at that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize
from agrilens.llm.text_statistics import text_statistics

N_FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Raw scores are counted on this grid for the calibration.
SCORE_BINS = 1000

INPUTS = {
    "log_words": "log1p(n_words)",
    "chars_per_word": "least(word_chars / greatest(n_words, 1), 50)",
    "symbol_share": "n_symbols / greatest(n_chars, 1)",
    "mark_share": "n_marks / greatest(n_chars, 1)",
    "upper_share": "n_upper / greatest(n_chars, 1)",
    "digit_share": "n_digits / greatest(n_chars, 1)",
    "letter_share": "least(n_letters / greatest(n_chars, 1), 2)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / n_lines",
    "distinct_share": "n_distinct_words / greatest(sqrt(n_words), 1)",
    "words_per_line": "log1p(n_words / n_lines)",
}


@dataclass(frozen=True)
class QualityModel:
    """All that scoring needs; its size doesn't depend on the data."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, inputs: np.ndarray) -> np.ndarray:
        angles = ((inputs - self.mean) / self.deviation) @ self.frequencies + self.phases
        return np.column_stack([np.cos(angles) * math.sqrt(2 / len(self.phases)), np.ones(len(inputs))])

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        return self.features(inputs) @ self.weights

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(inputs), self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.concatenate([np.full(n, v) for v, _, n in blocks])


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False) for n in names])


def quality_inputs(documents: DataFrame, *keep: str) -> DataFrame:
    """The model's inputs for each document, with ``keep`` columns."""
    counts = text_statistics(documents, *keep)
    return counts.select("doc_id", *keep, *(F.expr(e).cast("double").alias(n) for n, e in INPUTS.items()))


def fit_quality_model(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on rows of INPUTS and ``quality`` (0 or 1); rows with another or no label are left out.

    Without any labelled row every score is 0.5.
    """
    names = [*INPUTS]
    labelled = labelled.filter(F.col("quality").isin(0, 1)).select(*names, F.col("quality").cast("double"))
    stats = labelled.agg(
        F.count(F.lit(1)), *(F.avg(n) for n in names), *(F.stddev_pop(n) for n in names)
    ).first()
    rng = np.random.default_rng(seed)
    d = len(names)
    if not stats[0]:
        return QualityModel(np.zeros(d), np.ones(d), np.zeros((d, 1)), np.zeros(1), np.zeros(2),
                            np.array([0.0]), np.array([0.5]))
    deviation = np.array(stats[1 + d :], float)
    blank = QualityModel(
        np.array(stats[1 : 1 + d], float), np.where(deviation > 1e-9, deviation, 1.0),
        rng.normal(0, 1 / KERNEL_WIDTH, (d, N_FEATURES)), rng.uniform(0, 2 * math.pi, N_FEATURES),
        np.zeros(N_FEATURES + 1), np.zeros(1), np.zeros(1),
    )
    side = N_FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side + 1))
        for batch in batches:
            z = blank.features(_matrix(batch, names))
            total += z.T @ np.column_stack([z, _matrix(batch, ["quality"])])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * (side + 1))
        for batch in batches:
            for one in batch.column(0):
                total += np.frombuffer(one.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # Partial sums are added in a few tasks first, so the driver gets a fixed number of them.
    partial = labelled.mapInArrow(sums, "sums binary").repartition(8).mapInArrow(add, "sums binary").collect()
    total = np.sum([np.frombuffer(r[0]) for r in partial], axis=0).reshape(side, side + 1)
    penalty = RIDGE * stats[0] * np.eye(side) / side
    penalty[-1, -1] = 0
    weights = np.linalg.solve(total[:, :side] + penalty, total[:, side])
    model = QualityModel(blank.mean, blank.deviation, blank.frequencies, blank.phases, weights, blank.knots, blank.levels)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(np.clip(model.raw(_matrix(batch, names)), -1, 2) * SCORE_BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(_matrix(batch, ["quality"])[:, 0])], ["bin", "quality"])

    seen = (
        labelled.mapInArrow(raw, "bin long, quality double").groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("quality").alias("share")).orderBy("bin").collect()
    )
    # One good and one bad imagined document at the ends keep every score off 0 and 1.
    knots = np.array([-1.0, *(r["bin"] / SCORE_BINS for r in seen), 2.0])
    levels = isotonic(np.array([0.0, *(r["share"] for r in seen), 1.0]), np.array([1.0, *(r["n"] for r in seen), 1.0]))
    return QualityModel(model.mean, model.deviation, model.frequencies, model.phases, weights, knots, levels)


def score_inputs(inputs: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """doc_id, ``keep`` columns and score (0 to 1, higher: better) for rows of INPUTS."""
    names = ["doc_id", *keep]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(np.clip(model.score(_matrix(batch, [*INPUTS])), 0, 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(names))), scores], [*names, "score"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.select(*names).schema]
    return inputs.select(*names, *INPUTS).mapInArrow(score, ", ".join([*kinds, "score double"]))


def score_quality(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Fit on the labelled documents for which ``learn_from`` (an expression on doc_id) holds; score all.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality; other columns are ignored.
    Returns doc_id, score and learned_from, one row for each document. Null and empty texts are
    scored too. Null or other labels are left out; a document with several labels counts with each.
    """
    inputs = materialize(quality_inputs(documents), "quality-inputs")
    learned = inputs if learn_from is None else inputs.filter(learn_from)
    model = fit_quality_model(learned.join(labels.select("doc_id", "quality"), "doc_id"))
    return score_inputs(inputs, model)
