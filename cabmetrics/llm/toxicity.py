"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A text is described by its distinct words: each adds one to the features of the word itself
and of its first four and five letters, so inflected and compounded insults share evidence.
One weight vector serves all grades; an ordered threshold for each grade says how much
evidence it takes. The result is the expected grade, from 0 (clean) upwards.

A null or empty text has no evidence and gets the severity of a text without any known word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.units import Memory, released

FEATURES = 1 << 18
# Expected grade from which a document counts as toxic.
TOXIC = 0.6
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    named = (word, f"4:{word[:4]}", f"5:{word[:5]}")
    return [zlib.crc32(name.encode()) % FEATURES for name in named]


def words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """``P(grade > k) = logistic(evidence - thresholds[k])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def evidence(self, word: str) -> float:
        return float(self.weights[word_features(word)].sum())

    def expected(self, evidence: np.ndarray) -> np.ndarray:
        return _chance(evidence[:, None] - self.thresholds).sum(axis=1)


def fit(texts: list[str | None], grades: list[int], rounds: int = 500, sparsity: float = 2e-4) -> SeverityModel:
    """Fit by accelerated proximal gradient steps; ``sparsity`` weighs the L1 penalty.

    Without two different grades there is nothing to learn, and every text is graded 0.
    """
    grades = np.array(grades, np.int64)
    if len(set(grades.tolist())) < 2:
        return SeverityModel(np.zeros(FEATURES), np.array([30.0]))
    rows, columns = [], []
    for i, text in enumerate(texts):
        found = [f for word in words(text) for f in word_features(word)]
        rows.append(np.full(len(found), i))
        columns.append(np.array(found, np.int64))
    row, column = np.concatenate(rows), np.concatenate(columns)
    frequent = np.bincount(column, minlength=FEATURES)[column] >= 3
    row, column = row[frequent], column[frequent]
    kept, column = np.unique(column, return_inverse=True)
    above = (grades[:, None] > np.arange(grades.max())).astype(float)
    # Both classes of each threshold weigh the same, however rare the higher grades are.
    share = np.clip(above.mean(axis=0), 1e-6, 1 - 1e-6)
    weight = np.where(above > 0, 0.5 / share, 0.5 / (1 - share)) / len(grades) / above.shape[1]
    w = ahead = np.zeros(len(kept))
    cuts = cuts_ahead = np.linspace(0.5, 1.5, above.shape[1])
    size = np.bincount(row, minlength=len(grades))
    step, momentum = 4.0 / max(1.0, float(np.quantile(size, 0.9))), 1.0
    for _ in range(rounds):
        evidence = np.bincount(row, ahead[column], len(grades))
        slope = (_chance(evidence[:, None] - cuts_ahead) - above) * weight
        moved = ahead - step * np.bincount(column, slope.sum(axis=1)[row], len(kept))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        new_cuts = np.maximum.accumulate(cuts_ahead + step * slope.sum(axis=0))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / after
        ahead, cuts_ahead = new + pull * (new - w), new_cuts + pull * (new_cuts - cuts)
        w, cuts, momentum = new, new_cuts, after
    weights = np.zeros(FEATURES)
    weights[kept] = w
    return SeverityModel(weights, cuts)


def severity_grades(texts: list[str | None], toxic: list[int]) -> list[int]:
    """Grades from yes/no labels: 0 clean, 1 toxic, 2 toxic with more of the telling words than
    half of the toxic texts have. Telling words occur in several toxic texts and in no clean one."""
    in_toxic, in_clean = {}, set()
    sets = [words(text) for text in texts]
    for found, label in zip(sets, toxic):
        if label:
            for word in found:
                in_toxic[word] = in_toxic.get(word, 0) + 1
        else:
            in_clean |= found
    telling = {word for word, n in in_toxic.items() if n >= 3 and word not in in_clean}
    counts = [len(found & telling) if label else -1 for found, label in zip(sets, toxic)]
    middle = np.median([n for n in counts if n >= 0] or [0])
    return [0 if n < 0 else 1 + int(n > middle) for n in counts]


def train(docs: DataFrame, labels: DataFrame, *, rows_per_label: int = 1500) -> SeverityModel:
    """Fit on at most ``rows_per_label`` toxic and as many clean documents, drawn by a hash of
    their ids. Only the drawn rows reach the driver; labels that are null are not used."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    drawn = [
        labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        for label in (0, 1)
    ]
    drawn = F.broadcast(drawn[0].union(drawn[1]))  # at most 2 * rows_per_label short rows
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(drawn, "doc_id")
    found = sorted((row.doc_id, row.text or "", row.toxic) for row in texts.collect())
    sample, toxic = [text for _, text, _ in found], [label for _, _, label in found]
    return fit(sample, severity_grades(sample, toxic))


def with_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text", to: str = "severity") -> DataFrame:
    """Add the expected grade of each text as column ``to``, replacing one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size

    @F.arrow_udf("double")
    def severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = Memory(shared.value.evidence, 200_000)
        for texts in released(batches):
            found = np.array([sum(map(evidence.__getitem__, words(t.as_py()))) for t in texts], float)
            yield pa.array(shared.value.expected(found), pa.float64())

    return docs.withColumn(to, severity(F.col(text_column)))
