"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

One set of word weights is shared by all grades; ordered thresholds on the weighted sum separate each
grade from the next. The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.batches import with_computed, word_hashes
from playloom.llm.decontaminate import plain_words

# At most so many graded documents are used for fitting, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 6000
# Words with a weight, and in how many training documents a word must stand to get one.
MAX_WORDS, LEAST_DOCUMENTS = 256, 4
# Expected severity from which a text counts as toxic.
TOXIC_FROM = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Sorted hashes of the weighted words, their weights, and the ordered thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, found: np.ndarray) -> float:
        """Expected grade of a text with the given distinct word hashes: the sum over
        grades above 0 of the probability to reach them."""
        total = self.weights[np.isin(self.words, found)].sum()
        return float(_sigmoid(total - self.thresholds).sum())


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_words(text: str | None) -> np.ndarray:
    return np.unique(word_hashes(plain_words(text)))


def _fit_thresholds(x: np.ndarray, grade: np.ndarray, grades: int, penalty: float = 1e-3, steps: int = 1500):
    """Maximum-likelihood weights and thresholds. Thresholds stay ordered, as gaps between them are exponentials."""
    n, k = x.shape[0], grades - 1
    w, first, gaps = np.zeros(x.shape[1]), 0.0, np.zeros(k - 1)
    mean = [np.zeros(len(w) + k), np.zeros(len(w) + k)]
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        score = x @ w
        upper, lower = _sigmoid(edges[grade + 1] - score), _sigmoid(edges[grade] - score)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = np.array([(up[grade == c].sum() - down[grade == c + 1].sum()) / n for c in range(k)])
        slope = np.concatenate([x.T @ (down - up) / n - penalty * w, [by_cut.sum()],
                                np.exp(gaps) * np.cumsum(by_cut[::-1])[::-1][1:]])
        mean[0] = 0.9 * mean[0] + 0.1 * slope
        mean[1] = 0.999 * mean[1] + 0.001 * slope ** 2
        move = 0.02 * (mean[0] / (1 - 0.9 ** step)) / (np.sqrt(mean[1] / (1 - 0.999 ** step)) + 1e-9)
        w, first, gaps = w + move[:len(w)], first + move[len(w)], gaps + move[len(w) + 1:]
    return w, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def fit_severity_model(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       grade_col: str = "grade", max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Fit on documents with a grade from 0 (harmless) up, at most ``max_rows`` of them.

    The weighted words are those whose share among documents of higher grades differs most from that among harmless ones.
    Without documents both harmless and not, every text has the expected severity 0.
    """
    known = (grades.where(F.col(id_col).isNotNull() & (F.col(grade_col) >= 0)).select(id_col, F.col(grade_col).cast("int").alias("grade"))
             .orderBy(F.xxhash64(id_col), "grade").limit(max_rows))
    rows = with_computed(docs.select(id_col, text_col).join(F.broadcast(known), id_col), [text_col], "words binary",
                         lambda: lambda text: (text_words(text).tobytes(),)).select("grade", "words").collect()
    rows.sort(key=lambda r: (r.grade, r.words))
    grade = np.array([r.grade for r in rows], np.int64)
    if not (grade > 0).any() or not (grade == 0).any():
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([40.0]))
    texts = [np.frombuffer(r.words, np.uint64) for r in rows]
    words, times = np.unique(np.concatenate(texts), return_counts=True)
    words = words[times >= LEAST_DOCUMENTS]
    among = {high: np.bincount(np.searchsorted(words, part[np.isin(part, words)]), minlength=len(words)) + 0.5
             for high in (True, False) for part in [np.concatenate([t for t, g in zip(texts, grade) if (g > 0) == high])]}
    n_high = (grade > 0).sum()
    shares = among[True] / (n_high + 1), among[False] / (len(grade) - n_high + 1)
    best = np.sort(np.argsort(-np.abs(np.sqrt(shares[0]) - np.sqrt(shares[1])), kind="stable")[:MAX_WORDS])
    words = words[best]
    x = np.stack([np.isin(words, t) for t in texts]).astype(float)
    weights, thresholds = _fit_thresholds(x, grade, int(grade.max()) + 1)
    return SeverityModel(words, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, toxic_from: float = TOXIC_FROM, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity DOUBLE``, the expected grade, and ``toxic BOOLEAN``. One pass, no shuffle.

    A text without words, or null, has severity 0. Columns of these names are replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        model = shared.value

        def score(text):
            found = text_words(text)
            severity = model.expected(found) if len(found) else 0.0
            return severity, severity >= toxic_from
        return score

    return with_computed(docs, [text_col], "severity double, toxic boolean", build)
