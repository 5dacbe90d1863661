"""Quality rules: exact counts per document and a classifier on hashed word and character n-grams.

The classifier is a logistic regression trained on labelled rows. Its scores are calibrated to
probabilities on rows kept out of training, and compared with a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.batches import mixed, space_words, window_hashes, with_computed, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
# Size of the hashed feature space, half for words and half for characters.
FEATURES = 4096
# At most so many labelled documents are used for fitting, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 3000
# Documents with a lower calibrated probability of being good are rejected.
KEEP_FROM = 0.5
_CHARACTERS = 4  # bytes per character n-gram
_BYTE_SLICE = 1 << 16


def _in_half(hashes: np.ndarray) -> np.ndarray:
    """Bucket of each hash, in half the feature space."""
    return (hashes % np.uint64(FEATURES // 2)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed words and word pairs, and of hashed character
    n-grams. A text without words has no features."""
    words = word_hashes(space_words(text))
    if not len(words):
        return np.zeros(FEATURES, np.float32)
    counts = np.bincount(_in_half(np.concatenate([words, window_hashes(words, 2)])), minlength=FEATURES // 2).astype(np.float64)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    grams = np.zeros(FEATURES // 2)
    for at in range(0, len(raw), _BYTE_SLICE):
        part = raw[at:at + _BYTE_SLICE + _CHARACTERS - 1].astype(np.uint64)
        n = len(part) - _CHARACTERS + 1
        if n > 0:
            joined = sum(part[i:i + n] << np.uint64(8 * i) for i in range(_CHARACTERS))
            grams += np.bincount(_in_half(mixed(joined)), minlength=FEATURES // 2)
    return np.sqrt(np.concatenate([counts / counts.sum(), grams / max(1, grams.sum())])).astype(np.float32)


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, repeated lines, words in repeated runs); see ``score_quality``."""
    text = text or ""
    words = space_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    runs = window_hashes(word_hashes(words), REPEAT_WORDS)
    repeated = 0
    if len(runs):
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        edges = np.zeros(len(words) + 1, np.int64)
        edges[starts] += 1
        edges[starts + REPEAT_WORDS] -= 1
        repeated = int(np.count_nonzero(np.cumsum(edges)))
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, found: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * (found @ self.weights) + self.offset)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Weights of a logistic regression by accelerated gradient steps; both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    # The curvature is at most a quarter of the largest squared row length.
    step = np.float32(1 / (0.25 * max(1e-9, (x * x).sum(axis=1).max()) + penalty))
    y, share = y.astype(np.float32), share.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        new = ahead - step * (x.T @ (share * (_sigmoid(x @ ahead) - y)) + np.float32(penalty) * ahead)
        w, ahead = new, new + np.float32(i / (i + 3)) * (new - w)
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on documents labelled 1 (good) or 0 (bad), at most ``max_rows`` of them, a fifth for calibration.

    Without labelled documents of both kinds the model gives every text the probability 1.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(id_col, F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64(id_col), "label").limit(max_rows))
    rows = with_computed(docs.select(id_col, text_col).join(F.broadcast(known), id_col), [text_col], "features binary",
                         lambda: lambda text: (features(text).tobytes(),)).select("label", "features", F.xxhash64(id_col).alias("turn")).collect()
    rows.sort(key=lambda r: (r.turn, r.label, r.features))
    y = np.array([r.label for r in rows], float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(FEATURES), 1.0, 40.0)
    x = np.stack([np.frombuffer(r.features, np.float32) for r in rows])
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    weights = _fit_logistic(x[~held], y[~held], penalty=1e-4, steps=300)
    # Scores of held-out rows show what they are worth; without such rows, those of the training rows do.
    judged = held if held.any() else ~held
    score = x[judged] @ weights
    scale = max(1e-9, float(np.abs(score).max()))
    line = _fit_line(score / scale, y[judged])
    return QualityModel(weights, float(line[0] / scale), float(line[1]))


def _fit_line(score: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and offset of the probability by Newton steps, towards slightly softened labels."""
    good, bad = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x, w = np.stack([score, np.ones_like(score)], axis=1), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * w)
    return w


def score_quality(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM, text_col: str = "text") -> DataFrame:
    """``docs`` with counts, ``quality DOUBLE`` (calibrated probability) and two verdicts. One pass, no shuffle.

    ``n_words`` and ``word_chars`` count words between white space and their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside runs of eight that stand in the text more than once. ``base_failed`` marks texts of
    under 20 words or with more than 30 % such words; they are never ``kept``, others are if ``quality``
    reaches ``keep_from``. A null text counts as empty. Columns of these names are replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        model = shared.value

        def score(text):
            counts = rule_counts(text)
            quality = float(model.probability(features(text)))
            failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
            return *counts, quality, failed, not failed and quality >= keep_from
        return score

    return with_computed(docs, [text_col], "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                         "n_repeat_words bigint, quality double, base_failed boolean, kept boolean", build)
