"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams of its lower-case bytes that occur in it at
all. Each feature is scaled by its naive Bayes log-count ratio, the logarithm
of how much more often it occurs in toxic than in other texts, and a logistic
regression weighs the scaled features. The model is fitted on a bounded sample
of labelled texts and scores whole texts of any length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerqc.llm.labelled import Sample
from ledgerqc.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM_LENGTHS = (4, 5)
FEATURES = 2000
LEAST_TEXTS = 4
TABLE_BITS = 20
STEPS = 300
#: Texts are scanned in small pieces, whose arrays fit the processor's cache.
PIECE_BYTES = 1 << 16
SHRINKAGE = 1e-3


class ToxicityModel(NamedTuple):
    """Packed n-grams in ascending order, the weight of each, and the score's constant part."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def _packed(data: np.ndarray, length: int) -> np.ndarray:
    """The n-gram at each byte as one number that also tells its length; A-Z count as a-z."""
    folded = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    n = max(len(data) - length + 1, 0)
    grams = np.full(n, length, dtype=np.uint64)
    for j in range(length):
        np.left_shift(grams, np.uint64(8), out=grams)
        np.bitwise_or(grams, folded[j : n + j], out=grams)
    return grams


def _grams_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.unique(np.concatenate([_packed(data, n) for n in GRAM_LENGTHS]))


def fit_toxicity(sample: Sample) -> ToxicityModel:
    """Fits the model; with labels of one kind only, every text gets that label's score, without labels 0."""
    y, weights = sample.labels, sample.weights
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if len(y) and y[0] == 1 else -30.0)
    likely = _likely_slots(sample)
    each = [grams[likely[_slot(grams, TABLE_BITS)]] for grams in map(_grams_of, sample.texts)]
    grams, index = np.unique(np.concatenate(each), return_inverse=True)
    row = np.repeat(np.arange(len(each)), [len(x) for x in each])
    toxic = np.bincount(index[y[row] == 1], minlength=len(grams)).astype(float)
    other = np.bincount(index[y[row] == 0], minlength=len(grams)).astype(float)
    ratio, worth = _ratio_and_worth(toxic, other)
    chosen = np.sort(np.argsort(-worth, kind="stable")[:FEATURES])
    place = np.full(len(grams), -1)
    place[chosen] = np.arange(len(chosen))
    has = place[index] >= 0
    x = np.zeros((len(each), len(chosen)), dtype=np.float32)
    x[row[has], place[index[has]]] = ratio[chosen][place[index[has]]]
    slope, bias = _logistic(x, y, weights)
    return ToxicityModel(grams[chosen], slope * ratio[chosen], bias)


def _ratio_and_worth(toxic: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratios from the numbers of texts with each feature, and how much each tells."""
    ratio = np.log((toxic + 1) / (toxic + 1).sum()) - np.log((other + 1) / (other + 1).sum())
    return ratio, np.where(toxic + other >= LEAST_TEXTS, np.abs(ratio) * np.sqrt(toxic + other), 0)


def _likely_slots(sample: Sample) -> np.ndarray:
    """Which hashes of n-grams can be among the best features, so that only these n-grams are held in memory."""
    counts = np.zeros((2, 1 << TABLE_BITS))
    for text, label in zip(sample.texts, sample.labels, strict=True):
        counts[label, _slot(_grams_of(text), TABLE_BITS)] += 1
    worth = _ratio_and_worth(counts[1], counts[0])[1]
    return worth >= max(np.partition(worth, -2 * FEATURES)[-2 * FEATURES], 1e-9)


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with shrunken slopes, by gradient steps of adaptive size."""
    theta, first, second = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        margin = np.clip(x @ theta[:-1].astype(np.float32) + theta[-1], -30, 30)
        error = weights * (1 / (1 + np.exp(-margin)) - y)
        slope = np.append(error.astype(np.float32) @ x / len(y) + SHRINKAGE * theta[:-1], error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _slot(grams: np.ndarray, bits: int = 16) -> np.ndarray:
    """A short hash, to pass over nearly all n-grams that are no features."""
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    known = np.zeros(1 << 16, dtype=bool)
    known[_slot(model.grams)] = True
    scores = []
    for part in slices(texts):
        rows, totals = len(part.offsets) - 1, np.full(len(part.offsets) - 1, model.bias)
        found = [np.zeros(0, np.int64)]
        for low in range(0, len(part.data), PIECE_BYTES):
            for length in GRAM_LENGTHS:
                grams = _packed(part.data[low : low + PIECE_BYTES + length - 1], length)
                at = np.flatnonzero(known[_slot(grams)])
                row = np.searchsorted(part.offsets, at + low, "right") - 1
                inside = at + low + length <= part.offsets[row + 1]
                grams, row = grams[at[inside]], row[inside]
                if len(grams):
                    feature = np.minimum(np.searchsorted(model.grams, grams), len(model.grams) - 1)
                    match = model.grams[feature] == grams
                    found.append(row[match] * len(model.grams) + feature[match])
        once = np.unique(np.concatenate(found))
        if len(once):
            totals += np.bincount(once // len(model.grams), model.weights[once % len(model.grams)], rows)
        scores.append(1 / (1 + np.exp(-np.clip(totals, -30, 30))))
    return np.concatenate([np.zeros(0), *scores])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; NULL and empty texts have no features."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, model))

    return score(text)
