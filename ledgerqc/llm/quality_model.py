"""Text quality scores from a small convolutional network over bytes, in numpy.

Every byte is read as its eight bits. Learned filters run over overlapping
chunks of ``CHUNK`` bytes, one chunk starting every ``STEP`` bytes, so together
they cover the whole text. Each filter's largest response in the text is kept,
and a logistic unit combines these into one probability. The network is trained
on a bounded sample of labelled texts; filters start as chunks of those texts.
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

CHUNK = 12
STEP = 4
FILTERS = 24
EPOCHS = 8
BATCH = 32
#: Texts are read in pieces, whose arrays fit the processor's cache.
PIECE_BYTES = 1 << 15


class QualityNetwork(NamedTuple):
    """``filters`` (bits of a chunk x filter), their ``offsets``, and the ``weights`` and ``bias`` of the last unit."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each step of the texts laid end to end, and each text's first step.

    Texts are filled up with zero bits so that no chunk touches two of them.
    """
    steps = -(-np.diff(offsets) // STEP) + CHUNK // STEP
    first = np.concatenate(([0], np.cumsum(steps)))
    laid = np.zeros(first[-1] * STEP, dtype=np.uint8)
    real = np.zeros(len(laid), dtype=bool)
    for i, at in enumerate(first[:-1] * STEP):
        size = offsets[i + 1] - offsets[i]
        laid[at : at + size] = data[offsets[i] : offsets[i + 1]]
        real[at : at + size] = True
    table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1
    bits = table[laid]
    bits[~real] = 0
    return bits.reshape(-1, STEP * 8), first[:-1]


def _responses(bits: np.ndarray, network: QualityNetwork) -> np.ndarray:
    """Every filter's response to the chunk that starts at each step."""
    parts = network.filters.reshape(CHUNK // STEP, STEP * 8, -1)
    n = len(bits)
    total = bits @ parts[0] + network.offsets.astype(np.float32)
    for j in range(1, len(parts)):
        total[: n - j] += bits[j:] @ parts[j]
    return total


def _probability(pooled: np.ndarray, network: QualityNetwork) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ network.weights + network.bias, -30, 30)))


def fit_quality(sample: Sample, seed: int = 0) -> QualityNetwork:
    """Trains the network; with labels of one kind only, every text gets that label's score, without labels 0."""
    y, rng = sample.labels, np.random.default_rng(seed)
    shape = (CHUNK * 8, FILTERS)
    if len(set(y.tolist())) < 2:
        bias = 30.0 if len(y) and y[0] == 1 else -30.0
        return QualityNetwork(np.zeros(shape, np.float32), np.zeros(FILTERS), np.zeros(FILTERS), np.array(bias))
    texts = [np.frombuffer(t.encode(), dtype=np.uint8) for t in sample.texts]
    filters = np.zeros(shape, dtype=np.float32)
    for f in range(FILTERS):
        text = texts[rng.choice(np.flatnonzero(y == f % 2))]
        bits, _ = _padded(text, np.array([0, len(text)]))
        at = rng.integers(max(len(bits) - 2 * CHUNK // STEP, 1))
        filters[:, f] = bits[at : at + CHUNK // STEP].ravel()[: CHUNK * 8] / (CHUNK * 2)
    net = QualityNetwork(filters, np.full(FILTERS, -1.0), rng.normal(0, 0.1, FILTERS), np.zeros(()))
    moments = [(np.zeros_like(p, dtype=float), np.zeros_like(p, dtype=float)) for p in net]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), BATCH):
            step += 1
            rows = order[low : low + BATCH]
            slopes = _slopes([texts[i] for i in rows], y[rows], sample.weights[rows], net)
            rate = 0.01 * (1 - epoch / EPOCHS)
            changed = []
            for p, slope, (first, second) in zip(net, slopes, moments, strict=True):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                change = (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                changed.append((p - rate * change).astype(p.dtype))
            net = QualityNetwork(*changed)
    return net


def _slopes(texts: list[np.ndarray], y: np.ndarray, weights: np.ndarray, net: QualityNetwork) -> tuple:
    """How the weighted log loss changes with each parameter; only the chunk with a filter's peak has a part in it."""
    bits, first = _padded(np.concatenate(texts), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    response = _responses(bits, net)
    ends = np.append(first[1:], len(bits))
    peak = np.array([low + response[low:high].argmax(0) for low, high in zip(first, ends, strict=True)])
    pooled = response[peak, np.arange(FILTERS)]
    error = weights * (_probability(pooled, net) - y) / len(y)
    back = error[:, None] * net.weights * (pooled > 0)
    padded = np.concatenate((bits, np.zeros((CHUNK // STEP, STEP * 8), np.float32)))
    chunks = padded[peak[:, :, None] + np.arange(CHUNK // STEP)].reshape(*peak.shape, -1)
    return (
        np.einsum("tf,tfk->kf", back, chunks), back.sum(0),
        error @ np.maximum(pooled, 0) + 1e-4 * net.weights, error.sum(),
    )


def _peaks(data: np.ndarray, offsets: np.ndarray, network: QualityNetwork) -> np.ndarray:
    """Each filter's largest response in each text."""
    bits, first = _padded(data, offsets)
    return np.maximum.reduceat(_responses(bits, network), first)


def _peaks_of_long_text(data: np.ndarray, network: QualityNetwork) -> np.ndarray:
    """The same for one text, piece by piece; pieces overlap by the chunks that would be cut."""
    peaks = []
    for low in range(0, len(data), PIECE_BYTES):
        piece = data[low : low + PIECE_BYTES + CHUNK]
        bits, _ = _padded(piece, np.array([0, len(piece)]))
        last = low + len(piece) == len(data)
        peaks.append(_responses(bits, network)[: None if last else PIECE_BYTES // STEP].max(0))
    return np.max(peaks, axis=0)[None]


def score_quality(texts: pa.Array, network: QualityNetwork) -> np.ndarray:
    """Probability that each whole text is of good quality."""
    scores = []
    for part in slices(texts, PIECE_BYTES):
        long = len(part.data) > PIECE_BYTES
        pooled = _peaks_of_long_text(part.data, network) if long else _peaks(part.data, part.offsets, network)
        scores.append(_probability(pooled, network))
    return np.concatenate([np.zeros(0), *scores])


def quality(text: Column, network: QualityNetwork) -> Column:
    """Score from 0 to 1 of each whole text; NULL counts as an empty text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_quality(texts, network))

    return score(text)
