"""Text quality by a small convolutional network over bytes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medledger.llm.batches import with_batch_columns
from medledger.llm.samples import labelled_texts

CHUNK, STRIDE = 16, 4  # bytes seen at once, and bytes from one chunk to the next
CHANNELS, FILTERS = 6, 24
BYTES_AT_ONCE = 1 << 18


@dataclass
class QualityNetwork:
    """Byte embedding, filters over chunks, and the weights that combine their largest answers."""

    embedding: np.ndarray  # (256, CHANNELS)
    filters: np.ndarray  # (CHUNK * CHANNELS, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Embedded overlapping chunks of a text's bytes, the last ones filled up with zero bytes."""
        padded = np.zeros(max(0, -(-(len(data) - CHUNK) // STRIDE)) * STRIDE + CHUNK, np.uint8)
        padded[: len(data)] = data
        embedded = self.embedding[padded].ravel()
        windows = np.lib.stride_tricks.sliding_window_view(embedded, CHUNK * CHANNELS)
        return windows[:: STRIDE * CHANNELS]

    def strongest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer over all chunks, and the start of the chunk that gives it."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for at in range(0, max(1, len(data) - CHUNK + STRIDE), BYTES_AT_ONCE):
            answers = self.chunks(data[at : at + BYTES_AT_ONCE + CHUNK - STRIDE]) @ self.filters
            top = answers.argmax(0)
            value = answers[top, np.arange(FILTERS)]
            better = value > best
            best[better], where[better] = value[better], at + top[better] * STRIDE
        return best + self.bias, where

    def score(self, text: str | None) -> float:
        """The probability that a text is of good quality."""
        best, _ = self.strongest(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
        return float(1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ self.weights + self.offset, -60, 60))))


def fit_network(texts: list[str], labels: list[int], steps: int = 20000, rate: float = 0.004, seed: int = 5) -> QualityNetwork:
    """Fit the network by Adam, in small batches, with ``steps`` looks at a text in all.

    Through the maximum only each filter's strongest chunk learns, so a step costs little more than a score.
    The rarer label counts more, up to balance. Without both labels the score is the share of good texts.
    """
    rng = np.random.default_rng(seed)
    net = QualityNetwork(rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32), rng.normal(0, 0.15, (CHUNK * CHANNELS, FILTERS)).astype(np.float32),
                         np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    y = np.array(labels, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        net.weights[:] = 0
        net.offset = float(np.log(share / (1 - share)))
        return net
    cost = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    parts = [net.embedding, net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step, rounds = 0, -(-steps // len(data))
    for turn in range(rounds):
        order = rng.permutation(len(data))
        for begin in range(0, len(order), 16):
            slopes = [np.zeros_like(p) for p in parts]
            for i in order[begin : begin + 16]:
                best, where = net.strongest(data[i])
                active = np.maximum(best, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ net.weights + net.offset, -60, 60))) - y[i]) * cost[i]
                slopes[3] += error * active
                slopes[4] += error
                back = np.where(best > 0, error * net.weights, 0).astype(np.float32)
                padded = np.append(data[i], np.zeros(CHUNK + STRIDE, np.uint8))
                seen = padded[np.minimum(where, len(padded) - CHUNK)[:, None] + np.arange(CHUNK)]
                slopes[1] += (net.embedding[seen].reshape(FILTERS, -1) * back[:, None]).T
                slopes[2] += back
                np.add.at(slopes[0], seen, net.filters.T.reshape(FILTERS, CHUNK, CHANNELS) * back[:, None, None])
            step += 1
            pace = rate * min(1.0, 2 * (1 - turn / rounds))
            for p, slope, m, v in zip(parts, slopes, first, second):
                slope = slope / 16 + 1e-4 * p
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            net.offset = float(parts[4][0])
    return net


def train_quality_network(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 2500, sample_chars: int = 24_000_000) -> QualityNetwork:
    """Fit the network on a bounded sample of whole labelled texts: the ``sample`` rows of each label whose ``key`` hashes lowest.

    The sample has ``sample_chars`` characters at most (see :func:`~medledger.llm.samples.labelled_texts`). Rows
    without text or label teach nothing.
    """
    rows = labelled_texts(labelled, key, text, label, sample, sample_chars)
    return fit_network([r.t for r in rows], [int(r.label) for r in rows])


def score_quality(df: DataFrame, network: QualityNetwork, text: str = "text", score: str = "score", drop_text: bool = False) -> DataFrame:
    """``df`` with the probability (0 to 1) that each whole text is of good quality.

    A null text is scored like an empty one, and repeated rows alike. An existing column named ``score`` is replaced. An empty table gives an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(network)

    def make():
        rate = shared.value.score
        return lambda texts: [[rate(t.as_py()) for t in texts]]

    return with_batch_columns(df, [text], f"{score} double", make, drop_inputs=drop_text)
