"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import with_batch_columns
from medledger.llm.samples import labelled_texts

UNDETERMINED = "und"
HELD_OUT = 4  # every fourth sampled text of a language measures its floors
LOW_QUANTILE = 0.05


def ngram_counts(text: str, buckets: int, chars_at_once: int = 1_000_000) -> np.ndarray:
    """Hashed counts of the text's letter 1- to 3-grams, over lower-case letters and word borders.

    A long text is counted part by part; each part also completes the n-grams that the one before it began.
    """
    lowered = f" {text.lower()} "
    counts, tail = np.zeros(buckets, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(lowered), chars_at_once):
        codes = np.frombuffer(lowered[start : start + chars_at_once].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        # everything that is neither an ASCII letter nor beyond ASCII is one word border
        codes = np.append(tail, np.where((codes > 127) | ((codes > 96) & (codes < 123)), codes, 32))
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        two = codes[:-1] * 8191 + codes[1:]
        three = two[:-1] * 8191 + codes[2:]
        known = len(tail)
        keys = np.concatenate([codes[known:], two[max(known - 1, 0) :] + 7, three[max(known - 2, 0) :] + 13])
        counts += np.bincount(((keys * 0x9E3779B1) >> 15) % buckets, minlength=buckets)
        tail = codes[-2:]
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The unit vector of a text's counts."""
    vector = (np.log1p(counts) * idf).astype(np.float32)
    norm = np.linalg.norm(vector)
    return vector / norm if norm else vector


def _level(different: int) -> int:
    """The level of length of a text with so many different n-grams; repeating a text does not raise it much."""
    return int(different).bit_length()


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids, their languages and the least cosines accepted.

    ``floors`` has a row per centroid and a column per level of length.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is too far from all of them."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        counts = ngram_counts(text, len(self.idf))
        cosines = self.centroids @ _weighted(counts, self.idf)
        best = int(cosines.argmax())
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(score < self.floors[best, _level(np.count_nonzero(counts))])


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters by cosine; starts are spread over the rows."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) for c in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _floors(texts: list[str], centroids: np.ndarray, idf: np.ndarray, share: float) -> np.ndarray | None:
    """The least cosine to accept at each level of length: ``share`` of what all but a few of ``texts`` reach.

    The texts count whole and cut to each power of two, so short lengths are measured too. A level that no
    text meets lies between its neighbours.
    """
    reached: dict[int, list[float]] = {}
    for text in texts:
        for piece in {text[: 1 << n] for n in range(1, len(text).bit_length() + 1)}:
            if any(map(str.isalpha, piece)):
                counts = ngram_counts(piece, len(idf))
                reached.setdefault(_level(np.count_nonzero(counts)), []).append(float((centroids @ _weighted(counts, idf)).max()))
    levels = sorted(reached)
    low = [share * np.quantile(reached[level], LOW_QUANTILE) for level in levels]
    return np.interp(np.arange(_level(len(idf)) + 1), levels, low) if levels else None


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample: int = 1000,
                         sample_chars: int = 24_000_000, buckets: int = 4096, clusters: int = 4, floor_share: float = 0.8) -> LanguageModel:
    """Fit centroids on a bounded sample of the labelled texts.

    The sample holds whole texts, those of the ``sample`` rows of each language whose ``key`` hashes lowest, with ``sample_chars``
    characters in all at most (see :func:`~medledger.llm.samples.labelled_texts`). Rows without text, letters or
    language teach nothing; without any rows the model knows no language. A quarter of the sample is kept
    from the centroids. ``floor_share`` of the cosine that all but a twentieth of these texts reach to their
    own language is the least that is accepted, for each language and length of text.
    """
    texts: dict[str, list[str]] = {}
    for r in labelled_texts(labelled, key, text, language, sample, sample_chars):
        if any(map(str.isalpha, r.t)):
            texts.setdefault(str(r.label), []).append(r.t)
    if not texts:
        return LanguageModel(np.ones(buckets), np.zeros((0, buckets)), [], np.zeros((0, 1)))
    seen = sum((ngram_counts(t, buckets) > 0).astype(int) for own in texts.values() for t in own)
    idf = (np.log((1 + sum(map(len, texts.values()))) / (1 + seen)) + 1).astype(np.float32)
    # one language at a time, so that memory does not grow with their number
    centroids, languages, floors = [], [], []
    for name in sorted(texts):
        fitted = [t for i, t in enumerate(texts[name]) if i % HELD_OUT != HELD_OUT - 1]
        own = _cluster(np.stack([_weighted(ngram_counts(t, buckets), idf) for t in fitted]), clusters)
        centroids.append(own)
        languages += [name] * len(own)
        floors += [_floors(texts[name][HELD_OUT - 1 :: HELD_OUT], own, idf, floor_share)] * len(own)
    # a language with too few texts to hold any out takes the lowest floors of the others
    measured = [f for f in floors if f is not None]
    lowest = np.min(measured, axis=0) if measured else np.zeros(_level(buckets) + 1)
    return LanguageModel(idf, np.concatenate(centroids).astype(np.float32), languages, np.stack([lowest if f is None else f for f in floors]))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each whole text.

    A null text or one without letters is ``und`` and rejected with score 0. A text farther from
    every centroid than the model allows keeps its nearest language but is marked as rejected.
    Existing columns of these names are replaced; an empty table gives an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        predict = shared.value.predict
        return lambda texts: list(map(list, zip(*[predict(t.as_py()) for t in texts]))) or [[], [], []]

    return with_batch_columns(df, [text], "lang_pred string, score double, rejected boolean", make, drop_inputs=drop_text)


def is_held_out(key: str | Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key's text falls into the fold that is kept for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
