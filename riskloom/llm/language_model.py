"""A linear softmax classifier over mean-pooled hashed subword embeddings (Joulin et al. 2017)."""

from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import arrays

_SUBWORD_BYTES = np.array([2, 3, 4])
_BUCKET_BITS = 18
_DIMENSIONS = 16
_LETTER_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)

_BATCH_SIZE = 32
_EPOCHS = 6
_MIN_STEPS = 600
_LEARNING_RATE = 0.1
# Steps cycle through these subword counts per text, so the model also learns to handle short texts.
_SUBWORDS_PER_STEP = (8, 32, 128)

_CALIBRATION_EVERY = 5
_SHARPNESS_GRID = np.geomspace(0.05, 20, 27)
_HALF_COUNT_GRID = np.geomspace(1, 256, 5)


class Subwords:
    """Hashed byte n-grams of a batch of texts, with each word lower-cased and space-padded."""

    def __init__(self, texts: pa.Array):
        letters = arrays.translate(pc.utf8_lower(texts), _LETTER_BYTES)
        words, self._n_words = arrays.split_words(letters)
        encoded = words.dictionary_encode()
        data, offsets = arrays.raw_bytes(
            pc.binary_join_element_wise(" ", encoded.dictionary, " ", "")
        )
        ngram_counts = np.maximum(np.diff(offsets)[:, None] - _SUBWORD_BYTES + 1, 0)
        starts = arrays.concat_ranges(
            np.repeat(offsets[:-1], len(_SUBWORD_BYTES)), ngram_counts.ravel()
        )
        sizes = np.repeat(
            np.tile(_SUBWORD_BYTES, len(ngram_counts)), ngram_counts.ravel()
        )
        hashes = arrays.read_uint64_at(data, starts, sizes) * arrays.GOLDEN_GAMMA
        self._buckets = (hashes >> 64 - _BUCKET_BITS).view(np.int64)
        self._per_word = ngram_counts.sum(axis=1)
        self._word = encoded.indices.to_numpy().astype(np.int64)
        self._word_starts = arrays.lengths_to_offsets(self._per_word)[:-1]
        self._before_word = arrays.lengths_to_offsets(self._per_word[self._word])
        self._before_text = self._before_word[arrays.lengths_to_offsets(self._n_words)]
        self.counts = np.diff(self._before_text)

    def means(self, columns: np.ndarray) -> np.ndarray:
        """Average each column of per-bucket values over the subwords of each text."""
        text_ids = arrays.segment_ids(self._n_words)
        word_sums = (
            np.add.reduceat(column[self._buckets], self._word_starts)
            for column in columns
        )
        sums = [
            np.bincount(text_ids, values[self._word], len(self.counts))
            for values in word_sums
        ]
        return np.column_stack(sums) / np.maximum(self.counts, 1)[:, None]

    def spread(self, size: int) -> np.ndarray:
        """Sample ``size`` subword buckets evenly across each text that has subwords."""
        non_empty = self.counts > 0
        jitter = arrays.mix64(np.arange(size, dtype=np.uint64)) / 2.0**64
        offsets = (
            self.counts[non_empty, None] * (np.arange(size) + jitter) / size
        ).astype(np.int64)
        positions = self._before_text[:-1][non_empty, None] + offsets
        word_idx = np.searchsorted(self._before_word, positions, side="right") - 1
        return self._buckets[
            self._word_starts[self._word[word_idx]]
            + positions
            - self._before_word[word_idx]
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``embeddings`` has shape (dimensions, buckets), and ``seen`` flags the buckets observed in
    training. The logit scale approaches ``sharpness`` for long texts and is half of that at
    ``half_count`` subwords. A text whose fraction of seen subwords is below ``min_seen`` is treated
    as an unknown language.
    """

    languages: list[str]
    embeddings: np.ndarray
    classifier: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_count: float = 1.0
    min_seen: float = 0.0

    @classmethod
    def fit(
        cls, buckets: np.ndarray, counts: np.ndarray, labels: list[str], seed: int = 0
    ) -> Self:
        """Train on one row of buckets, one subword count and one label per text.

        Every fifth text of each language is held out from training and used for calibration.
        """
        languages, targets = np.unique_inverse(np.array(labels, dtype=object))
        rank = np.empty(len(targets), dtype=np.int64)
        rank[np.argsort(targets, kind="stable")] = arrays.concat_ranges(
            1, np.bincount(targets)
        )
        holdout = rank % _CALIBRATION_EVERY == 0
        embeddings, classifier = _train_sgd(
            buckets[~holdout], targets[~holdout], len(languages), seed
        )
        # Only the classifier's column space affects the logits, and it may have fewer dimensions.
        basis, classifier = np.linalg.qr(classifier)
        seen = np.bincount(buckets[~holdout].ravel(), minlength=1 << _BUCKET_BITS) > 0
        model = cls(
            languages.tolist(),
            basis.T @ embeddings.T,
            classifier,
            seen.astype(np.float32),
        )
        if not holdout.any():
            return model
        return model._calibrated(buckets[holdout], counts[holdout], targets[holdout])

    def _calibrated(
        self, buckets: np.ndarray, counts: np.ndarray, targets: np.ndarray
    ) -> Self:
        """Grid-search the logit scaling that minimizes log loss against Platt-smoothed targets."""
        hidden = np.column_stack([row[buckets].mean(axis=1) for row in self.embeddings])
        smoothing = 1 / (len(targets) + 2)
        n_languages = len(self.languages)
        soft_targets = (
            np.eye(n_languages)[targets] * (1 - smoothing) + smoothing / n_languages
        )
        min_seen = (
            float(np.median(self.seen[buckets].mean(axis=1)) + self.seen.mean()) / 2
        )
        candidates = (
            replace(self, sharpness=sharpness, half_count=half_count, min_seen=min_seen)
            for sharpness, half_count in product(_SHARPNESS_GRID, _HALF_COUNT_GRID)
        )

        def log_loss(model: Self) -> float:
            return -(
                soft_targets * np.log(model._probabilities(hidden, counts) + 1e-300)
            ).sum()

        return min(candidates, key=log_loss)

    def _probabilities(self, hidden: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scale = self.sharpness * counts / (counts + self.half_count)
        return _softmax(hidden @ self.classifier * scale[:, None])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language probabilities and whether enough subwords are known."""
        subwords = Subwords(texts)
        means = subwords.means([*self.embeddings, self.seen])
        return (
            self._probabilities(means[:, :-1], subwords.counts),
            means[:, -1] >= self.min_seen,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _train_sgd(buckets: np.ndarray, targets: np.ndarray, n_languages: int, seed: int):
    """Minimize log loss with stochastic gradient descent. Unseen buckets keep zero embeddings."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), dtype=np.float32)
    classifier = rng.standard_normal((_DIMENSIONS, n_languages), dtype=np.float32)
    n_steps = max(_MIN_STEPS, _EPOCHS * len(targets) // _BATCH_SIZE)
    for step in range(n_steps):
        lr = _LEARNING_RATE * (1 - step / n_steps)
        n_subwords = _SUBWORDS_PER_STEP[step % len(_SUBWORDS_PER_STEP)]
        rows = rng.integers(len(targets), size=_BATCH_SIZE)
        batch = buckets[
            rows[:, None],
            rng.integers(buckets.shape[1], size=(_BATCH_SIZE, n_subwords)),
        ]
        hidden = embeddings[batch].mean(axis=1)
        grad_logits = _softmax(hidden @ classifier)
        grad_logits[np.arange(_BATCH_SIZE), targets[rows]] -= 1
        updates = np.repeat(
            grad_logits @ classifier.T * (-lr / n_subwords), n_subwords, axis=0
        )
        flat_idx = batch.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.add.at(embeddings.ravel(), flat_idx.ravel(), updates.ravel())
        classifier -= lr / _BATCH_SIZE * hidden.T @ grad_logits
    return embeddings, classifier
