"""A convolutional text classifier over hashed word embeddings.

The architecture follows Kim, "Convolutional neural networks for sentence classification" (2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loanloom.llm.batches import reduce_segments
from loanloom.llm.fitting import sigmoid
from loanloom.llm.folding import SPACE, NormalizedTexts, normalize_texts

_BUCKET_BITS = 19
_STEM_CHARS = 5
_HASH_BASE = 0x100000001B3
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)
# Buckets that occur in fewer training texts would only overfit to those texts.
_MIN_DOC_FREQUENCY = 3
_MAX_OCCURRENCES_PER_DOC = 8


@dataclass
class TextCnn:
    """CNN parameters. ``filters`` has one column per filter, spanning ``width`` word embeddings.

    Narrower filters are zero-padded to ``width``. Bucket 0 is reserved for padding and stays zero.
    """

    width: int
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: NormalizedTexts) -> np.ndarray:
        """Return the positive-class log-odds for each text, without truncating it."""
        buckets, offsets = _hash_words_to_buckets(texts, self.width)

        def convolve(start: int, end: int) -> np.ndarray:
            return self.windows(buckets[:, start : end + self.width - 1]) @ self.filters

        pooled = np.full((len(offsets) - 1, len(self.weights)), -np.inf, np.float32)
        reduce_segments(np.maximum, pooled, offsets, convolve, block=1 << 12)
        return (
            np.maximum(pooled + self.filter_bias, 0).astype(float) @ self.weights
            + self.bias
        )

    def windows(self, buckets: np.ndarray) -> np.ndarray:
        """Return one row of concatenated embeddings per sliding window of ``width`` words."""
        vectors = self.embeddings.take(buckets, axis=0).sum(axis=0)
        n_windows = len(vectors) - self.width + 1
        return np.hstack(
            [vectors[shift : shift + n_windows] for shift in range(self.width)]
        )


def fit_text_cnn(
    texts: Sequence[str],
    labels: np.ndarray,
    filter_widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    embed_dim: int = 8,
    fewest_steps: int = 6000,
    learning_rate: float = 0.02,
) -> TextCnn:
    """Train with SGD, one full text per step, rounding ``fewest_steps`` up to whole epochs."""
    rng = np.random.default_rng(0)
    width = max(filter_widths)
    examples = [
        _hash_words_to_buckets(normalize_texts([text]), width)[0] for text in texts
    ]
    log_ratios, trainable = _compute_bucket_log_ratios(examples, labels)

    kernel_sizes = np.repeat(filter_widths, filters_per_width)
    mask = (np.arange(width * embed_dim)[:, None] < kernel_sizes * embed_dim).astype(
        np.float32
    )
    filters = rng.normal(0, 0.1, mask.shape).astype(np.float32)
    # Max pooling backpropagates to one window only, so initialize the filters on predictive words.
    # Each filter covers its own subset of those words, so that several different ones can add up.
    init_mask = (
        np.arange(len(filters))[:, None] % embed_dim
        == np.arange(len(kernel_sizes)) % embed_dim
    )
    filters += init_mask / kernel_sizes
    embeddings = np.zeros((len(log_ratios), embed_dim), np.float32)
    bucket_ids = np.arange(len(log_ratios))
    embeddings[bucket_ids, bucket_ids % embed_dim] = log_ratios
    weights = np.full(len(kernel_sizes), 1 / len(filter_widths), np.float32)
    model = TextCnn(
        width, embeddings, filters * mask, np.zeros_like(weights), weights, -2.0
    )

    n_steps = len(labels) * -(-fewest_steps // max(len(labels), 1))
    for step, idx in enumerate(np.resize(rng.permutation(len(labels)), n_steps)):
        windows = model.windows(examples[idx])
        feature_maps = windows @ model.filters
        max_idx = feature_maps.argmax(axis=0)
        pooled = np.maximum(
            feature_maps[max_idx, np.arange(len(max_idx))] + model.filter_bias, 0
        )
        error = sigmoid(pooled @ model.weights + model.bias) - labels[idx]
        output_grad = float(learning_rate * (1 - step / n_steps) * error)
        conv_grad = output_grad * model.weights * (pooled > 0)

        active_buckets = examples[idx][:, max_idx[:, None] + np.arange(width)]
        word_grad = (model.filters * conv_grad).T.reshape(
            len(max_idx), width, embed_dim
        )
        np.subtract.at(
            model.embeddings,
            active_buckets,
            word_grad * trainable[active_buckets][..., None],
        )
        model.filters -= windows[max_idx].T * conv_grad * mask
        model.filter_bias -= conv_grad
        model.weights -= output_grad * pooled
        model.bias -= output_grad
    return model


def _hash_words_to_buckets(
    texts: NormalizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return three hash buckets per word and the text offsets, padding both ends of each text.

    Two buckets hash the full word, so one collision cannot alias it. The third hashes its stem.
    """
    spaces = np.flatnonzero(texts.points == SPACE)
    starts, ends = spaces[:-1], spaces[1:]
    powers = np.cumprod(np.full(len(texts.points), _HASH_BASE, np.uint64))
    inv_powers = np.cumprod(
        np.full(len(texts.points), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )[starts]
    prefix_sums = np.cumsum(powers * texts.points)
    word_hash = (prefix_sums[ends] - prefix_sums[starts]) * inv_powers
    stem_hash = (
        prefix_sums[np.minimum(ends, starts + _STEM_CHARS)] - prefix_sums[starts]
    ) * inv_powers
    hashes = np.stack([word_hash, word_hash, stem_hash])
    hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIERS[:, None] >> (
        64 - _BUCKET_BITS
    )

    word_offsets = np.searchsorted(spaces, texts.offsets)
    padded = np.insert(
        hashes.astype(np.int32), np.repeat(word_offsets, width - 1), 0, axis=1
    )
    return padded, word_offsets + (width - 1) * np.arange(len(word_offsets))


def _compute_bucket_log_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return shrunken positive-to-negative log-count ratios and a mask of the frequent buckets."""
    class_counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    doc_freq = np.zeros(1 << _BUCKET_BITS)
    for buckets, label in zip(examples, labels):
        bucket_ids, counts = np.unique(buckets[buckets > 0], return_counts=True)
        class_counts[label, bucket_ids] += np.minimum(counts, _MAX_OCCURRENCES_PER_DOC)
        doc_freq[bucket_ids] += 1
    is_frequent = doc_freq >= _MIN_DOC_FREQUENCY
    class_totals = class_counts.sum(axis=1, keepdims=True) + 1
    negative, positive = class_counts / (class_totals / class_totals.sum()) + 2
    shrinkage = 2 / np.sqrt(class_counts[1] + 0.5)
    return (
        np.maximum(np.log(positive / negative) - shrinkage, 0) * is_frequent,
        is_frequent,
    )
