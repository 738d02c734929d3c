"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from loanloom.llm.batches import reduce_segments, with_arrow_columns
from loanloom.llm.columns import text_or_empty
from loanloom.llm.fitting import (
    Calibration,
    balanced_sample,
    calibrate,
    margin_histogram,
    split_for_calibration,
)
from loanloom.llm.folding import SPACE, NormalizedTexts, normalize_texts

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
# Fixed logit of an extra "unknown" class that every language competes against in the softmax.
_UNKNOWN_LANGUAGE_LOGIT = 1.0
_WINDOWS_PER_STEP = 64
_WINDOW_LENGTHS = (8, 16, 32, 64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier over hashed subword embeddings.

    ``embeddings`` has one row per hash bucket. Its last column is 1, so summing rows also counts
    the subwords. Bucket 0 means "no subword" and is all zeros. Unseen subwords have a zero
    embedding, so text in an unknown script gets a low probability for every language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration = Calibration()

    def predict(self, texts: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top language and its log odds against all others, including unknown."""
        code_points = np.pad(
            texts.points, (0, _MAX_SUBWORD_LENGTH), constant_values=SPACE
        )

        def embed_range(start: int, end: int) -> np.ndarray:
            buckets = _subword_buckets(
                code_points[start : end + _MAX_SUBWORD_LENGTH - 1]
            )
            return self.embeddings.take(buckets, axis=0).sum(axis=0)

        sums = np.zeros((len(texts.offsets) - 1, self.embeddings.shape[1]))
        reduce_segments(np.add, sums, texts.offsets, embed_range, block=1 << 12)
        logits = sums[:, :-1] / np.maximum(sums[:, -1:], 1) @ self.weights
        sorted_logits = np.sort(logits, axis=1)
        margins = sorted_logits[:, -1] - _log_normalizer(sorted_logits[:, :-1])
        return np.array(self.languages, object)[logits.argmax(axis=1)], margins


def fit_language_identifier(
    docs: DataFrame,
    max_rows: int = 20_000,
    max_chars: int = 4_000_000,
    dimensions: int = 15,
    min_steps: int = 600,
) -> LanguageIdentifier:
    """Train an identifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    The weights are fitted on a sample of at most ``max_rows`` whole texts and ``max_chars``
    characters, for roughly one epoch and at least ``min_steps`` steps. The confidence is then
    calibrated on a full 20% holdout that is excluded from that sample. Without training data,
    the identifier always predicts ``und``.
    """
    labelled_docs = docs.filter(
        col("lang").isNotNull() & text_or_empty().rlike(_LETTER_PATTERN)
    )
    examples = labelled_docs.select("text", col("lang").cast("string").alias("label"))
    train_df, holdout_df = split_for_calibration(examples)
    limits = max_rows, max_chars
    sample = balanced_sample(train_df, *limits) or balanced_sample(holdout_df, *limits)
    languages = sorted({row.label for row in sample}) or [UNDETERMINED]
    corpora = [
        " ".join(row.text for row in sample if row.label == name) for name in languages
    ]
    chars_per_step = _WINDOWS_PER_STEP * sum(_WINDOW_LENGTHS) // len(_WINDOW_LENGTHS)
    steps = max(min_steps, sum(map(len, corpora)) // chars_per_step)
    identifier = _train_sgd(languages, normalize_texts(corpora), dimensions, steps)

    is_correct = (col("lang_pred") == col("label")).alias("positive")
    scored_df = _with_margin(holdout_df, identifier).select(
        col("lang_score").alias("margin"), is_correct
    )
    return replace(identifier, calibration=calibrate(margin_histogram(scored_df)))


def with_language(
    docs: DataFrame, identifier: LanguageIdentifier, min_confidence: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated confidence ``lang_score``, and a ``rejected`` flag.

    A row is rejected unless its score exceeds ``min_confidence``. Text that is null, empty or has
    no letters gets ``und`` with score 0. Predictions use the full text and nothing else, so
    duplicate rows get identical results; ties go to the first language in sort order. Empty input
    returns an empty DataFrame.
    """
    is_known = text_or_empty().rlike(_LETTER_PATTERN) & (
        col("lang_pred") != UNDETERMINED
    )
    probability = F.round(identifier.calibration.probability(col("lang_score")), 9)
    score = when(is_known, probability).otherwise(0.0)
    return _with_margin(docs, identifier).withColumns(
        {
            "lang_pred": when(is_known, col("lang_pred")).otherwise(UNDETERMINED),
            "lang_score": score,
            "rejected": score <= min_confidence,
        }
    )


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, min_confidence: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``with_language`` rejects and return the rest unchanged.

    An identifier fitted without training data has no basis for rejection, so it keeps all rows.
    """
    if identifier.languages == (UNDETERMINED,):
        log.warning(
            "no language was learned, so no document is dropped for its language"
        )
        return docs
    packed = docs.select("text", struct("*").alias("row"))
    return (
        with_language(packed, identifier, min_confidence)
        .filter("NOT rejected")
        .select("row.*")
    )


def _with_margin(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    def predict(texts: pa.Array) -> dict:
        languages, margins = identifier.predict(normalize_texts(texts.to_pylist()))
        return {"lang_pred": languages, "lang_score": margins}

    return with_arrow_columns(docs, predict, "lang_pred string, lang_score double")


def _log_normalizer(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(logits, axis=1, initial=_UNKNOWN_LANGUAGE_LOGIT)


def _subword_buckets(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket for every subword length and start position along the last axis.

    A subword may begin or end with a space, but may not have one in its interior.
    """
    num_positions = code_points.shape[-1] - _MAX_SUBWORD_LENGTH + 1
    shifted = [
        code_points[..., offset : offset + num_positions]
        for offset in range(_MAX_SUBWORD_LENGTH)
    ]
    hashes = np.uint32(0x811C9DC5)
    within_word = True
    buckets = []
    for length, last_char in enumerate(shifted, 1):
        hashes = (hashes ^ last_char) * np.uint32(0x9E3779B1)
        if length > 2:
            within_word = within_word & (shifted[length - 2] != SPACE)
        is_subword = within_word if length > 1 else last_char != SPACE
        buckets.append((hashes >> (32 - _BUCKET_BITS)) * is_subword)
    return np.stack(buckets)


def _train_sgd(
    languages: Sequence[str], corpora: NormalizedTexts, dimensions: int, steps: int
) -> LanguageIdentifier:
    """Train with stochastic gradient descent on short windows, so short texts are handled too."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions + 1), np.float32)
    embeddings[1:, -1] = 1
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    corpus_sizes = np.maximum(np.diff(corpora.offsets), 1)

    for step in range(steps):
        labels = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
        span = np.arange(
            _WINDOW_LENGTHS[step % len(_WINDOW_LENGTHS)] + _MAX_SUBWORD_LENGTH - 1
        )
        positions = (rng.integers(corpus_sizes[labels])[:, None] + span) % corpus_sizes[
            labels, None
        ]
        buckets = np.hstack(
            _subword_buckets(corpora.points[corpora.offsets[labels, None] + positions])
        )
        sums = embeddings.take(buckets, axis=0).sum(axis=1)
        subword_counts = np.maximum(sums[:, -1:], 1)
        mean_embeddings = sums[:, :-1] / subword_counts

        logits = mean_embeddings @ weights
        error = np.exp(logits - _log_normalizer(logits)[:, None])
        error[np.arange(len(labels)), labels] -= 1
        learning_rate = 1 - step / steps
        updates = -2 * learning_rate * (error @ weights.T) / subword_counts
        weights -= 0.2 * learning_rate * mean_embeddings.T @ error / len(labels)
        window_idx, subword_idx = np.nonzero(buckets)
        flat_idx = buckets[window_idx, subword_idx, None] * (
            dimensions + 1
        ) + np.arange(dimensions)
        np.add.at(embeddings.reshape(-1), flat_idx.ravel(), updates[window_idx].ravel())
    return LanguageIdentifier(tuple(languages), embeddings, weights)
