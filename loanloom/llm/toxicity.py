"""Toxicity scores from a convolutional network, with a decision threshold for each language."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from loanloom.llm.batches import with_arrow_columns
from loanloom.llm.columns import text_or_empty
from loanloom.llm.fitting import (
    Calibration,
    balanced_sample,
    calibrate,
    margin_histogram,
    sigmoid,
    split_for_calibration,
)
from loanloom.llm.folding import normalize_texts
from loanloom.llm.language_id import LanguageIdentifier, fit_language_identifier
from loanloom.llm.text_cnn import TextCnn, fit_text_cnn
from loanloom.session import materialize

_MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that selects its threshold by detected language, never by a column."""

    network: TextCnn
    identifier: LanguageIdentifier
    overall: Calibration = Calibration()
    by_language: Mapping[str, Calibration] = field(default_factory=dict)

    def read(self, texts: pa.Array) -> dict:
        """Return the detected language and uncalibrated margin for each text."""
        normalized = normalize_texts(texts.to_pylist())
        languages, _ = self.identifier.predict(normalized)
        return {"language": languages, "margin": self.network.margins(normalized)}

    def judge(self, texts: pa.Array) -> dict:
        """Return calibrated scores and toxicity flags; 0.5 corresponds to the language threshold."""
        predictions = self.read(texts)
        calibrations = [
            self.by_language.get(language, self.overall)
            for language in predictions["language"]
        ]
        slope, threshold = np.array(calibrations).T
        score = sigmoid(slope * (predictions["margin"] - threshold))
        return {"toxicity": score, "is_toxic": score >= 0.5}


def join_toxicity_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join each document's ``text`` and ``lang`` to its non-null ``toxic`` label.

    Training scans the result several times. Small label sets are broadcast to avoid shuffling the
    texts; otherwise the join is materialized so that they are shuffled only once.
    """
    docs = docs.select("doc_id", "text", "lang")
    labels = labels.select("doc_id", "toxic").dropna()
    if labels.count() <= _MAX_BROADCAST_LABELS:
        return docs.join(broadcast(labels), "doc_id")
    return materialize(docs.join(labels, "doc_id"))


def fit_toxicity_model(
    labelled_df: DataFrame, max_rows: int = 20_000, max_chars: int = 16_000_000
) -> ToxicityModel:
    """Fit a model on ``text``, ``toxic`` (0 or 1) and ``lang``, skipping rows with a null label.

    The network is trained on a sample of at most ``max_rows`` untruncated texts and ``max_chars``
    characters. Thresholds are calibrated on a full 20% holdout set; languages with few rows are
    shrunk toward the overall threshold. ``lang`` is nullable and is only used to train the language
    identifier. Without training data, the model classifies every text as non-toxic.
    """
    label = (col("toxic").cast("int") != 0).cast("int").alias("label")
    examples = labelled_df.select(text_or_empty().alias("text"), label).dropna()
    train_df, holdout_df = split_for_calibration(examples)
    sample = balanced_sample(train_df, max_rows, max_chars)
    labels = np.array([row.label for row in sample], int)
    network = fit_text_cnn([row.text for row in sample], labels)
    model = ToxicityModel(network, fit_language_identifier(labelled_df))

    scored_df = with_arrow_columns(
        holdout_df, model.read, "language string, margin double"
    )
    bins = margin_histogram(
        scored_df.withColumn("positive", col("label") == 1), "language"
    )
    overall = calibrate(bins)
    by_language = {
        language: calibrate([row for row in bins if row.language == language], overall)
        for language in model.identifier.languages
    }
    return replace(model, overall=overall, by_language=by_language)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``is_toxic`` for scores of at least 0.5.

    Scores depend only on the full text, so duplicate rows get identical scores. Null and empty
    texts are scored as texts with no words. Empty input returns an empty DataFrame.
    """
    return with_arrow_columns(docs, model.judge, "toxicity double, is_toxic boolean")
