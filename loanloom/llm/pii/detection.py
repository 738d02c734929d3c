"""PII span classifier training, span detection and redaction."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    exists,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.functions.reuse import cache_column_builder
from loanloom.llm.columns import let, prefix_scan, text_or_empty
from loanloom.llm.fitting import margin_histogram, split_for_calibration
from loanloom.llm.pii.boosting import BoostedTrees, fit_boosted_trees
from loanloom.llm.pii.candidates import KINDS, find_candidates, features
from loanloom.session import materialize


@dataclass(frozen=True)
class PiiModel:
    """Span classifier that selects a candidate if its margin meets the threshold for its kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_pii_model(
    labelled: DataFrame, max_rows: int = 50_000, precision: float = 0.98
) -> PiiModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    The trees are fitted on at most ``max_rows`` distinct feature vectors. A fifth of the texts is
    held out for calibration, and each threshold is the lowest that reaches ``precision`` on that
    entire set. If a kind never reaches it (e.g. on empty input), only its certain spans are kept.
    """
    train_df, calibration_df = split_for_calibration(
        materialize(_labelled_candidates(labelled)), "text_hash"
    )
    counts = count("*").alias("rows"), count_if("positive").alias("positives")
    vectors = train_df.groupBy("features").agg(*counts)
    sample = vectors.orderBy(xxhash64("features")).take(max_rows)
    trees = fit_boosted_trees(
        *(np.array([row[name] for row in sample]) for name in vectors.columns)
    )

    bins = margin_histogram(
        calibration_df.withColumn("margin", trees.margin(col("features"))), "kind"
    )
    bins_by_kind = {kind: [row for row in bins if row.kind == kind] for kind in KINDS}
    return PiiModel(
        trees,
        {
            kind: _threshold_for_precision(kind_bins, precision)
            for kind, kind_bins in bins_by_kind.items()
        },
    )


def with_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text.

    Each span has a ``kind``, and a ``start`` and exclusive ``end`` in both code points and bytes.
    It is ``certain`` if it matched a strict pattern and passed validation. Certain spans are always
    kept, even if they overlap; other spans are dropped if contained in another selected span. Spans
    are sorted by start, then by kind in ``KINDS`` order.

    Null and empty texts have no spans and are unchanged. The result depends only on the text, which
    is never truncated, so duplicate rows get identical results. Empty input yields empty output.
    """
    with_spans = docs.withColumn("spans", _select_spans(_text_candidates(), model))
    return with_spans.withColumn("redacted", redact(col("text"), col("spans")))


def redact_documents(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact ``text`` and update ``n_chars`` if present, keeping all rows and columns."""
    redacted_df = docs.withColumn(
        "text", redact(col("text"), _select_spans(_text_candidates(), model))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(length, "n_chars"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with its first span's tag, such as ``[EMAIL]``."""

    def replace_spans(spans: Column, text_bytes: Column, max_ends: Column) -> Column:
        def gap_and_tag(span: Column, i: Column) -> Column:
            gap = text_bytes.substr(
                max_ends[i] + 1, span.byte_start - max_ends[i]
            ).cast("string")
            tag = _lookup_by_kind(
                {kind: f"[{kind.upper()}]" for kind in KINDS}, span.kind
            )
            return when(span.byte_start >= max_ends[i], concat(gap, tag))

        suffix = text_bytes.substr(
            element_at(max_ends, -1) + 1, F.length(text_bytes)
        ).cast("string")
        return concat(array_join(transform(spans, gap_and_tag), ""), suffix)

    def redact_if_any(spans: Column) -> Column:
        # Slice by byte offset: binary allows random access, while a string is scanned from the start.
        max_ends = prefix_scan(array_prepend(spans.byte_end, 0), greatest)
        redacted = let(
            text.cast("binary"),
            lambda text_bytes: let(
                max_ends, lambda ends: replace_spans(spans, text_bytes, ends)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_any)


@cache_column_builder
def _text_candidates() -> Column:
    return find_candidates(text_or_empty())


def _select_spans(candidates: Column, model: PiiModel) -> Column:
    def is_selected(candidate: Column) -> Column:
        threshold = _lookup_by_kind(model.thresholds, candidate.kind)
        return candidate.certain | (
            model.trees.margin(features(candidate)) >= threshold
        )

    def drop_nested(spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(spans.end, 0), greatest)
        return let(
            max_ends,
            lambda ends: F.filter(spans, lambda s, i: s.certain | (s.end > ends[i])),
        )

    def kind_rank(span: Column) -> Column:
        return _lookup_by_kind(
            {kind: index for index, kind in enumerate(KINDS)}, span.kind
        )

    spans = transform(
        F.filter(candidates, is_selected),
        lambda span: span.dropFields("value", "before", "after"),
    )
    widest_first = _sort_spans_by(
        spans, lambda s: [s.start, -s.end, ~s.certain, kind_rank(s)]
    )
    return _sort_spans_by(
        let(widest_first, drop_nested), lambda s: [s.start, kind_rank(s)]
    )


def _sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    return sort_array(transform(spans, lambda s: struct(*key(s), s.alias("span"))))[
        "span"
    ]


def _lookup_by_kind(values: Mapping[str, object], kind: Column) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))[kind]


def _labelled_candidates(labelled: DataFrame) -> DataFrame:
    hashed = labelled.withColumn("text_hash", xxhash64("text"))
    candidates = hashed.select(
        "text_hash", "spans", explode(_text_candidates()).alias("found")
    )
    candidate = col("found")
    is_positive = exists(
        "spans",
        lambda s: (s.kind == candidate.kind)
        & (s.start == candidate.start)
        & (s.end == candidate.end),
    )
    feature_vector = features(candidate).alias("features")
    return candidates.select(
        "text_hash", "found.kind", feature_vector, is_positive.alias("positive")
    )


def _threshold_for_precision(bins: list[Row], precision: float) -> float:
    """Return the lowest positive margin threshold that reaches ``precision``, or inf if none does."""
    threshold, total, positives = inf, 0, 0
    for margin_bin in sorted(bins, key=lambda b: -b.margin):
        total = total + margin_bin.rows
        positives = positives + margin_bin.positives
        if margin_bin.margin > 0 and positives >= precision * total:
            threshold = margin_bin.margin
    return threshold
