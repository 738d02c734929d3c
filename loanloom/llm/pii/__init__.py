"""Finding and redacting personal data with built-in SQL functions only.

Generators propose overlapping spans, boosted trees score them by format and context, and one
calibrated threshold per kind decides. All of it is one projection: nothing is shuffled.
"""

from loanloom.llm.pii.candidates import KINDS
from loanloom.llm.pii.detection import (
    PiiModel,
    fit_pii_model,
    redact_documents,
    with_pii,
)
from loanloom.llm.pii.examples import made_up_examples

__all__ = [
    "KINDS",
    "PiiModel",
    "fit_pii_model",
    "made_up_examples",
    "redact_documents",
    "with_pii",
]
