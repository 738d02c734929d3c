"""Logistic regression models, scored with native column expressions."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from loanloom.models.base import Model, balanced_sum
from loanloom.models.inputs import Encoding, encode, look_up


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with one weight per input. Missing inputs are imputed from ``typical``."""

    intercept: float
    weights: Sequence[float]
    typical: Sequence[float]

    def __post_init__(self) -> None:
        if not len(self.inputs) == len(self.weights) == len(self.typical):
            raise ValueError("the model does not match its column list")

    def log_odds(self, values: Encoding) -> Column:
        return balanced_sum(
            [lit(self.intercept), *(term for _, term in self._terms(values))]
        )

    def contributions(self, df: DataFrame) -> dict[str, Column]:
        """Return closed-form feature contributions that sum to the log-odds relative to ``typical``."""
        terms = defaultdict(list)
        baselines = defaultdict(float)
        for feature, term in self._terms(encode(df, self.inputs)):
            terms[feature].append(term)
        for model_input, weight, typical in zip(
            self.inputs, self.weights, self.typical
        ):
            baselines[model_input.feature] += weight * typical
        return {
            feature: balanced_sum(feature_terms) - baselines[feature]
            for feature, feature_terms in terms.items()
        }

    def _terms(self, values: Encoding) -> Iterator[tuple[str, Column]]:
        """Yield (feature, weighted term) pairs, with one term for all values of a category."""
        for category, indices in values.groups():
            if category:
                weights = {self.inputs[i].value: self.weights[i] for i in indices}
                yield category, coalesce(look_up(category, weights), lit(0.0))
                continue
            for i in indices:
                imputed = coalesce(values[i], lit(self.typical[i]))
                yield self.inputs[i].feature, imputed * self.weights[i]
