"""The model interface used by all scoring jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from loanloom.functions.money import round_two_decimals
from loanloom.models.inputs import Encoding, Input, encode


@dataclass(frozen=True)
class Model(ABC):
    """Base class for binary classifiers. Subclasses must implement ``log_odds``."""

    inputs: Sequence[Input]

    @abstractmethod
    def log_odds(self, values: Encoding) -> Column:
        """Return the log-odds of arrears, given one nullable double per input."""

    @property
    def features(self) -> set[str]:
        return {model_input.feature for model_input in self.inputs}

    def probability(self, df: DataFrame) -> Column:
        """Return each row's probability of arrears as a percentage, rounded to two decimals."""
        return round_two_decimals(
            100 / (1 + exp(-self.log_odds(encode(df, self.inputs))))
        )

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probability(df))

    def contributions(self, df: DataFrame) -> dict[str, Column]:
        """Return, per feature, the log-odds minus the log-odds with that feature missing."""
        values = encode(df, self.inputs)
        full_log_odds = self.log_odds(values)
        return {
            name: full_log_odds - self.log_odds(values.without(name))
            for name in self.features
        }


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree; a long ``+`` chain would overflow the analyser's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return balanced_sum(terms[:middle]) + balanced_sum(terms[middle:])
