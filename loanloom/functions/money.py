"""Amounts, totals and ratios. Money uses decimal types so sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, rint, translate, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

CURRENCY_SIGN = "S/"

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(number))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount as ``MONEY_TOTAL``, optionally only over rows matching ``where``."""
    amount = col(amount) if isinstance(amount, str) else amount
    return total(amount if where is None else when(where, amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def round_two_decimals(number: Column) -> Column:
    """Round a double to two decimal places using half-even rounding."""
    return rint(number * 100) / 100


def parse_double(text: Column) -> Column:
    """Parse a finite number, or return null. A plain cast would also accept '12d' and 'NaN'."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_money(text: Column) -> Column:
    """Parse text as ``MONEY``, rounding half away from zero; null if invalid or out of range."""
    # Check the magnitude as a double first: rescaling '1e-999999999' as a decimal stalls the task.
    magnitude = F.abs(parse_double(text))
    return when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )


def parse_entered_amount(text: Column) -> Column:
    """Parse a user-entered amount such as 'S/ 1,250.50', returning 0 if it is invalid.

    Commas are always treated as thousands separators and the dot in 'S/.' as a decimal point, so
    '12,5' parses as 125 and 'S/. 1,200' as 0.12.
    """
    return null_to_zero(parse_money(_strip_amount_formatting(text)))


def amount_parse_warning(text: Column) -> Column:
    """Return a warning code if ``parse_entered_amount`` likely misparses non-empty text, or null."""
    return (
        when(
            (text != "") & parse_money(_strip_amount_formatting(text)).isNull(),
            "unreadable",
        )
        .when(text.contains(f"{CURRENCY_SIGN}."), "currency_dot")
        .when(text.rlike(r",\d\d?\z"), "decimal_comma")
    )


def _strip_amount_formatting(text: Column) -> Column:
    return replace(translate(text, ", ", ""), lit(CURRENCY_SIGN))
