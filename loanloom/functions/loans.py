"""Column expressions that classify loans and their snapshot rows (``overdue`` and ``dpd``)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, nanvl, when

from loanloom.functions.dates import period_to_month_index, to_period
from loanloom.functions.money import MONEY_TOTAL, null_to_zero
from loanloom.settings import Settings

# Arrears statuses. Dashboards filter on these exact values.
UP_TO_DATE = "1. Al Día"
EARLY_ARREARS = "2. Mora Temprana"
POTENTIAL_ARREARS = "3. Mora Potencial"

# Maps loans.kind codes to loan types. Any other value indicates a new loan.
LOAN_TYPES = {"A": "AMPLIACION", "R": "REFINANCIADO", "P": "PARALELO"}


def is_late() -> Column:
    """Check whether an instalment is unpaid and at least one day past due."""
    return (col("overdue") > 0) & (col("dpd") > 0)


def in_potential_arrears(day: Column) -> Column:
    """Check whether an unpaid instalment was due before the month of ``day``."""
    return (col("overdue") > 0) & (col("dpd") >= dayofmonth(day))


def is_scorable(day: Column) -> Column:
    """Check that any delinquency began in the month of ``day``, so a warning is still timely."""
    return col("dpd") < dayofmonth(day)


def arrears_status(day: Column) -> Column:
    """Return the arrears status as of ``day``. Rows with null inputs count as up to date."""
    return (
        when(in_potential_arrears(day), POTENTIAL_ARREARS)
        .when(is_late(), EARLY_ARREARS)
        .otherwise(UP_TO_DATE)
    )


def risk_tier(probability: Column, settings: Settings) -> Column:
    """Bucket a risk score into 'ALTO', 'MEDIO' or 'BAJO'; null if the score is null or NaN."""
    score = nanvl(probability, lit(None))
    return (
        when(score >= settings.high_risk, "ALTO")
        .when(score >= settings.medium_risk, "MEDIO")
        .when(score.isNotNull(), "BAJO")
    )


def overdue_amount() -> Column:
    """Multiply the unpaid instalment count by the instalment amount (0 if the amount is null)."""
    return (col("overdue") * null_to_zero("instalment")).cast(MONEY_TOTAL)


def restructured_flag() -> Column:
    """Return 'SI' if the loan was ever rescheduled or refinanced, otherwise 'NO'."""
    is_restructured = (col("n_rescheduled") > 0) | (col("refinanced") == "1")
    return when(is_restructured, "SI").otherwise("NO")


def loan_type() -> Column:
    """Map a loan's ``kind`` code to its type name, defaulting to 'NUEVO'."""
    type_cases = (when(col("kind") == code, name) for code, name in LOAN_TYPES.items())
    return coalesce(*type_cases, lit("NUEVO"))


def member_type(joined_at: Column, granted_at: Column) -> Column:
    """Return 'NUEVO' for a loan granted by the calendar month after joining, else 'RECURRENTE'."""
    tenure_months = period_to_month_index(
        to_period(granted_at)
    ) - period_to_month_index(to_period(joined_at))
    return when(tenure_months <= 1, "NUEVO").otherwise("RECURRENTE")
