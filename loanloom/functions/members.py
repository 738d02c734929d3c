"""Column expressions for display names and phone numbers in the members table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    trim,
)

from loanloom.functions.reuse import cache_column_builder
from loanloom.functions.text import blank_placeholders, null_to_empty, strip

PHONE_COLUMNS = ("mobile1", "mobile2", "phone1", "phone2")


@cache_column_builder
def borrower_name() -> Column:
    """Return the company name, or else 'surname1 surname2, given' (null if any part is null)."""
    person_name = concat(
        trim("surname1"), lit(" "), trim("surname2"), lit(", "), trim("given")
    )
    return coalesce("company", person_name)


def depositor_name() -> Column:
    """Format 'surname1 surname2, given', skipping nulls. Savings never use the company name."""
    surnames = trim(concat_ws(" ", "surname1", "surname2"))
    return concat(surnames, lit(", "), trim(null_to_empty("given")))


@cache_column_builder
def phone_list() -> Column:
    """Return a member's cleaned, deduplicated, non-empty phone numbers in column order.

    Values exported from spreadsheets may contain spaces, '.0' or a null placeholder such as 'nan'.
    """
    phones = array(*(_clean_phone(col_name) for col_name in PHONE_COLUMNS))
    return array_remove(array_distinct(phones), "")


def format_phone_list(phones: Column) -> Column:
    """Join phone numbers with ' - '; null if the array is empty."""
    return nullif(array_join(phones, " - "), lit(""))


def _clean_phone(col_name: str) -> Column:
    cleaned = replace(replace(col_name, lit(" ")), lit(".0"))
    return blank_placeholders(strip(cleaned), "nan", "none", "null")
