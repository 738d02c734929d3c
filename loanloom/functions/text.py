"""Column expressions for cleaning and matching user-entered text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    element_at,
    get,
    lit,
    regexp_replace,
    size,
    split,
    upper,
    when,
)

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
_WHITE_SPACE_PATTERN = r"(?U)\s+"


def strip(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. ``trim`` would leave tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def contains_ignore_case(text: Column, phrase: str) -> Column:
    """Check whether the text contains ``phrase`` (case-insensitive, accent-sensitive)."""
    return text.rlike(f"(?iu){re.escape(phrase)}")


def equals_ignore_case(text: Column, word: str) -> Column:
    """Check whether the text equals ``word``, ignoring case."""
    return text.rlike(_exact_match_pattern(word))


def blank_placeholders(text: Column, *placeholders: str) -> Column:
    """Replace null and values equal to a placeholder (ignoring case) with an empty string."""
    return null_to_empty(regexp_replace(text, _exact_match_pattern(*placeholders), ""))


def normalize_name(name: Column) -> Column:
    """Uppercase a name and normalize its whitespace so that formatting variants compare equal."""
    return upper(regexp_replace(strip(name), _WHITE_SPACE_PATTERN, " "))


def short_name(name: Column) -> Column:
    """Return the first and last words of a name, its only word, or '' if it is null or blank."""
    words = split(strip(null_to_empty(name)), _WHITE_SPACE_PATTERN)
    last_word = when(size(words) > 1, element_at(words, -1))
    return concat_ws(" ", get(words, 0), last_word)


def _exact_match_pattern(*words: str) -> str:
    return rf"(?iu)\A({'|'.join(map(re.escape, words))})\z"
