"""Candidate PII span generation and feature extraction for the span classifier."""

from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    forall,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loanloom.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

# Keywords that typically precede each kind of PII. "other" lists those for non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "client", "gateway"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "tarjeta",
        "carte",
        "karte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "whatsapp",
        "celular",
        "telefon",
    ),
    "other": (
        "version",
        "build",
        "order",
        "invoice",
        "isbn",
        "id",
        "serial",
        "total",
        "date",
        "ref",
    ),
}

_CONTEXT_CHARS = 24
_AT_PATTERN = r"(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT_PATTERN = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
_EMAIL_MARKERS = ("@", "[at]", "(at)", "[AT]", "(AT)", " dot ", " DOT ")


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string, which is 0 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return product - 9 * (product > 9).cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _is_valid_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda d: length(d).between(14, 19) & (luhn_remainder(d) == 0),
    )


def _has_valid_octets(value: Column) -> Column:
    octets = regexp_extract_all(value, lit("[0-9]+"), 0)
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_valid(kind: Column, value: Column) -> Column:
    return (
        when(kind == "ip", _has_valid_octets(value))
        .when(kind == "card", _is_valid_card(value))
        .when(kind == "phone", length(extract_digits(value)).between(10, 15))
        .otherwise(True)
    )


class _CandidateGenerator(NamedTuple):
    """A regex for one PII kind. Valid ``strict`` matches are redacted regardless of model score."""

    kind: str
    pattern: str
    strict: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
_GENERATORS = (
    _CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    _CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True),
    _CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", strict=True),
    _CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    _CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}\w.%+-])[\p{{L}}\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[A-Za-z][\w-]*+)++",
    ),
    _CandidateGenerator(
        "ip", rf"(?<!\d)\d{{1,3}}(?:{_DOT_PATTERN}\d{{1,3}}){{3}}(?!\.?\d)"
    ),
    _CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    _CandidateGenerator("card", r"(?<!\d)\d{13,19}(?!\d)"),
    _CandidateGenerator(
        "card", r"(?<![\d-])\d{4}([ ./-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)"
    ),
    _CandidateGenerator(
        "phone",
        r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    ),
    _CandidateGenerator(
        "phone", r"(?<![\w+])(?:\+|0)\d{1,4}(?:[ ./-]\(?\d{1,8}\)?){1,5}(?![.]?\d)"
    ),
)

# Shorter matches cannot be PII. Dropping them avoids scoring the many small numbers in normal text.
_MIN_SPAN_LENGTH = len("a@b.c")


def find_candidates(text: Column) -> Column:
    """Return each generator's leftmost non-overlapping matches, with offsets and context."""

    def run_generators(prefilters: Column) -> Column:
        def run_generator(generator: _CandidateGenerator) -> Column:
            values = regexp_extract_all(text, lit(generator.pattern), 0)
            may_match = prefilters["email" if generator.kind == "email" else "digit"]
            fields = (
                lit(value).alias(name) for name, value in generator._asdict().items()
            )
            return struct(*fields, when(may_match, values).alias("values"))

        return F.filter(
            array(*map(run_generator, _GENERATORS)),
            lambda matches: size(matches.values) > 0,
        )

    has_email_marker = reduce(or_, map(text.contains, _EMAIL_MARKERS))
    flags = struct(has_email_marker.alias("email"), text.rlike("[0-9]").alias("digit"))
    return flatten(
        transform(
            let(flags, run_generators), lambda matches: _locate_matches(text, matches)
        )
    )


def features(candidate: Column) -> Column:
    """Encode a candidate's format and context as a feature vector of small integers."""
    value, before, after, kind = (
        candidate[name] for name in ("value", "before", "after", "kind")
    )
    has_keyword = {
        name: before.rlike(rf"(?i)\b(?:{'|'.join(words)})\b")
        for name, words in CONTEXT_KEYWORDS.items()
    }
    count_patterns = (
        r"\d",
        r"\d+",
        r"\p{L}",
        r"\.",
        "-",
        " ",
        ":",
        "/",
        r"[\[(]",
        "@",
        r"^\+",
        "(?i)dot",
    )
    length_patterns = (r"\d+", r"(?<!\d)\d++$", r"(?<!\p{L})\p{L}++$")
    before_patterns = (r"\d\)? ", r"[\d)][./:-]?", r"[\p{L}_$#+]-?")
    after_patterns = (r" \(?\d", r"[)./:,-]\d", r"[\p{L}_@)]")
    feature_exprs = [
        *(kind == name for name in KINDS),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(length(regexp_extract(value, pattern, 0)) for pattern in length_patterns),
        F.ascii(extract_digits(value)) % 16,
        _is_valid_card(value),
        _has_valid_octets(value),
        *(before.rlike(rf"{pattern}\z") for pattern in before_patterns),
        *(after.rlike(f"^{pattern}") for pattern in after_patterns),
        reduce(or_, ((kind == name) & has_keyword[name] for name in KINDS)),
        has_keyword["other"],
    ]
    return array(*(expr.cast("int") for expr in feature_exprs))


def _locate_matches(text: Column, matches: Column) -> Column:
    """Convert one generator's matches to candidates, deriving offsets from match and gap lengths."""
    values = matches.values

    def build_candidates(gaps: Column) -> Column:
        def segment_lengths(value: Column, i: Column) -> Column:
            segment = concat(gaps[i], value)
            return array(length(segment), octet_length(segment))

        def build_candidate(ends: Column, i: Column) -> Column:
            return struct(
                matches.kind.alias("kind"),
                (ends[0] - length(values[i])).alias("start"),
                ends[0].alias("end"),
                (ends[1] - octet_length(values[i])).alias("byte_start"),
                ends[1].alias("byte_end"),
                (matches.strict & _is_valid(matches.kind, values[i])).alias("certain"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        ends = prefix_scan(
            transform(values, segment_lengths), lambda a, b: zip_with(a, b, add)
        )
        return F.filter(
            transform(ends, build_candidate),
            lambda c: c.end - c.start >= _MIN_SPAN_LENGTH,
        )

    return let(split(text, matches.pattern), build_candidates)
