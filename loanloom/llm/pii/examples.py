"""Synthetic labelled sentences for training when no annotated corpus is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    create_map,
    floor,
    format_string,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from loanloom.llm.columns import let, hash_uniform
from loanloom.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    extract_digits,
    luhn_remainder,
)

# Templates for each PII kind, with hard negatives under "other". Placeholders: # is a digit, % a
# digit from 2 to 9, ^ a number up to 255, & a hex group, ~ a word, and ! the Luhn check digit.
_FORMATS = {
    "email": "~@~.com|~.~@~.org|~é~@~.fr|~## @ ~.net|~ [at] ~ [dot] com|~(at)~.de|~[at]~[.]org"
    "|~ at ~ dot com|~.~ AT ~ DOT edu|~.##@~#.~.com",
    "ip": "^.^.^.^|^.^.^.^|^[.]^[.]^[.]^|^.^.^[.]^|^ dot ^ dot ^ dot ^|2001:&:&:&:&:&:&:&"
    "|fe80::&:&:&:&|2a0#:&::&",
    "card": "4##############!|5##############!|4### #### #### ###!|5###-####-####-###!"
    "|4###.####.####.###!|37## ###### ####!|6011###########!",
    "phone": "+1 (###) %##-####|+1-%##-%##-####|(%##) %##-####|%##-%##-####|%##.%##.####"
    "|+%# ## #### ####|+%# 9## ### ###|00%# ### #######|0% ## ## ## ##|0%## #######|+%##########",
    "other": "#.#.#|%##.%##.%##.%##|#.#.#.#.##|20##-0%-1#|0%/1#/20##|0%.1#.20##|1#:3#:4#|##########"
    "|978-#-###-#####-#|978##########|%###############|%### #### #### ####|%## ### ###|$%##.##"
    "|19## 19## 20## 20##|0.########|~ at ~.com|&##########&&|&##############&|20##-20##"
    "|~-####-####|&:##:##|%###|1# 2# 3# 4# 5#|0# 0# 1#|+#.##",
}
# Adds formats that count as PII only after a context keyword: mistyped cards, bare phone numbers.
_CUED_FORMATS = _FORMATS | {
    "card": _FORMATS["card"] + "|4###############|5### #### #### ####",
    "phone": _FORMATS["phone"] + "|%#########|%## ### ###|%##-####",
}


def made_up_examples(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Generate ``rows`` texts with two synthetic values each, labelled with their PII ``spans``."""
    is_adjacent = hash_uniform("adjacent", "id") < 0.25
    separator = when(is_adjacent, " ").otherwise(
        _pick_option("between", " ~ ~ |, ~ |. ~ ~ |!! ~!! |\n~ ")
    )
    parts = spark.range(0, rows, numPartitions=4).select(
        _generate_slot(
            "first", _pick_option("opening", "~ ~ |~ ~ ~, |"), lit(True)
        ).alias("first"),
        _generate_slot("second", separator, ~is_adjacent).alias("second"),
        _fill_pattern("closing", _pick_option("closing", " ~ ~.|.||, ~|) ~")).alias(
            "closing"
        ),
    )
    first_end = length(concat("first.lead", "first.value"))
    text = concat("first.lead", "first.value", "second.lead", "second.value", "closing")
    spans = array(
        _slot_span(col("first"), lit(0)), _slot_span(col("second"), first_end)
    )
    pii_spans = F.filter(spans, lambda span: span.kind != "other")
    return parts.select(text.alias("text"), pii_spans.alias("spans"))


def _generate_slot(name: str, filler: Column, allow_keyword: Column) -> Column:
    """Generate a value of a random kind and the text that precedes it."""
    kind = _pick_option(f"{name} kind", "|".join([*KINDS, "other", "other", "other"]))
    has_keyword = allow_keyword & (hash_uniform(f"{name} cued", "id") < 0.4)

    def lookup_by_kind(options: dict[str, str]) -> Column:
        return create_map(*(lit(part) for entry in options.items() for part in entry))[
            kind
        ]

    keyword = _pick_option(
        f"{name} cue",
        lookup_by_kind(
            {kind: "|".join(words) for kind, words in CONTEXT_KEYWORDS.items()}
        ),
    )
    keyword_prefix = concat(
        filler, keyword, _pick_option(f"{name} link", " |: | is | no. | ~ ")
    )
    formats = when(has_keyword, lookup_by_kind(_CUED_FORMATS)).otherwise(
        lookup_by_kind(_FORMATS)
    )
    return struct(
        kind.alias("kind"),
        _fill_pattern(
            f"{name} lead", when(has_keyword, keyword_prefix).otherwise(filler)
        ).alias("lead"),
        _fill_pattern(f"{name} value", _pick_option(f"{name} format", formats)).alias(
            "value"
        ),
    )


def _slot_span(slot: Column, offset: Column) -> Column:
    start = offset + length(slot.lead)
    return struct(
        slot.kind, start.alias("start"), (start + length(slot.value)).alias("end")
    )


def _pick_option(salt: str, options: Column | str) -> Column:
    """Pick one of the pipe-delimited options by hashing ``salt`` and the row id."""
    choices = split(lit(options), r"\|")
    return choices[(hash_uniform(salt, "id") * size(choices)).cast("int")]


def _fill_pattern(salt: str, pattern: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        def random_int(bound: int) -> Column:
            return floor(hash_uniform(salt, "id", index) * bound)

        word = translate(random_int(10**5).cast("string"), "0123456789", "aeionrstlm")
        return (
            when(char == "#", random_int(10).cast("string"))
            .when(char == "%", (random_int(8) + 2).cast("string"))
            .when(char == "^", random_int(256).cast("string"))
            .when(char == "&", format_string("%x", random_int(1 << 16)))
            .when(char == "~", word)
            .otherwise(char)
        )

    def fill_check_digit(value: Column) -> Column:
        digit = (10 - luhn_remainder(concat(extract_digits(value), lit("0")))) % 10
        return regexp_replace(value, lit(r"(?<=\d)!"), digit.cast("string"))

    return let(
        array_join(transform(split(pattern, ""), fill_placeholder), ""),
        fill_check_digit,
    )
