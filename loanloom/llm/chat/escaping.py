"""Reversible escaping of control strings that leaves ordinary text unchanged."""

import re
from collections.abc import Callable, Iterable
from functools import partial

_ESCAPE_PREFIX = "&#"
_ESCAPE_PATTERN = re.compile(r"&#([0-9]{1,7});")
# Control strings matching this pattern could reappear inside or overlap an escape sequence.
_AMBIGUOUS_CONTROL_PATTERN = re.compile(r"\A(?:#?[0-9]|;|#?\Z)|&")


def make_escaper(control_strings: Iterable[str]) -> Callable[[str], str]:
    """Return a function that escapes the first character of each control string as ``&#<number>;``.

    It also escapes ``&#`` itself, which keeps the escaping reversible, and any control string
    prefix at the end of the text, which subsequent output could otherwise complete.
    """
    control_strings = list(control_strings)
    if ambiguous := [
        control
        for control in control_strings
        if _AMBIGUOUS_CONTROL_PATTERN.search(control)
    ]:
        raise ValueError(f"these control strings cannot be escaped: {ambiguous}")

    def build_first_char_pattern(control: str) -> str:
        truncated = (
            re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
        )
        return f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *truncated])})"

    pattern = re.compile(
        "|".join(map(build_first_char_pattern, [*control_strings, _ESCAPE_PREFIX]))
    )
    return partial(pattern.sub, lambda match: f"{_ESCAPE_PREFIX}{ord(match[0])};")


def unescape(text: str) -> str:
    """Reverse the escaping applied by a ``make_escaper`` function."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)
