"""Parser and AST for the chat template language, a small subset of Jinja.

Tags      ``{{ value }}``, ``{# comment #}``, and ``{% ... %}`` with ``if``/``elif``/``else``,
          ``for``, ``set`` and ``generation``. A ``-`` just inside a tag delimiter strips the
          adjacent whitespace.
Values    strings, integers, ``true``, ``false``, ``none``, lists, names, ``a.b`` and ``a[b]``.
Operators from lowest to highest precedence: ``a if b else c``; ``or``; ``and``; ``not``;
          comparisons, ``in`` and ``not in``; ``+`` and ``-``; ``~`` (string concatenation); ``%``;
          ``a | filter(b)``.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox rules."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    """An operator or filter application. Filter names are prefixed with ``|``."""

    operator: str
    operands: tuple


class Conditional(NamedTuple):
    """A short-circuiting conditional expression, also used to represent ``and`` and ``or``."""

    test: tuple
    then: tuple
    otherwise: tuple


class Output(NamedTuple):
    value: tuple


class Set(NamedTuple):
    name: str
    value: tuple


class If(NamedTuple):
    test: tuple
    then: list
    otherwise: list


class For(NamedTuple):
    name: str
    items: tuple
    body: list


class Generation(NamedTuple):
    """A block whose output is included in the training loss."""

    body: list


Expression = Constant | Name | Apply | Conditional
Statement = Output | Set | If | For | Generation

_TAG_START = re.compile(r"\{([{%#])(-?)")
_COMMENT_END = re.compile(r"(-?)#\}")
_TOKEN = re.compile(
    r"""\s*(?:(?P<strip>-?)(?P<end>[}%]\})
    |(?P<word>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|[=!<>]=|[-+~%<>=|.,()\[\]]))""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> list[Statement]:
    """Parse a template into statements. Raises TemplateError with the line number if malformed."""
    return _Parser(source).block()


class _Token(NamedTuple):
    # Literal text between tags is a Constant; other tokens keep their source text.
    word: str | Constant | None
    at: int


def _tokenize(source: str) -> Iterator[_Token]:
    pos, strip_next = 0, False
    while True:
        tag = _TAG_START.search(source, pos)
        text = source[pos : tag.start() if tag else None]
        text = text.lstrip() if strip_next else text
        if text := text.rstrip() if tag and tag[2] else text:
            yield _Token(Constant(text), pos)
        if not tag:
            yield _Token(None, len(source))
            return
        if tag[1] == "#":
            match = _COMMENT_END.search(source, tag.end())
        else:
            yield _Token("{" + tag[1], tag.start())
            match = tag
            while (match := _TOKEN.match(source, match.end())) and not match["end"]:
                yield _Token(match["word"], match.end())
        if not match:
            raise _syntax_error(
                source, tag.start(), "a tag is not closed, or holds a stray character"
            )
        if tag[1] != "#":
            yield _Token(match["end"], match.end())
        pos, strip_next = match.end(), bool(match[1])


def _syntax_error(source: str, pos: int, message: str) -> TemplateError:
    line = source.count("\n", 0, pos) + 1
    return TemplateError(f"line {line}: {message}")


class _Parser:
    def __init__(self, source: str):
        self._source = source
        self._ahead = deque(_tokenize(source))

    def block(self, *end_keywords: str) -> list[Statement]:
        """Parse statements up to a tag in ``end_keywords``, leaving that keyword unconsumed."""
        body = []
        while end_keywords or self._next is not None:
            if isinstance(self._next, Constant):
                body.append(Output(self._take()))
            elif self._accept("{{"):
                body.append(Output(self._closed(self._expression(), "}}")))
            elif not self._accept("{%"):
                raise self._expected(f"{{% {end_keywords[-1]} %}}")
            elif self._next in end_keywords:
                break
            else:
                body.append(self._statement())
        return body

    def _statement(self) -> Statement:
        match self._expect("if", "for", "set", "generation"):
            case "if":
                return self._closed(self._branches(), "endif", "%}")
            case "for":
                name = self._closed(self._name(), "in")
                items = self._expression()
                self._expect("%}")
                return self._closed(
                    For(name, items, self.block("endfor")), "endfor", "%}"
                )
            case "set":
                return self._closed(
                    Set(self._closed(self._name(), "="), self._expression()), "%}"
                )
        self._expect("%}")
        return self._closed(
            Generation(self.block("endgeneration")), "endgeneration", "%}"
        )

    def _branches(self) -> If:
        test = self._closed(self._expression(), "%}")
        then = self.block("elif", "else", "endif")
        if self._accept("elif"):
            return If(test, then, [self._branches()])
        has_else = self._accept("else") and self._expect("%}")
        return If(test, then, self.block("endif") if has_else else [])

    def _expression(self) -> Expression:
        expr = self._operation(0)
        if not self._accept("if"):
            return expr
        test = self._operation(0)
        return Conditional(
            test, expr, self._expression() if self._accept("else") else Constant("")
        )

    def _operation(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._selection(self._atom())
        if _PRECEDENCE_LEVELS[level] == ("not",):
            if self._accept("not"):
                return Apply("not", (self._operation(level),))
            return self._operation(level + 1)
        left = self._operation(level + 1)
        while operator := self._accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                operator = self._closed("not in", "in")
            right = self._operation(level + 1)
            short_circuit = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuit.get(operator) or Apply(operator, (left, right))
        return left

    def _selection(self, expr: Expression) -> Expression:
        while postfix_op := self._accept(".", "[", "|"):
            if postfix_op == "|":
                name = self._name()
                expr = Apply(
                    f"|{name}", (expr, *(self._list(")") if self._accept("(") else ()))
                )
            elif postfix_op == ".":
                expr = Apply("item", (expr, Constant(self._name())))
            else:
                expr = Apply("item", (expr, self._closed(self._expression(), "]")))
        return expr

    def _atom(self) -> Expression:
        if self._accept("("):
            return self._closed(self._expression(), ")")
        if self._accept("["):
            return Apply("list", self._list("]"))
        if self._accept("-"):
            return Apply("-", (Constant(0), self._selection(self._atom())))
        if self._next[0] in "'\"":
            unquoted = self._take()[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), unquoted
                )
            )
        if self._next.isdigit():
            return Constant(int(self._take()))
        name = self._name()
        return (
            Constant(_KEYWORD_LITERALS[name.lower()])
            if name.lower() in _KEYWORD_LITERALS
            else Name(name)
        )

    def _list(self, end_token: str) -> tuple:
        items = []
        while not self._accept(end_token):
            items.append(self._expression())
            if self._next != end_token:
                self._expect(",")
        return tuple(items)

    def _name(self) -> str:
        if not self._next.isidentifier():
            raise self._expected("a name or a value")
        return self._take()

    @property
    def _next(self) -> str | Constant | None:
        return self._ahead[0].word

    def _take(self) -> str | Constant:
        return self._ahead.popleft().word

    def _accept(self, *tokens: str) -> str | None:
        return self._take() if self._next in tokens else None

    def _expect(self, *tokens: str) -> str:
        if self._next not in tokens:
            raise self._expected(" or ".join(tokens))
        return self._take()

    def _closed[T](self, parsed: T, *tokens: str) -> T:
        for token in tokens:
            self._expect(token)
        return parsed

    def _expected(self, expected: str) -> TemplateError:
        found = self._next or "the end"
        return _syntax_error(
            self._source, self._ahead[0].at, f"expected {expected}, found {found}"
        )
