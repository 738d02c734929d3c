"""Compile a template AST to Python closures: constant folding, sandbox validation, then codegen.

A template consists of a header, one loop over ``messages``, and a footer. The loop can access the
current message's ``role`` and ``content``, plus ``loop.index``, ``index0``, ``first``, ``last`` and
``length``. The header can access ``messages[0]`` and the footer ``messages[-1]``. Only constants
carry over between sections, so each turn can be rendered independently of its conversation.

Template text is never executed as Python: there are no calls or attribute access, only the
operators below on strings, numbers and lists. Message text must pass through the ``escape`` filter
before output and can only be concatenated afterwards, because a later ``lower`` or ``replace``
could produce a control string.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from enum import IntEnum

from loanloom.llm.chat.escaping import make_escaper
from loanloom.llm.chat.syntax import (
    Apply,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Output,
    Set,
    Statement,
    TemplateError,
    parse,
)

# Output segments as (text, is inside a generation block) pairs.
Segments = list[tuple[str, bool]]
TurnRenderer = Callable[[str, str, int, int], Segments]


class _Taint(IntEnum):
    """The kind of message text a value may contain, ordered from safe to unsafe."""

    NO_TEXT, ESCAPED_TEXT, RAW_TEXT = range(3)


_MESSAGE_FIELDS = dict.fromkeys(("role", "content"), _Taint.RAW_TEXT)
_LOOP_FIELDS = dict.fromkeys(
    ("index", "index0", "first", "last", "length"), _Taint.NO_TEXT
)
_CONCAT_OPERATORS = ("~", "+")


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "not": operator.not_,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "item": operator.getitem,
    "list": lambda *items: items,
    "|length": len,
    "|trim": str.strip,
    "|upper": str.upper,
    "|lower": str.lower,
    "|capitalize": str.capitalize,
    "|replace": str.replace,
}


def compile_template(
    source: str, control_strings: Sequence[str], variables: Mapping[str, object]
) -> TurnRenderer:
    """Compile a template to a function of (role, content, zero-based index, conversation length).

    The function renders one turn, prepending the header to the first turn and appending the footer
    to the last. The ``escape`` filter escapes ``control_strings`` and any strings passed to it as
    arguments. ``variables`` are compile-time constants.
    """
    statements = fold_constants(parse(source), dict(variables))
    loop_indices = [
        i for i, statement in enumerate(statements) if isinstance(statement, For)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs one loop over messages, outside all other blocks"
        )
    (loop_index,) = loop_indices
    loop_var, _, loop_body = statements[loop_index]

    def compile_section(
        body: list[Statement], taints: dict
    ) -> Callable[[dict, Segments], None]:
        _validate_block(body, taints)
        return _compile_block(body, control_strings, learned=False)

    render_header = compile_section(
        statements[:loop_index], {"messages": {0: _MESSAGE_FIELDS}}
    )
    render_turn = compile_section(
        loop_body, {loop_var: _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
    )
    render_footer = compile_section(
        statements[loop_index + 1 :], {"messages": {-1: _MESSAGE_FIELDS}}
    )

    def render(role: str, content: str, index: int, length: int) -> Segments:
        message = {"role": role, "content": content}
        loop = _loop_context(index, length)
        segments = []
        if loop["first"]:
            render_header({"messages": {0: message}}, segments)
        render_turn({loop_var: message, "loop": loop}, segments)
        if loop["last"]:
            render_footer({"messages": {-1: message}}, segments)
        return segments

    return render


def fold_constants(
    statements: list[Statement], constants: dict[str, object]
) -> list[Statement]:
    """Evaluate everything that is independent of the conversation, updating ``constants`` in place.

    Eliminates dead branches, unrolls loops over constant lists and merges adjacent literal text.
    """
    folded = []
    for statement in statements:
        for simplified in _fold_statement(statement, constants):
            match folded[-1:], simplified:
                case [Output(Constant(previous_text))], Output(Constant(text)):
                    folded[-1] = Output(Constant(previous_text + text))
                case _:
                    folded.append(simplified)
    return folded


def _fold_statement(
    statement: Statement, constants: dict[str, object]
) -> list[Statement]:
    match statement:
        case Output(expr):
            expr = _fold_expression(expr, constants)
            return [
                Output(
                    Constant(_to_text(expr.value))
                    if isinstance(expr, Constant)
                    else expr
                )
            ]
        case Set(name, expr):
            expr = _fold_expression(expr, constants)
            constants.pop(name, None)
            if isinstance(expr, Constant):
                constants[name] = expr.value
            return [Set(name, expr)]
        case Generation(body):
            return [Generation(fold_constants(body, constants))]
        case If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, constants)
            # A variable assigned in either branch is only known at render time.
            reassigned = sorted(_assigned_names(then + otherwise) & constants.keys())
            initializers = [
                Set(name, Constant(constants.pop(name))) for name in reassigned
            ]
            return [
                *initializers,
                If(
                    test,
                    fold_constants(then, dict(constants)),
                    fold_constants(otherwise, dict(constants)),
                ),
            ]
    return _fold_loop(statement, constants)


def _fold_loop(loop: For, constants: dict[str, object]) -> list[Statement]:
    """Fold a loop, unrolling it if it iterates over a constant list.

    The loop variable and ``loop`` shadow outer names within the body. Assignments made in an
    unrolled loop remain visible after it.
    """
    items = _fold_expression(loop.items, constants)
    loop_vars = (loop.name, "loop")
    shadowed = {name: constants.pop(name) for name in loop_vars if name in constants}
    match items:
        case Name("messages"):
            folded = [For(loop.name, items, fold_constants(loop.body, dict(constants)))]
        case Constant([*values]):
            folded = []
            for index, item in enumerate(values):
                constants.update(
                    zip(loop_vars, (item, _loop_context(index, len(values))))
                )
                folded += fold_constants(loop.body, constants)
        case _:
            raise TemplateError("a loop runs over messages or over a constant list")
    for name in loop_vars:
        constants.pop(name, None)
    constants.update(shadowed)
    return folded


def _fold_expression(expr: Expression, constants: Mapping[str, object]) -> Expression:
    match expr:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
        case Apply(name, operands):
            operands = tuple(
                _fold_expression(operand, constants) for operand in operands
            )
            if name not in _OPERATORS or not all(
                isinstance(item, Constant) for item in operands
            ):
                return Apply(name, operands)
            try:
                return Constant(
                    _OPERATORS[name](*(operand.value for operand in operands))
                )
            except (TypeError, LookupError, ArithmeticError) as exc:
                raise TemplateError(f"{name} fails on its constants: {exc!r}") from exc
    return expr


def _assigned_names(statements: list[Statement]) -> set[str]:
    names = set()
    for statement in statements:
        if isinstance(statement, Set):
            names.add(statement.name)
        names.update(
            *(_assigned_names(block) for block in statement if isinstance(block, list))
        )
    return names


def _loop_context(index: int, length: int) -> dict[str, object]:
    last = index == length - 1
    return {
        "index": index + 1,
        "index0": index,
        "first": not index,
        "last": last,
        "length": length,
    }


def _validate_block(statements: list[Statement], taints: dict) -> None:
    """Check a block against the sandbox rules.

    ``taints`` maps each name in scope to its taint level, or to a dict of its fields.
    """
    for statement in statements:
        match statement:
            case Output(expr):
                if _infer_scalar_taint(expr, taints) is _Taint.RAW_TEXT:
                    raise TemplateError(
                        "a message's text can be written only through | escape, as its last filter"
                    )
            case Set(name, expr):
                taints[name] = _infer_taint(expr, taints)
            case Generation(body):
                _validate_block(body, taints)
            case If(test, then, otherwise):
                _infer_scalar_taint(test, taints)
                then_taints, else_taints = dict(taints), dict(taints)
                _validate_block(then, then_taints)
                _validate_block(otherwise, else_taints)
                taints.update(
                    {
                        key: _merge_taints(then_taints[key], else_taints[key])
                        for key in then_taints
                        if key in else_taints
                    }
                )
            case For():
                raise TemplateError(
                    "the loop over messages must stand outside all other blocks"
                )


def _infer_taint(expr: Expression, taints: dict) -> _Taint | dict:
    match expr:
        case Name(name):
            if name not in taints:
                raise TemplateError(
                    f"{name} is not defined in this part of the template"
                )
            return taints[name]
        case Apply("item", (container, Constant(key))) if isinstance(
            fields := _infer_taint(container, taints), dict
        ):
            if key not in fields:
                raise TemplateError(f"{key!r} is not one of {list(fields)}")
            return fields[key]
        case Apply("|escape", (text, *args)):
            if not all(
                isinstance(arg, Constant) and isinstance(arg.value, str) for arg in args
            ):
                raise TemplateError("escape takes only constant strings")
            return min(_infer_scalar_taint(text, taints), _Taint.ESCAPED_TEXT)
        case Apply(name, operands):
            if name not in _OPERATORS:
                raise TemplateError(f"there is no filter {name[1:]}")
            operand_taints = [
                _infer_scalar_taint(operand, taints) for operand in operands
            ]
            if any(operand_taints) and name != "|length":
                return (
                    max(operand_taints)
                    if name in _CONCAT_OPERATORS
                    else _Taint.RAW_TEXT
                )
        case Conditional():
            _, *branch_taints = [
                _infer_scalar_taint(operand, taints) for operand in expr
            ]
            return max(branch_taints)
    return _Taint.NO_TEXT


def _infer_scalar_taint(expr: Expression, taints: dict) -> _Taint:
    if isinstance(taint := _infer_taint(expr, taints), dict):
        raise TemplateError(f"choose one of {list(taint)}")
    return taint


def _merge_taints(left: _Taint | dict, right: _Taint | dict) -> _Taint | dict:
    """Merge a variable's taints from two branches conservatively."""
    if isinstance(left, dict) or isinstance(right, dict):
        return left if left == right else _Taint.RAW_TEXT
    return max(left, right)


def _compile_block(
    statements: list[Statement], control_strings: Sequence[str], learned: bool
) -> Callable[[dict, Segments], None]:
    steps = [
        _compile_statement(statement, control_strings, learned)
        for statement in statements
    ]

    def run(scope: dict, segments: Segments) -> None:
        for step in steps:
            step(scope, segments)

    return steps[0] if len(steps) == 1 else run


def _compile_statement(
    statement: Statement, control_strings: Sequence[str], learned: bool
) -> Callable[[dict, Segments], None]:
    match statement:
        case Output(Constant(text)):
            return lambda scope, segments: segments.append((text, learned))
        case Output(expr):
            eval_output = _compile_expression(expr, control_strings)
            return lambda scope, segments: segments.append(
                (_to_text(eval_output(scope)), learned)
            )
        case Set(name, expr):
            eval_value = _compile_expression(expr, control_strings)
            return lambda scope, segments: scope.update({name: eval_value(scope)})
        case Generation(body):
            return _compile_block(body, control_strings, learned=True)
    test = _compile_expression(statement.test, control_strings)
    then, otherwise = (
        _compile_block(block, control_strings, learned) for block in statement[1:]
    )
    return lambda scope, segments: (then if test(scope) else otherwise)(scope, segments)


def _compile_expression(
    expr: Expression, control_strings: Sequence[str]
) -> Callable[[dict], object]:
    match expr:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return operator.itemgetter(name)
        case Conditional():
            test, then, otherwise = (
                _compile_expression(operand, control_strings) for operand in expr
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Apply("|escape", (text, *args)):
            escape = make_escaper([*control_strings, *(arg.value for arg in args)])
            eval_text = _compile_expression(text, control_strings)
            return lambda scope: escape(_to_text(eval_text(scope)))
        case Apply(name, (left, Constant(right))):
            op, eval_left = _OPERATORS[name], _compile_expression(left, control_strings)
            return lambda scope: op(eval_left(scope), right)
    op = _OPERATORS[expr.operator]
    operands = [
        _compile_expression(operand, control_strings) for operand in expr.operands
    ]
    return lambda scope: op(*[operand(scope) for operand in operands])
