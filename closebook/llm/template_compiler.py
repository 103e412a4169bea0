"""Chat template compiler: folds constants in the syntax tree and compiles the result to Python closures."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from closebook.llm.template_syntax import (
    Apply,
    Body,
    Conditional,
    Constant,
    Expression,
    Generation,
    If,
    Loop,
    Name,
    Statement,
    TemplateError,
    Write,
    as_text,
    parse,
)

_TEXT_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass
class Rendering:
    """A buffer of rendered text and the (start, end) character spans included in the loss mask."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self.pieces)


class ChatTemplate:
    """A compiled chat template. See ``template_syntax`` for the language.

    A template can reference ``constants`` and ``n_turns``. Inside the loop it can also reference the
    message's ``role`` and ``content``, and ``loop.index``, ``loop.index0``, ``loop.first`` and
    ``loop.last``. Rendering a turn therefore needs only its row, its index and the turn count, so a
    long conversation can be split across tasks.

    The filters are ``trim``, ``upper``, ``lower``, ``capitalize``, ``length`` and ``escape``.
    ``escape`` doubles backslashes and inserts one after the first character of each of
    ``control_strings``, so that neither a parser nor a tokenizer matches a control string inside a
    message. ``unescape`` reverses it.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        control_strings: Sequence[str] = (),
    ):
        filters = _TEXT_FILTERS | {"escape": _make_escaper(control_strings)}
        bindings = dict(constants or {}) | {
            f"|{name}": _as_text_filter(func) for name, func in filters.items()
        }
        self.tree = fold_constants(parse(source), bindings)
        loop_indices = [
            index
            for index, statement in enumerate(self.tree)
            if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over the messages, outside any other block"
            )
        loop = self.tree[loop_indices[0]]
        self._variable = loop.variable
        self._opening = _generate_body(self.tree[: loop_indices[0]], {"n_turns"})
        self._turn = _generate_body(loop.body, {"n_turns", "loop", loop.variable})
        self._closing = _generate_body(self.tree[loop_indices[0] + 1 :], {"n_turns"})

    def render_turn(
        self, output: Rendering, role: str, content: str, index: int, n_turns: int
    ) -> None:
        """Render the turn at ``index``, with the conversation's prefix if it is first and suffix if it is last."""
        loop = {
            "index": index + 1,
            "index0": index,
            "first": index == 0,
            "last": index + 1 == n_turns,
        }
        scope = {
            "n_turns": n_turns,
            "loop": loop,
            self._variable: {"role": role, "content": content},
        }
        if loop["first"]:
            self._opening(scope, output)
        self._turn(scope, output)
        if loop["last"]:
            self._closing(scope, output)


def unescape(text: str) -> str:
    """Reverse the ``escape`` filter."""
    return _ESCAPED.sub(r"\1", text)


def fold_constants(body: Body, bindings: Mapping[str, Any]) -> Body:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded = []
    for statement in (
        result for node in body for result in _fold_statement(node, bindings)
    ):
        match folded[-1:], statement:
            case _, Write(Constant(None | "")):
                pass
            case [Write(Constant(previous))], Write(Constant(current)):
                folded[-1] = Write(Constant(as_text(previous) + as_text(current)))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: Statement, bindings: Mapping[str, Any]) -> Body:
    match statement:
        case Write(value):
            return (Write(_fold_expression(value, bindings)),)
        case Generation(body):
            return (Generation(fold_constants(body, bindings)),)
        case Loop(variable, body):
            unshadowed = {
                name: value
                for name, value in bindings.items()
                if name not in (variable, "loop")
            }
            return (Loop(variable, fold_constants(body, unshadowed)),)
        case If(test, then, otherwise):
            test = _fold_expression(test, bindings)
            then = fold_constants(then, bindings)
            otherwise = fold_constants(otherwise, bindings)
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else (If(test, then, otherwise),)
            )


def _fold_expression(expression: Expression, bindings: Mapping[str, Any]) -> Expression:
    match expression:
        case Name(name) if name in bindings:
            return Constant(bindings[name])
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_expression(test, bindings), Constant):
                return _fold_expression(
                    (then if test.value else otherwise) or test, bindings
                )
            return Conditional(
                test,
                *(
                    branch and _fold_expression(branch, bindings)
                    for branch in (then, otherwise)
                ),
            )
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(
                    f"A constant expression can't be evaluated: {error}"
                ) from error
    return expression


def _generate_body(
    body: Body, scope_names: set[str], masked: bool = False
) -> Callable[[dict, Rendering], None]:
    renderers = [
        _generate_statement(statement, scope_names, masked) for statement in body
    ]

    def render_body(scope: dict, output: Rendering) -> None:
        for render in renderers:
            render(scope, output)

    return renderers[0] if len(renderers) == 1 else render_body


def _generate_statement(
    statement: Statement, scope_names: set[str], masked: bool
) -> Callable[[dict, Rendering], None]:
    match statement:
        case Write(value):
            evaluate = _generate_expression(value, scope_names)
            return lambda scope, output: output.write(as_text(evaluate(scope)))
        case If(test, then, otherwise):
            test_fn = _generate_expression(test, scope_names)
            then_fn = _generate_body(then, scope_names, masked)
            else_fn = _generate_body(otherwise, scope_names, masked)
            return lambda scope, output: (then_fn if test_fn(scope) else else_fn)(
                scope, output
            )
        case Generation(body) if not masked:
            render_body = _generate_body(body, scope_names, masked=True)

            def render_with_loss_span(scope: dict, output: Rendering) -> None:
                start = output.length
                render_body(scope, output)
                output.loss_spans.append((start, output.length))

            return render_with_loss_span
    raise TemplateError(
        "The loop can't lie inside another block, nor a generation block inside another"
    )


def _generate_expression(
    expression: Expression, scope_names: set[str]
) -> Callable[[dict], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Name(name) if name in scope_names:
            return lambda scope: scope[name]
        case Apply(function, (operand,)):
            argument = _generate_expression(operand, scope_names)
            return lambda scope: function(argument(scope))
        case Apply(function, arguments):
            left, right = (
                _generate_expression(argument, scope_names) for argument in arguments
            )
            return lambda scope: function(left(scope), right(scope))
        case Conditional(test, None, otherwise):
            left, right = (
                _generate_expression(node, scope_names) for node in (test, otherwise)
            )
            return lambda scope: left(scope) or right(scope)
        case Conditional(test, then, None):
            left, right = (
                _generate_expression(node, scope_names) for node in (test, then)
            )
            return lambda scope: left(scope) and right(scope)
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                _generate_expression(node, scope_names)
                for node in (test, then, otherwise)
            )
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
    raise TemplateError(f"Unknown name or filter {expression.name.lstrip('|')!r}")


def _as_text_filter(function: Callable[[str], Any]) -> Callable[[Any], Any]:
    return lambda value: function(as_text(value))


def _make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "A control string needs at least two characters and no backslash"
        )
    first_char_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    escape_pattern = re.compile("|".join([r"\\", *first_char_patterns]))
    return lambda text: escape_pattern.sub(r"\g<0>\\", text)
