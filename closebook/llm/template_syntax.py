"""Syntax tree and parser for the chat template language.

    {{ expression }}                                      outputs a value
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}        exactly once, at the top level
    {% generation %} ... {% endgeneration %}              includes its output in the loss mask
    {# comment #}                                         a minus inside any tag strips adjacent whitespace

Expressions support strings, integers, ``true``, ``false``, ``none``, names, ``a.b`` or ``a['b']``,
``a | filter``, ``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if b else c``.

The language is sandboxed by construction. It has no calls, assignments or other loops, and dot access
is only a dict lookup, so a template can't access Python objects or run for long.
"""

import operator
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template can't be compiled."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: Any


@dataclass(frozen=True)
class Name:
    """A reference to a constant, a filter (prefixed with ``|``) or a loop variable."""

    name: str


@dataclass(frozen=True)
class Apply:
    """A built-in operation applied to its arguments."""

    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional expression. A None branch evaluates to the value of the test."""

    test: "Expression"
    then: "Expression | None"
    otherwise: "Expression | None"


@dataclass(frozen=True)
class Write:
    """A statement that outputs literal text or the value of an expression."""

    value: "Expression"


@dataclass(frozen=True)
class If:
    """An if/else statement."""

    test: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Generation:
    """A block whose output the model is trained to produce."""

    body: "Body"


@dataclass(frozen=True)
class Loop:
    """The loop that renders each message."""

    variable: str
    body: "Body"


Expression = Constant | Name | Apply | Conditional
Statement = Write | If | Generation | Loop
Body = tuple[Statement, ...]


def as_text(value: Any) -> str:
    """Convert a value to text, rendering None as an empty string."""
    return "" if value is None else str(value)


def look_up(container: Any, key: Any) -> Any:
    """Return a dict's value for ``key``, or None. Templates may not access members of any other type."""
    return container.get(key) if isinstance(container, dict) else None


_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_INSIDE_TAG = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_INSIDE_TAG}\}}\}}|\{{%{_INSIDE_TAG}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
# Ordered from lowest to highest precedence.
_BINARY_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, container: item in container,
    },
    {
        "+": operator.add,
        "-": operator.sub,
        "~": lambda left, right: as_text(left) + as_text(right),
    },
    {"%": lambda dividend, divisor: operator.index(dividend) % operator.index(divisor)},
)


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    body, _, _ = _parse_body(_split(source), closers=())
    return body


class _TokenStream:
    """The tokens of a single tag, with a recursive descent parser for expressions."""

    def __init__(self, tag: str):
        self._tag = tag
        self._rest = deque(
            _TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
        )

    def take(self) -> str:
        if not self._rest:
            raise TemplateError(f"{self._tag} ends too early")
        return self._rest.popleft()

    def accept(self, *expected: str) -> str | None:
        return self.take() if self._rest and self._rest[0] in expected else None

    def expect(self, expected: str) -> None:
        if not self.accept(expected):
            raise TemplateError(f"Expected {expected!r} in {self._tag}")

    def finish(self) -> None:
        if self._rest:
            raise TemplateError(f"Unexpected {self._rest[0]!r} in {self._tag}")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, None, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), None) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_BINARY_OPERATORS):
            return self._suffixed()
        value = self._binary(precedence + 1)
        while op := self.accept(*_BINARY_OPERATORS[precedence]):
            value = Apply(
                _BINARY_OPERATORS[precedence][op], (value, self._binary(precedence + 1))
            )
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while op := self.accept(".", "[", "|"):
            if op == "|":
                value = Apply(operator.call, (Name(f"|{self.take()}"), value))
            elif op == ".":
                value = Apply(look_up, (value, Constant(self.take())))
            else:
                value = Apply(look_up, (value, self._expression()))
                self.expect("]")
        return value

    def _atom(self) -> Expression:
        token = self.take()
        if token == "(":
            value = self._expression()
            self.expect(")")
            return value
        if token[0] in "'\"":
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _STRING_ESCAPES.get(match[1], match[1]),
                    token[1:-1],
                )
            )
        if token.isdecimal():
            return Constant(int(token))
        if not token.isidentifier():
            raise TemplateError(f"Unexpected {token!r} in {self._tag}")
        return (
            Constant(_KEYWORD_VALUES[token])
            if token in _KEYWORD_VALUES
            else Name(token)
        )


def _split(source: str) -> deque[Write | _TokenStream]:
    """Split a template into output statements and tokenized block tags, in source order."""
    parts = ["", *_TAG.split(source), ""]
    elements = deque()
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"Unclosed tag {unclosed[0]!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        elements.append(Write(Constant(text.rstrip() if tag[2:3] == "-" else text)))
        if tag.startswith("{{"):
            elements.append(Write(_TokenStream(tag).last_expression()))
        elif tag.startswith("{%"):
            elements.append(_TokenStream(tag))
    return elements


def _parse_body(
    elements: deque[Write | _TokenStream], closers: tuple[str, ...]
) -> tuple[Body, str | None, _TokenStream | None]:
    """Parse up to a closing tag and return the statements, the tag's keyword and its remaining tokens."""
    body = []
    while elements:
        element = elements.popleft()
        if isinstance(element, Write):
            body.append(element)
        elif (keyword := element.take()) in closers:
            return tuple(body), keyword, element
        else:
            body.append(_parse_block(keyword, element, elements))
    if closers:
        raise TemplateError(f"Missing {{% {closers[-1]} %}}")
    return tuple(body), None, None


def _parse_until(
    end_keyword: str, opening_tag: _TokenStream, elements: deque[Write | _TokenStream]
) -> Body:
    opening_tag.finish()
    body, _, closing_tag = _parse_body(elements, (end_keyword,))
    closing_tag.finish()
    return body


def _parse_block(
    keyword: str, tokens: _TokenStream, elements: deque[Write | _TokenStream]
) -> Statement:
    if keyword == "generation":
        return Generation(_parse_until("endgeneration", tokens, elements))
    if keyword == "for":
        variable = tokens.take()
        tokens.expect("in")
        tokens.expect("messages")
        return Loop(variable, _parse_until("endfor", tokens, elements))
    if keyword != "if":
        raise TemplateError(f"Unexpected {{% {keyword} %}}")
    test = tokens.last_expression()
    then, end_keyword, closing_tag = _parse_body(elements, ("elif", "else", "endif"))
    if end_keyword == "elif":
        return If(test, then, (_parse_block("if", closing_tag, elements),))
    closing_tag.finish()
    return If(
        test,
        then,
        _parse_until("endif", closing_tag, elements) if end_keyword == "else" else (),
    )
