"""Parser for chat templates, which use a small subset of Jinja.

``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. Supported statements are ``{% if %}`` with ``elif``
and ``else``, ``{% for name in list %}``, ``{% set name = value %}`` and ``{% generation %}``, which marks text that the
model is trained to generate. A ``-`` inside a delimiter strips the whitespace on that side.

Expressions support literals, lists, names, ``a.b`` and ``a[b]``, filters after ``|``, ``% + - ~``, comparisons, ``in``,
``not``, ``and``, ``or`` and ``a if b else c``. Only filters can be called.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or fails to render a message."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A call to an operator or filter, identified by its name in the template."""

    operation: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    chosen: Expression
    otherwise: Expression


@dataclass(frozen=True)
class BoolOp:
    """A short-circuiting boolean operation. ``or`` returns its left operand if truthy, ``and`` if falsy."""

    left: Expression
    right: Expression
    stops_at: bool


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    body: Block
    otherwise: Block


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply | Conditional | BoolOp
Statement = Output | Assign | If | For | Generation
Block = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TOKEN = re.compile(
    rf"\s*(-?[%}}]}}|{_STRING}|\w+|[=!<>]=|[-+~%|.,<>=()\[\]])", re.DOTALL | re.ASCII
)
_TAG_START = re.compile(r"\{([{%#])(-?)")
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# Binary operator precedence; higher values bind more tightly.
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys("== != < <= > >= in not".split(), 4),
    "+": 5,
    "-": 5,
    "~": 6,
    "%": 7,
}
_NOT_PRECEDENCE = 3


def parse_template(source: str) -> Block:
    """Parse a template into an abstract syntax tree (AST)."""
    try:
        return _Parser(source).block()
    except RecursionError:
        raise TemplateError("The template is nested too deeply.") from None


def _tokens(source: str) -> Iterator[str | Constant]:
    """Tokenize a template, yielding literal text as constants, and tag delimiters and contents as strings."""
    position, strip_next = 0, False
    while True:
        tag_start = _TAG_START.search(source, position)
        text = source[position : tag_start.start() if tag_start else None]
        text = text.lstrip() if strip_next else text
        yield Constant(text.rstrip() if tag_start and tag_start[2] else text)
        if not tag_start:
            return
        if tag_start[1] == "#":
            position = source.find("#}", tag_start.end()) + 2
            if position < tag_start.end():
                raise TemplateError("A comment is not closed.")
            strip_next = source[position - 3] == "-"
            continue
        yield "{" + tag_start[1]
        position, token = tag_start.end(), ""
        while token not in ("}}", "%}"):
            if not (match := _TOKEN.match(source, position)):
                raise TemplateError(
                    f"Can't read the template from position {position} on."
                )
            strip_next = match[1] in ("-}}", "-%}")
            position = match.end()
            token = match[1][1:] if strip_next else match[1]
            yield token


class _Parser:
    def __init__(self, source: str) -> None:
        self.tokens = deque([*_tokens(source), None, None])

    def accept(self, token: str) -> bool:
        return self.tokens[0] == token and bool(self.tokens.popleft())

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise TemplateError(
                    f"Expected {token} but found {self.tokens[0] or 'the end'}."
                )

    def name(self) -> str:
        token = self.tokens.popleft()
        if (
            not isinstance(token, str)
            or not token.isidentifier()
            or token.startswith("_")
        ):
            raise TemplateError(f"{token} is not allowed as a name.")
        return token

    def block(self, *end_tags: str) -> Block:
        """Parse statements until one of ``end_tags`` or the end of the input."""
        statements = []
        while self.tokens[0] is not None and not (
            self.tokens[0] == "{%" and self.tokens[1] in end_tags
        ):
            token = self.tokens.popleft()
            if token == "{%":
                statements.append(self.statement())
                self.expect("%}")
            elif token == "{{":
                statements.append(Output(self.expression()))
                self.expect("}}")
            else:
                statements.append(Output(token))
        return tuple(statements)

    def body(self, end_tag: str) -> Block:
        self.expect("%}")
        statements = self.block(end_tag)
        self.expect("{%", end_tag)
        return statements

    def statement(self) -> Statement:
        keyword = self.name()
        if keyword == "if":
            return self.conditional()
        if keyword == "generation":
            return Generation(self.body("endgeneration"))
        if keyword not in ("set", "for"):
            raise TemplateError(f"Unexpected statement {keyword}.")
        name = self.name()
        self.expect("=" if keyword == "set" else "in")
        value = self.expression()
        return (
            Assign(name, value)
            if keyword == "set"
            else For(name, value, self.body("endfor"))
        )

    def conditional(self) -> If:
        test = self.expression()
        self.expect("%}")
        body = self.block("elif", "else", "endif")
        self.expect("{%")
        if self.accept("elif"):
            return If(test, body, (self.conditional(),))
        if self.accept("else"):
            return If(test, body, self.body("endif"))
        self.expect("endif")
        return If(test, body, ())

    def expression(self) -> Expression:
        value = self.binary(0)
        if not self.accept("if"):
            return value
        test = self.binary(0)
        return Conditional(
            test, value, self.expression() if self.accept("else") else Constant(None)
        )

    def binary(self, parent_precedence: int) -> Expression:
        left = (
            Apply("not", (self.binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self.postfix()
        )
        while _PRECEDENCE.get(self.tokens[0], 0) > parent_precedence:
            operator = self.tokens.popleft()
            if operator == "not":
                self.expect("in")
            right = self.binary(_PRECEDENCE[operator])
            if operator in ("and", "or"):
                left = BoolOp(left, right, stops_at=operator == "or")
            elif operator == "not":
                left = Apply("not", (Apply("in", (left, right)),))
            else:
                left = Apply(operator, (left, right))
        return left

    def postfix(self) -> Expression:
        value = self.atom()
        while True:
            if self.accept("."):
                value = Apply("[]", (value, Constant(self.name())))
            elif self.accept("["):
                value = Apply("[]", (value, *self.items("]")))
            elif self.accept("|"):
                value = Apply(
                    self.name(), (value, *(self.items(")") if self.accept("(") else ()))
                )
            else:
                return value

    def atom(self) -> Expression:
        if self.accept("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("[,]", self.items("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self.atom()))
        token = self.tokens[0]
        if token[0] in "'\"":
            raw_string = self.tokens.popleft()[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    raw_string,
                )
            )
        if token.isdigit():
            return Constant(int(self.tokens.popleft()))
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def items(self, end_token: str) -> tuple[Expression, ...]:
        values = []
        while not self.accept(end_token):
            if values:
                self.expect(",")
            values.append(self.expression())
        return tuple(values)
