"""Parse chat templates, apply constant folding, and compile the result to Python closures.

Templates are sandboxed: they can only access plain data, look up fields by key (never as attributes), and use the
operations listed here. Unknown names and filters are rejected at compile time.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from redeemark.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    BoolOp,
    Name,
    Statement,
    TemplateError,
    Output,
    parse_template,
)

Scope = dict[str, Any]
Operations = Mapping[str, Callable[..., Any]]

_ESCAPED = re.compile(r"\\(\\?)")


@dataclass
class RenderedOutput:
    """Rendered text fragments, their total length, and the code point ranges covered by ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.pieces)


@dataclass(frozen=True)
class ChatTemplate:
    """A template's ``source``, the ``constants`` it can reference, and the ``controls`` its ``escape`` filter escapes.

    The source must iterate over ``messages`` in exactly one top-level loop, where ``loop`` holds each message's
    position. This allows a long conversation to be rendered in chunks.
    """

    source: str
    controls: tuple[str, ...] = ()
    constants: Mapping[str, Any] = field(default_factory=dict)

    def folded(self) -> Block:
        """Return the AST after constant-folding everything that does not depend on the messages."""
        bindings = {name: Constant(value) for name, value in self.constants.items()}
        return _fold_block(
            parse_template(self.source), bindings, self._operations(), top_level=True
        )

    def compile(self) -> Callable[..., RenderedOutput]:
        """Return a function that renders messages. For a chunk, also pass its offset and the total message count."""
        tree = self.folded()
        operations = self._operations()
        loop_indices = [
            i
            for i, node in enumerate(tree)
            if isinstance(node, For) and node.items == Name("messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one top-level loop over messages."
            )
        loop = tree[loop_indices[0]]
        render_prefix, render_suffix = (
            _compile_block(block, operations)
            for block in (tree[: loop_indices[0]], tree[loop_indices[0] + 1 :])
        )
        render_messages = _compile_loop(
            loop.name, _compile_block(loop.body, operations)
        )

        def render(
            messages: Sequence[Mapping[str, Any]],
            offset: int = 0,
            total: int | None = None,
        ) -> RenderedOutput:
            scope = {}
            output = RenderedOutput()
            total = total or len(messages)
            render_prefix(scope, RenderedOutput() if offset else output)
            render_messages(scope, output, messages, offset, total)
            if offset + len(messages) == total:
                render_suffix(scope, output)
            return output

        return render

    def _operations(self) -> Operations:
        return {**_OPERATIONS, "escape": _make_escaper(self.controls)}


def unescape(text: str) -> str:
    """Reverse the ``escape`` filter."""
    return _ESCAPED.sub(r"\1", text)


def _make_escaper(controls: Sequence[str]) -> Callable[[Any], str]:
    """Build a filter that doubles backslashes and inserts one after the first character of each control string."""
    if any(len(control) < 2 or "\\" in control for control in controls):
        raise TemplateError(
            "Control strings need two characters or more and no backslash."
        )
    pattern = re.compile(
        "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(control[0])}(?={re.escape(control[1:])})"
                    for control in controls
                ),
            ]
        )
    )
    return lambda value: pattern.sub(r"\g<0>\\", _as_text(value))


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_field(value: Any, key: Any) -> Any:
    return value.get(key) if isinstance(value, dict) else value[key]


_OPERATIONS: Operations = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not": operator.not_,
    "[]": _get_field,
    "[,]": lambda *items: list(items),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: _as_text(value).lower(),
    "upper": lambda value: _as_text(value).upper(),
    "trim": lambda value: _as_text(value).strip(),
}


def _call_operation(operations: Operations, name: str, args: Sequence[Any]) -> Any:
    try:
        return operations[name](*args)
    except (TypeError, LookupError, ArithmeticError) as error:
        raise TemplateError(f"The operation {name} failed: {error}") from error


def _fold_expression(
    node: Expression, bindings: Mapping[str, Expression], operations: Operations
) -> Expression:
    """Constant-fold an expression. ``bindings`` maps each name to its constant, or to itself if message-dependent."""
    match node:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"The name {name} can't be used here.")
            return bindings[name]
        case Apply(operation, arguments):
            if operation not in operations:
                raise TemplateError(f"There is no filter {operation}.")
            folded = tuple(
                _fold_expression(argument, bindings, operations)
                for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in folded):
                return Constant(
                    _call_operation(
                        operations, operation, [argument.value for argument in folded]
                    )
                )
            return Apply(operation, folded)
        case Conditional(test, if_true, if_false):
            if isinstance(
                test := _fold_expression(test, bindings, operations), Constant
            ):
                return _fold_expression(
                    if_true if test.value else if_false, bindings, operations
                )
            return Conditional(
                test,
                _fold_expression(if_true, bindings, operations),
                _fold_expression(if_false, bindings, operations),
            )
        case BoolOp(left, right, short_circuit_on):
            if isinstance(
                left := _fold_expression(left, bindings, operations), Constant
            ):
                return (
                    left
                    if bool(left.value) == short_circuit_on
                    else _fold_expression(right, bindings, operations)
                )
            return BoolOp(
                left, _fold_expression(right, bindings, operations), short_circuit_on
            )
    return node


def _fold_block(
    block: Block,
    bindings: dict[str, Expression],
    operations: Operations,
    top_level: bool = False,
) -> Block:
    """Constant-fold a block, merging adjacent constant outputs."""
    folded, text = [], ""
    for statement in (
        result
        for node in block
        for result in _fold_statement(node, bindings, operations, top_level)
    ):
        if isinstance(statement, Output) and isinstance(statement.value, Constant):
            text += _as_text(statement.value.value)
        else:
            folded += [Output(Constant(text)), statement] if text else [statement]
            text = ""
    return (*folded, Output(Constant(text))) if text else tuple(folded)


def _fold_statement(
    node: Statement,
    bindings: dict[str, Expression],
    operations: Operations,
    top_level: bool,
) -> Iterator[Statement]:
    match node:
        case Output(value):
            yield Output(_fold_expression(value, bindings, operations))
        case Assign(name, value):
            value = _fold_expression(value, bindings, operations)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            if not isinstance(value, Constant):
                yield Assign(name, value)
        case Generation(body):
            yield Generation(_fold_block(body, bindings, operations))
        case For(name, items, body):
            items = (
                items
                if top_level and items == Name("messages")
                else _fold_expression(items, bindings, operations)
            )
            yield For(
                name,
                items,
                _fold_block(
                    body,
                    {**bindings, name: Name(name), "loop": Name("loop")},
                    operations,
                ),
            )
        case If(test, body, else_body):
            if isinstance(
                test := _fold_expression(test, bindings, operations), Constant
            ):
                yield from _fold_block(
                    body if test.value else else_body, bindings, operations, top_level
                )
            else:
                yield If(test, *_fold_branches((body, else_body), bindings, operations))


def _fold_branches(
    branches: Sequence[Block], bindings: dict[str, Expression], operations: Operations
) -> list[Block]:
    """Fold both branches of a non-constant ``if``. Names whose values differ between branches become non-constant."""
    then_scope, else_scope = scopes = dict(bindings), dict(bindings)
    blocks = [
        _fold_block(branch, scope, operations)
        for branch, scope in zip(branches, scopes)
    ]
    for name in sorted(
        name
        for name in then_scope | else_scope
        if then_scope.get(name) != else_scope.get(name)
    ):
        bindings[name] = Name(name)
        blocks = [
            (*block, Assign(name, scope.get(name, Constant(None))))
            for block, scope in zip(blocks, scopes)
        ]
    return blocks


def _compile_expression(
    node: Expression, operations: Operations
) -> Callable[[Scope], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return operator.itemgetter(name)
        case Apply(operation, arguments):
            compiled_args = [
                _compile_expression(argument, operations) for argument in arguments
            ]
            return lambda scope: _call_operation(
                operations, operation, [arg(scope) for arg in compiled_args]
            )
        case Conditional(test, if_true, if_false):
            test, if_true, if_false = (
                _compile_expression(child, operations)
                for child in (test, if_true, if_false)
            )
            return lambda scope: if_true(scope) if test(scope) else if_false(scope)
        case BoolOp(left, right, short_circuit_on):
            left = _compile_expression(left, operations)
            right = _compile_expression(right, operations)
            return lambda scope: (
                left_value
                if bool(left_value := left(scope)) == short_circuit_on
                else right(scope)
            )


def _compile_block(
    block: Block, operations: Operations
) -> Callable[[Scope, RenderedOutput], None]:
    steps = [_compile_statement(statement, operations) for statement in block]

    def render_block(scope: Scope, output: RenderedOutput) -> None:
        for step in steps:
            step(scope, output)

    return render_block


def _compile_statement(
    node: Statement, operations: Operations
) -> Callable[[Scope, RenderedOutput], None]:
    match node:
        case Output(value):
            return _compile_output(_compile_expression(value, operations))
        case Assign(name, value):
            value = _compile_expression(value, operations)
            return lambda scope, output: scope.update({name: value(scope)})
        case Generation(body):
            return _compile_generation(_compile_block(body, operations))
        case For(name, items, body):
            items = _compile_expression(items, operations)
            loop = _compile_loop(name, _compile_block(body, operations))
            return lambda scope, output: loop(
                scope,
                output,
                (sequence := items(scope)),
                0,
                _call_operation(operations, "length", [sequence]),
            )
        case If(test, body, else_body):
            test = _compile_expression(test, operations)
            body = _compile_block(body, operations)
            else_body = _compile_block(else_body, operations)
            return lambda scope, output: (body if test(scope) else else_body)(
                scope, output
            )


def _compile_output(
    value: Callable[[Scope], Any],
) -> Callable[[Scope, RenderedOutput], None]:
    def render_output(scope: Scope, output: RenderedOutput) -> None:
        output.pieces.append(text := _as_text(value(scope)))
        output.length += len(text)

    return render_output


def _compile_generation(
    body: Callable[[Scope, RenderedOutput], None],
) -> Callable[[Scope, RenderedOutput], None]:
    def render_generation(scope: Scope, output: RenderedOutput) -> None:
        start = output.length
        n_prior_ranges = len(output.generated)
        body(scope, output)
        output.generated[n_prior_ranges:] = [(start, output.length)]

    return render_generation


def _compile_loop(
    name: str, body: Callable[[Scope, RenderedOutput], None]
) -> Callable[..., None]:
    """Compile a loop. Each iteration has its own scope, so assignments do not leak between messages."""

    def render_loop(
        scope: Scope,
        output: RenderedOutput,
        items: Sequence[Any],
        offset: int,
        total: int,
    ) -> None:
        for index, item in enumerate(items, offset):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == total - 1,
                "length": total,
            }
            body({**scope, name: item, "loop": loop_context}, output)

    return render_loop
