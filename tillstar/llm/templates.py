"""Chat template compiler: applies constant folding to the syntax tree, then compiles it to Python closures.

A template consists of a head, one loop over the messages and a tail. The loop body can read the message's ``role`` and
``content`` and ``loop.index``, ``index0``, ``first``, ``last`` and ``length``. Compile-time constants are available
everywhere. The sandbox exposes nothing else: unknown names and filters are rejected at compile time, and nothing is
passed to ``eval``. Turns cannot access each other, so one conversation can be rendered across multiple tasks.
"""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tillstar.errors import RequestError
from tillstar.llm.template_syntax import Node, parse

_OPERATORS = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    # Restrict * and % to integers, since string repetition and formatting could exhaust memory.
    "*": lambda left, right: operator.index(left) * operator.index(right),
    "%": lambda left, right: operator.index(left) % operator.index(right),
}
_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_LOOP_VARIABLES = {
    "loop.index": lambda turn: turn.place + 1,
    "loop.index0": lambda turn: turn.place,
    "loop.first": lambda turn: turn.place == 0,
    "loop.last": lambda turn: turn.place == turn.length - 1,
    "loop.length": lambda turn: turn.length,
}


class Turn(NamedTuple):
    """A message with its zero-based index (``place``) in a conversation of ``length`` turns."""

    role: str
    content: str
    place: int
    length: int


class RenderBuffer:
    """Accumulates rendered text and the spans of its generation blocks, as code point offsets."""

    def __init__(self):
        self.pieces, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Writer = Callable[[Turn | None, RenderBuffer], None]


class ControlStringEscaper:
    r"""Reversibly escapes control strings in text.

    The first character of each control string is replaced with its hex code, so ``<`` becomes ``\3c;``. Backslashes are
    also escaped, as is a control string prefix at the end of the text, which the template might otherwise complete.
    """

    def __init__(self, control_strings: Sequence[str]):
        trailing_prefixes = (
            re.escape(control[:size]) + r"\Z"
            for control in control_strings
            for size in range(1, len(control))
        )
        unsafe_pattern = "|".join(
            [r"\\", *map(re.escape, control_strings), *trailing_prefixes]
        )
        self._unsafe = re.compile(f"(?={unsafe_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: f"\\{ord(match[0]):x};", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\([0-9a-f]+);", lambda match: chr(int(match[1], 16)), text)


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template."""

    head: Writer
    body: Writer
    tail: Writer

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        start_index: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs to text and generation spans, from turn ``start_index`` of ``n_turns`` total."""
        n_turns = len(messages) if n_turns is None else n_turns
        out = RenderBuffer()
        if start_index == 0:
            self.head(None, out)
        for index, (role, content) in enumerate(messages, start_index):
            self.body(Turn(role, content, index, n_turns), out)
        if start_index + len(messages) == n_turns:
            self.tail(None, out)
        return "".join(out.pieces), out.spans


def compile_template(
    source: str, control_strings: Sequence[str] = (), **constants: str | int
) -> ChatTemplate:
    """Compile a template. Its ``escape`` filter escapes ``control_strings`` using :class:`ControlStringEscaper`."""
    if not all(
        re.fullmatch(r"[^\;0-9a-f][^\\]*", control) for control in control_strings
    ):
        raise RequestError(
            "a control string cannot hold a backslash, or start with a character of an escape code"
        )
    filters = {**_FILTERS, "escape": ControlStringEscaper(control_strings).escape}
    nodes = fold_constants(
        parse(source), {"true": True, "false": False, **constants}, filters
    ).children
    loop_indices = [index for index, node in enumerate(nodes) if node.kind == "for"]
    if len(loop_indices) != 1:
        raise RequestError(
            "a template needs exactly one loop over the messages, outside all other tags"
        )
    head = nodes[: loop_indices[0]]
    loop = nodes[loop_indices[0]]
    tail = nodes[loop_indices[0] + 1 :]
    names = {
        f"{loop.value}.{name}": operator.attrgetter(name)
        for name in ("role", "content")
    } | _LOOP_VARIABLES
    outer_compiler = _ClosureCompiler({}, filters)
    loop_compiler = _ClosureCompiler(names, filters)
    return ChatTemplate(
        outer_compiler.sequence(head),
        loop_compiler.sequence(loop.children),
        outer_compiler.sequence(tail),
    )


def fold_constants(
    node: Node,
    constants: Mapping[str, object],
    filters: Mapping[str, Callable] = _FILTERS,
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    children = tuple(
        fold_constants(child, constants, filters) for child in node.children
    )
    if node.kind == "if" and children[0].kind == "constant":
        return children[1 if children[0].value else 2]
    if node.kind in ("apply", "filter") and all(
        child.kind == "constant" for child in children
    ):
        try:
            return Node(
                "constant",
                _resolve_function(node, filters)(*(child.value for child in children)),
            )
        except (TypeError, ZeroDivisionError) as error:
            raise RequestError(
                f"the template misuses {node.value!r}: {error}"
            ) from error
    return node._replace(
        children=_merge_adjacent_text(children) if node.kind == "block" else children
    )


def _merge_adjacent_text(nodes: Sequence[Node]) -> tuple[Node, ...]:
    merged = []
    for node in (
        child
        for node in nodes
        for child in (node.children if node.kind == "block" else [node])
    ):
        if merged and node.kind == merged[-1].kind == "constant":
            merged[-1] = Node("constant", f"{merged[-1].value}{node.value}")
        elif node != Node("constant", ""):
            merged.append(node)
    return tuple(merged)


def _resolve_function(node: Node, filters: Mapping[str, Callable]) -> Callable:
    if node.kind == "filter" and node.value not in filters:
        raise RequestError(f"the template uses the unknown filter {node.value!r}")
    return (filters if node.kind == "filter" else _OPERATORS)[node.value]


@dataclass(frozen=True)
class _ClosureCompiler:
    """Compiles constant-folded nodes into closures that can only access the given ``names`` and ``filters``."""

    names: Mapping[str, Callable[[Turn], object]]
    filters: Mapping[str, Callable]

    def sequence(self, nodes: Sequence[Node]) -> Writer:
        writers = [self._writer(node) for node in nodes]

        def write_all(turn: Turn | None, out: RenderBuffer) -> None:
            for write in writers:
                write(turn, out)

        return writers[0] if len(writers) == 1 else write_all

    def _writer(self, node: Node) -> Writer:
        if node.kind == "block":
            return self.sequence(node.children)
        if node.kind == "generation":
            return _with_span_tracking(self.sequence(node.children))
        if node.kind == "if":
            condition, (then, otherwise) = self._value(node.children[0]), map(
                self._writer, node.children[1:]
            )
            return lambda turn, out: (then if condition(turn) else otherwise)(turn, out)
        evaluate = self._value(node)
        return lambda turn, out: out.write(str(evaluate(turn)))

    def _value(self, node: Node) -> Callable[[Turn | None], object]:
        if node.kind == "constant":
            constant = node.value
            return lambda turn: constant
        if node.kind == "name" and node.value in self.names:
            return self.names[node.value]
        if node.kind in ("name", "for"):
            raise RequestError(
                f"the template cannot use {node.value if node.kind == 'name' else 'a loop'} here"
            )
        operands = [self._value(child) for child in node.children]
        if node.kind == "if":
            condition, then, otherwise = operands
            return lambda turn: then(turn) if condition(turn) else otherwise(turn)
        function = _resolve_function(node, self.filters)
        return lambda turn: function(*(operand(turn) for operand in operands))


def _with_span_tracking(write: Writer) -> Writer:
    def write_and_record_span(turn: Turn | None, out: RenderBuffer) -> None:
        start = out.length
        n_previous_spans = len(out.spans)
        write(turn, out)
        out.spans[n_previous_spans:] = (
            [(start, out.length)] if out.length > start else []
        )

    return write_and_record_span
