"""Tokeniser and parser for the chat template language.

The language is a small subset of Jinja::

    {{ expression }}    {# comment #}    {%- strips whitespace before a tag, and -%} strips whitespace after it
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% generation %} text the model is trained to generate {% endgeneration %}

From lowest to highest precedence, the operators are ``a if test else b``, ``or``, ``and``, ``not``, comparisons
and ``in``, ``+ - ~``, ``* %`` and ``| filter``. Operands are strings, integers and names. ``a.b`` and ``a['b']``
parse to the same dotted name: function calls, attribute access and item access are not supported.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from tillstar.errors import RequestError

_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_OPEN_PATTERN = re.compile(r"\{#.*?#\}|\{[{%]-?|\Z", re.DOTALL)
_TOKEN_PATTERN = re.compile(
    rf"\s*(?:(?P<close>-?[%}}]\}})|(?P<literal>{_STRING_PATTERN}|0|[1-9]\d*)|(?P<word>[^\W\d]\w*)|(?P<sign>[=!<>]=|\S))"
)
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("*", "%"),
)


class Node(NamedTuple):
    """AST node: ``constant``, ``name``, ``apply`` (operator), ``filter``, ``if``, ``block``, ``generation`` or ``for``."""

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse a template into an abstract syntax tree."""
    return _Parser(source).block()


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    pos, strip_leading = 0, False
    while True:
        tag_open = _TAG_OPEN_PATTERN.search(source, pos)
        text = source[pos : tag_open.start()]
        pos = tag_open.end()
        text = text.lstrip() if strip_leading else text
        yield "text", text.rstrip() if tag_open[0].endswith("-") else text
        if not tag_open[0]:
            return
        if tag_open[0].startswith("{#"):
            strip_leading = False
            continue
        yield "sign", tag_open[0][:2]
        while (
            token := _TOKEN_PATTERN.match(source, pos)
        ) and token.lastgroup != "close":
            yield token.lastgroup, token[token.lastgroup]
            pos = token.end()
        if not token:
            raise RequestError("a tag of the template is not closed")
        yield "sign", token["close"][-2:]
        pos = token.end()
        strip_leading = token["close"].startswith("-")


class _Parser:
    """Recursive descent parser for a single template."""

    def __init__(self, source: str):
        self._tokens = deque([*_tokens(source), ("end", "the end")])

    def block(self, *end_tags: str) -> Node:
        """Parse up to one of ``end_tags``, leaving it as the next token, or to the end of input if none are given."""
        nodes = []
        while end_tags or self._tokens[0][0] != "end":
            if self._tokens[0][0] == "text":
                nodes.append(Node("constant", self._tokens.popleft()[1]))
            elif self._accept("{{"):
                nodes.append(self._expression())
                self._expect("}}")
            elif not self._accept("{%"):
                raise RequestError(f"the template lacks an {end_tags[-1]}")
            elif self._tokens[0][1] in end_tags:
                break
            else:
                nodes.append(self._statement())
        return Node("block", None, tuple(nodes))

    def _statement(self) -> Node:
        keyword, variable = self._word(), None
        if keyword == "if":
            return self._conditional()
        if keyword == "for":
            variable = self._word()
            self._expect("in", "messages")
        elif keyword != "generation":
            raise RequestError(f"the template has an unexpected tag {keyword!r}")
        self._expect("%}")
        body = self.block(f"end{keyword}")
        self._expect(f"end{keyword}", "%}")
        return Node(keyword, variable, (body,))

    def _conditional(self) -> Node:
        condition = self._expression()
        self._expect("%}")
        then = self.block("elif", "else", "endif")
        otherwise = Node("block")
        if self._accept("elif"):
            return Node("if", None, (condition, then, self._conditional()))
        if self._accept("else"):
            self._expect("%}")
            otherwise = self.block("endif")
        self._expect("endif", "%}")
        return Node("if", None, (condition, then, otherwise))

    def _expression(self) -> Node:
        value = self._operation()
        if not self._accept("if"):
            return value
        condition = self._operation()
        return Node(
            "if",
            None,
            (
                condition,
                value,
                self._expression() if self._accept("else") else Node("constant", ""),
            ),
        )

    def _operation(self, level: int = 0) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            left = self._operand()
            while self._accept("|"):
                left = Node("filter", self._word(), (left,))
            return left
        if _PRECEDENCE_LEVELS[level] == ("not",):
            negated = self._accept("not")
            return (
                Node("apply", "not", (self._operation(level),))
                if negated
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while op := self._accept(*_PRECEDENCE_LEVELS[level]):
            right = self._operation(level + 1)
            short_circuits = {"and": (left, right, left), "or": (left, left, right)}
            left = (
                Node("if", None, short_circuits[op])
                if op in short_circuits
                else Node("apply", op, (left, right))
            )
        return left

    def _operand(self) -> Node:
        if self._tokens[0][0] == "literal":
            return Node("constant", ast.literal_eval(self._tokens.popleft()[1]))
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        name = self._word()
        if self._accept("."):
            name += f".{self._word()}"
        elif self._accept("["):
            name += f".{self._operand().value}"
            self._expect("]")
        return Node("name", name)

    def _word(self) -> str:
        kind, text = self._tokens.popleft()
        if kind != "word":
            raise RequestError(f"the template needs a name in place of {text!r}")
        return text

    def _accept(self, *options: str) -> str | None:
        kind, text = self._tokens[0]
        return (
            self._tokens.popleft()[1]
            if kind in ("sign", "word") and text in options
            else None
        )

    def _expect(self, *sequence: str) -> None:
        for expected in sequence:
            if not self._accept(expected):
                raise RequestError(
                    f"the template needs {expected!r} in place of {self._tokens[0][1]!r}"
                )
