"""Parse chat templates written in a restricted subset of the Jinja syntax used in model cards.

::

    text                                     copied verbatim
    {{ expression }}                         evaluated and rendered
    {% for message in messages %}            once, at the top level, closed by {% endfor %}
    {% if e %} {% elif e %} {% else %}       closed by {% endif %}
    {% generation %}                         loss mask span, closed by {% endgeneration %}
    {# comment #}                            ignored

A ``-`` just inside a tag strips the whitespace on that side. Expressions support strings, integers,
variables, ``OPERATORS`` and ``FILTERS``. Calls, attribute access and nested loops are unsupported, so a
template can only access its own variables and runs in time linear in its length.
"""

import ast
import re
from collections import deque
from collections.abc import Collection
from dataclasses import dataclass

# Operators from lowest to highest precedence. Filters take precedence over all of them.
OPERATORS = (("or",), ("and",), ("not",), ("==", "!=", "in"), ("~",))
FILTERS = ("escape", "trim", "upper", "lower", "capitalize")
TURN_VARIABLES = (
    "message.role",
    "message.text",
    "loop.index",
    "loop.first",
    "loop.last",
)

_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_RE = re.compile(
    rf"\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^'\"])*?)(-?)([}}%])\}}|\{{#[\s\S]*?#\}}"
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|[\w.]+|[=!]=|\S")


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: str | int | bool


@dataclass(frozen=True)
class Variable:
    """A reference to a setting or one of the ``TURN_VARIABLES``."""

    name: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to its operands."""

    name: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Output:
    """A statement that renders an expression."""

    value: "Expression"


@dataclass(frozen=True)
class Branch:
    """An if/else statement."""

    test: "Expression"
    then: "Block"
    otherwise: "Block" = ()


@dataclass(frozen=True)
class Generation:
    """A block whose output is included in the loss mask."""

    body: "Block"


Expression = Constant | Variable | Operation
Statement = Output | Branch | Generation
Block = tuple[Statement, ...]


def parse(source: str, settings: Collection[str] = ()) -> Block:
    """Parse a template into a block that runs once per turn.

    Content before the loop is rendered with the first turn, and content after it with the last.
    """
    parser = _TemplateParser(source)
    prefix = parser.closed_block(settings, "for message in messages")
    body = parser.closed_block([*settings, *TURN_VARIABLES], "endfor")
    suffix = parser.closed_block(settings, "")
    return (
        Branch(Variable("loop.first"), prefix),
        *body,
        Branch(Variable("loop.last"), suffix),
    )


class _TemplateParser:
    """Recursive descent parser over a queue of literal text and (opening character, tokens) tags."""

    def __init__(self, source: str):
        self._pieces, position = deque(), 0
        for tag in _TAG_RE.finditer(source):
            opening, trim_before, content, trim_after, closing = tag.groups()
            text = source[position : tag.start()]
            self._add_text(text.rstrip() if trim_before else text)
            if opening:
                tokens = deque(_TOKEN_RE.findall(content))
                if opening + closing not in ("{}", "%%") or not tokens:
                    raise TemplateError(f"Malformed tag {tag.group()!r}.")
                self._pieces.append((opening, tokens))
            position = (
                len(source) - len(source[tag.end() :].lstrip())
                if trim_after
                else tag.end()
            )
        self._add_text(source[position:])
        self._pieces.append(("%", deque()))

    def closed_block(self, allowed_names: Collection[str], end_tag: str) -> Block:
        """Parse statements up to ``end_tag``, or to the end of the template if ``end_tag`` is empty."""
        block, tokens = self._block(allowed_names)
        _expect(" ".join(tokens), end_tag)
        return block

    def _add_text(self, text: str) -> None:
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"Unclosed tag at {text[unclosed.start() :][:30]!r}.")
        self._pieces.append(text)

    def _block(self, allowed_names: Collection[str]) -> tuple[Block, deque]:
        statements = []
        while True:
            match self._pieces.popleft():
                case str(text):
                    statements.append(Output(Constant(text)))
                case "{", tokens:
                    statements.append(
                        Output(_parse_full_expression(tokens, allowed_names))
                    )
                case "%", ["if", *condition_tokens]:
                    statements.append(
                        self._branch(deque(condition_tokens), allowed_names)
                    )
                case "%", ["generation"]:
                    statements.append(
                        Generation(self.closed_block(allowed_names, "endgeneration"))
                    )
                case "%", tokens:
                    return tuple(statements), tokens

    def _branch(self, tokens: deque, allowed_names: Collection[str]) -> Branch:
        condition = _parse_full_expression(tokens, allowed_names)
        then, end_tokens = self._block(allowed_names)
        match end_tokens:
            case ["elif", *elif_tokens]:
                return Branch(
                    condition, then, (self._branch(deque(elif_tokens), allowed_names),)
                )
            case ["else"]:
                return Branch(
                    condition, then, self.closed_block(allowed_names, "endif")
                )
        _expect(" ".join(end_tokens), "endif")
        return Branch(condition, then)


def _parse_full_expression(tokens: deque, allowed_names: Collection[str]) -> Expression:
    tokens.append("")
    expression = _parse_expression(tokens, allowed_names)
    _expect(tokens.popleft(), "")
    return expression


def _parse_expression(
    tokens: deque, allowed_names: Collection[str], precedence: int = 0
) -> Expression:
    if precedence == len(OPERATORS):
        node = _parse_atom(tokens, allowed_names)
        while tokens[0] == "|":
            _, name = tokens.popleft(), tokens.popleft()
            if name not in FILTERS:
                raise TemplateError(f"Unknown filter {name!r}.")
            node = Operation(name, (node,))
        return node
    if "not" in OPERATORS[precedence]:
        if tokens[0] == "not":
            return Operation(
                tokens.popleft(),
                (_parse_expression(tokens, allowed_names, precedence),),
            )
        return _parse_expression(tokens, allowed_names, precedence + 1)
    node = _parse_expression(tokens, allowed_names, precedence + 1)
    while tokens[0] in OPERATORS[precedence]:
        node = Operation(
            tokens.popleft(),
            (node, _parse_expression(tokens, allowed_names, precedence + 1)),
        )
    return node


def _parse_atom(tokens: deque, allowed_names: Collection[str]) -> Expression:
    token = tokens.popleft()
    if token == "(":
        inner = _parse_expression(tokens, allowed_names)
        _expect(tokens.popleft(), ")")
        return inner
    if re.fullmatch(rf"{_STRING_PATTERN}|0|[1-9][0-9]*", token):
        return Constant(ast.literal_eval(token))
    if token in ("true", "false"):
        return Constant(token == "true")
    if token not in allowed_names:
        raise TemplateError(
            f"Expected a value or one of {sorted(allowed_names)}, but found {token!r}."
        )
    return Variable(token)


def _expect(actual: str, expected: str) -> None:
    if actual != expected:
        raise TemplateError(
            f"Expected {expected or 'the end'!r}, but found {actual or 'the end'!r}."
        )
