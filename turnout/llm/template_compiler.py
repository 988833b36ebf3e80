"""Compile a chat template to Python closures, with constant folding."""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from turnout.llm.template_syntax import (
    TURN_VARIABLES,
    Block,
    Branch,
    Constant,
    Expression,
    Generation,
    Operation,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)

# Values of TURN_VARIABLES, in the same order.
Turn = tuple[str, str, int, bool, bool]

_ESCAPE_RE = re.compile(r"\\([0-9]+);")


class Transcript:
    """Rendered text and its loss mask spans, as code point offsets."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Turn, Transcript], None]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template's source, turn delimiters (``controls``) and settings.

    The ``escape`` filter replaces every backslash and the first character of every control string
    with a backslash, its code point and a semicolon, so escaped text contains no control strings.
    """

    source: str
    controls: Sequence[str] = ()
    settings: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self):
        if not all(
            control and not re.search(r"[\\0-9;]", control) for control in self.controls
        ):
            raise TemplateError(
                "A control string is not empty, and holds no backslash, digit or semicolon."
            )
        parse(self.source, self.settings)

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in ``text``."""
        return self._unsafe.sub(lambda match: f"\\{ord(match.group())};", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Decode the escape sequences produced by ``escape``."""
        return _ESCAPE_RE.sub(lambda match: chr(int(match.group(1))), text)

    def program(self) -> Block:
        """Return the syntax tree after constant folding and dead branch elimination."""
        return self._fold_block(parse(self.source, self.settings))

    def compile(self) -> Renderer:
        """Return a function that renders one turn to a transcript."""
        return self._block_closure(self.program())

    @cached_property
    def _unsafe(self) -> re.Pattern:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *control_patterns]))

    def _function(self, name: str) -> Callable:
        return {
            "or": lambda a, b: a or b,
            "and": lambda a, b: a and b,
            "not": operator.not_,
            "==": operator.eq,
            "!=": operator.ne,
            "in": lambda a, b: str(a) in str(b),
            "~": lambda a, b: f"{a}{b}",
            "escape": lambda a: self.escape(str(a)),
            "trim": lambda a: str(a).strip(),
            "upper": lambda a: str(a).upper(),
            "lower": lambda a: str(a).lower(),
            "capitalize": lambda a: str(a).capitalize(),
        }[name]

    def _fold(self, expression: Expression) -> Expression:
        match expression:
            case Variable(name) if name in self.settings:
                return Constant(self.settings[name])
            case Operation(name, operands):
                first, *rest = operands = tuple(map(self._fold, operands))
                if all(isinstance(operand, Constant) for operand in operands):
                    return Constant(
                        self._function(name)(*(operand.value for operand in operands))
                    )
                if name in ("and", "or") and isinstance(first, Constant):
                    return first if bool(first.value) == (name == "or") else rest[0]
                return Operation(name, operands)
        return expression

    def _fold_block(self, block: Block, masked: bool = False) -> Block:
        folded = []
        for statement in self._live_statements(block, masked):
            match folded[-1:], statement:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(Constant(f"{previous}{current}"))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _live_statements(self, block: Block, masked: bool) -> Iterator[Statement]:
        for statement in block:
            match statement:
                case Output(value):
                    yield Output(self._fold(value))
                case Generation(body):
                    body = self._fold_block(body, masked=True)
                    yield from body if masked else [Generation(body)]
                case Branch(condition, then, otherwise):
                    condition = self._fold(condition)
                    then = self._fold_block(then, masked)
                    otherwise = self._fold_block(otherwise, masked)
                    if isinstance(condition, Constant):
                        yield from then if condition.value else otherwise
                    elif then or otherwise:
                        yield Branch(condition, then, otherwise)

    def _value_closure(self, expression: Expression) -> Callable[[Turn], object]:
        match expression:
            case Constant(value):
                return lambda turn: value
            case Variable(name):
                return operator.itemgetter(TURN_VARIABLES.index(name))
            case Operation(name, operands):
                function = self._function(name)
                evaluators = list(map(self._value_closure, operands))
                return lambda turn: function(
                    *[evaluate(turn) for evaluate in evaluators]
                )

    def _block_closure(self, block: Block) -> Renderer:
        renderers = list(map(self._statement_closure, block))

        def render_block(turn: Turn, transcript: Transcript) -> None:
            for render in renderers:
                render(turn, transcript)

        return renderers[0] if len(renderers) == 1 else render_block

    def _statement_closure(self, statement: Statement) -> Renderer:
        match statement:
            case Output(expression):
                evaluate = self._value_closure(expression)
                return lambda turn, transcript: transcript.write(str(evaluate(turn)))
            case Branch(condition, then, otherwise):
                predicate = self._value_closure(condition)
                branches = list(map(self._block_closure, (otherwise, then)))
                return lambda turn, transcript: branches[bool(predicate(turn))](
                    turn, transcript
                )
            case Generation(body):
                return _with_loss_mask(self._block_closure(body))


def _with_loss_mask(render: Renderer) -> Renderer:
    def render_masked(turn: Turn, transcript: Transcript) -> None:
        start = transcript.length
        render(turn, transcript)
        transcript.spans.append((start, transcript.length))

    return render_masked
