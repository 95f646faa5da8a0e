"""Chat templates as column expressions: wrap turns in delimiters and parse them back from formatted text.

Message text must not be able to close its own turn or open another. Control strings are therefore escaped by inserting
a backslash after their first character, even if backslashes are already there: ``</s>`` becomes ``<\\/s>``. The
escaping is lossless and leaves all other text unchanged.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TurnDelimiters(NamedTuple):
    """The strings that precede and follow the text of a turn."""

    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters and control strings of a chat format.

    Roles in ``by_role`` are identified by their delimiters. Any other role uses the ``named`` delimiters, with the
    role name and a newline after the opening one.

    ``controls`` are the strings that a tokenizer treats as special tokens. Each closing delimiter must begin with its
    own control string.
    """

    controls: Sequence[str]
    named: TurnDelimiters
    by_role: Mapping[str, TurnDelimiters] = field(default_factory=dict)

    def __post_init__(self) -> None:
        reserved_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that occurs inside none, and no backslash"
            )
        if not all(
            closing.startswith(tuple(self.controls)) for closing in self._closings
        ):
            raise ValueError("each closing mark must begin with a control string")
        pairs = [*permutations(self.controls, 2), *permutations(self._closings, 2)]
        if any(text.startswith(prefix) for text, prefix in pairs):
            raise ValueError("no control string or closing mark may begin with another")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"[{self._leads}]{self._before_control}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"([{self._leads}])\\{self._before_control}", "$1"
        )

    def opening(self, role: Column) -> Column:
        default_opening = F.concat(
            F.lit(self.named.opening), F.url_encode(role), F.lit("\n")
        )
        return F.coalesce(
            *[
                F.when(role == name, delimiters.opening)
                for name, delimiters in self.by_role.items()
            ],
            default_opening,
        )

    def closing(self, role: Column) -> Column:
        role_cases = [
            F.when(role == name, delimiters.closing)
            for name, delimiters in self.by_role.items()
        ]
        return F.coalesce(*role_cases, F.lit(self.named.closing))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into the ``role`` and unescaped ``text`` of each turn, using only the delimiters."""

        def build_turn_struct(
            turn: Column,
            role: Column,
            prefix_length: Column | int,
            delimiters: TurnDelimiters,
        ) -> Column:
            text = F.substring(
                turn,
                F.lit(prefix_length) + 1,
                F.length(turn) - prefix_length - len(delimiters.closing),
            )
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            role_cases = [
                F.when(
                    turn.endswith(delimiters.closing),
                    build_turn_struct(
                        turn, F.lit(role), len(delimiters.opening), delimiters
                    ),
                )
                for role, delimiters in self.by_role.items()
            ]
            first_line = F.substring_index(turn, "\n", 1)
            role = F.url_decode(
                F.substr(first_line, F.lit(len(self.named.opening) + 1))
            )
            return F.coalesce(
                *role_cases,
                build_turn_struct(turn, role, F.length(first_line) + 1, self.named),
            )

        closing_pattern = _regex_alternation(self._closings)
        turn_pattern = f"(?:[^{self._leads}]++|(?!{closing_pattern})[{self._leads}])*+{closing_pattern}"
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span, given its zero-based ``start`` and its ``length``."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )

    @property
    def _closings(self) -> list[str]:
        return [
            delimiters.closing for delimiters in (self.named, *self.by_role.values())
        ]

    @property
    def _leads(self) -> str:
        return re.escape("".join(sorted({control[0] for control in self.controls})))

    @property
    def _before_control(self) -> str:
        return (
            rf"(?=\\*+{_regex_alternation(control[1:] for control in self.controls)})"
        )


def _regex_alternation(literals: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, literals))})"


# Instructions are wrapped in bracketed tags, and each assistant turn ends with the end-of-sequence token.
INSTRUCT_TEMPLATE = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYSTEM_PROMPT]",
        "[/SYSTEM_PROMPT]",
        "[ROLE]",
        "[/ROLE]",
    ),
    named=TurnDelimiters("[ROLE]", "[/ROLE]"),
    by_role={
        "system": TurnDelimiters("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": TurnDelimiters("[INST]", "[/INST]"),
        "assistant": TurnDelimiters("", "</s>"),
    },
)

# ChatML uses the same delimiters for every role.
CHATML_TEMPLATE = ChatTemplate(
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    named=TurnDelimiters("<|im_start|>", "<|im_end|>\n"),
)
