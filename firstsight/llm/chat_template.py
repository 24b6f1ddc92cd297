"""Render and parse chat conversations with a round-trippable template grammar.

    conversation := begin turn*
    turn         := opening(role) content closing(role)
                  | role_opening content role_separator content role_closing
    content      := any text without a control string, where "&#n;" stands for code point n

Only "&" and the first character of each control string can be escaped as "&#n;".
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    """Round-trippable rendered text, with the code point offsets of each turn's content."""

    text: str
    spans: list[tuple[int, int]]
    escaped_turns: int


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


class ChatTemplate:
    """A chat format defined by its control strings. Roles without markers are rendered by name."""

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
        begin: str = "<s>",
    ):
        self.markers = dict(markers)
        self.other_role = other_role
        self.begin = begin
        openings = [begin, other_role[0], *(opening for opening, _ in markers.values())]
        controls = {
            *openings,
            *other_role,
            *(closing for _, closing in markers.values()),
        }
        if len(set(openings)) < len(openings) or any(
            a in b for a, b in permutations(controls, 2)
        ):
            raise ValueError(
                "Openings must differ, and no control string may contain another."
            )
        if any(control[0] in "&#;0123456789" for control in controls):
            raise ValueError(
                "No control string may start with a character that escapes use."
            )

        escapable_chars = sorted({"&", *(control[0] for control in controls)})
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        self._control = re.compile("|".join(map(re.escape, sorted(controls))))
        self._escape = re.compile(
            f"&#({'|'.join(str(ord(char)) for char in escapable_chars)});"
        )
        self._conflict = re.compile(
            f"(?s)(?={self._control.pattern}|{self._escape.pattern})."
        )
        self._initial = re.compile("|".join(map(re.escape, escapable_chars)))

    def render(self, turns: Sequence[Turn], continued: bool = False) -> RenderedChat:
        """Render the turns, escaping any that would not otherwise round-trip through the parser.

        Set ``continued`` to omit the begin marker when appending to previously rendered text.
        """
        prefix = "" if continued else self.begin
        rendered = unescaped = [self._write(*turn) for turn in turns]
        if (
            spans := self._spans_if_equal(prefix + "".join(unescaped), turns, continued)
        ) is None:
            rendered = [self._write_safely(turn) for turn in turns]
            spans = self._spans_if_equal(prefix + "".join(rendered), turns, continued)
        if spans is None:
            raise ChatSyntaxError(
                "The template is ambiguous: its control strings overlap."
            )
        n_escaped = sum(before != after for before, after in zip(unescaped, rendered))
        return RenderedChat(prefix + "".join(rendered), spans, n_escaped)

    def parse(
        self, text: str, continued: bool = False
    ) -> list[tuple[Turn, tuple[int, int]]]:
        """Parse rendered text in a single pass and return each turn with its content span."""
        tokens, position = self._control.finditer(text), 0

        def read_until(expected: str) -> tuple[int, int]:
            nonlocal position
            token = next(tokens, None)
            if token is None or token[0] != expected:
                raise ChatSyntaxError(
                    f"Expected {expected} as the next marker after {position}."
                )
            span, position = (position, token.start()), token.end()
            return span

        if not continued and read_until(self.begin) != (0, 0):
            raise ChatSyntaxError("There is text before the begin marker.")
        turns = []
        for opening in tokens:
            if opening.start() != position:
                break
            if opening[0] in self._roles:
                position, role = opening.end(), self._roles[opening[0]]
                start, end = read_until(self.markers[role][1])
            elif opening[0] == self.other_role[0]:
                position = opening.end()
                role = self.unescape(text[slice(*read_until(self.other_role[1]))])
                start, end = read_until(self.other_role[2])
            else:
                break
            turns.append((Turn(role, self.unescape(text[start:end])), (start, end)))
        if position != len(text):
            raise ChatSyntaxError(f"Expected the opening of a turn at {position}.")
        return turns

    def unescape(self, content: str) -> str:
        return self._escape.sub(lambda match: chr(int(match[1])), content)

    def _write(self, role: str, content: str, spelled: str | None = None) -> str:
        if role in self.markers:
            opening, closing = self.markers[role]
            return opening + content + closing
        opening, separator, closing = self.other_role
        return (
            opening
            + (role if spelled is None else spelled)
            + separator
            + content
            + closing
        )

    def _spellings(self, turn: Turn) -> Iterator[str]:
        """Yield the turn unescaped, then with only conflicts escaped, then fully escaped."""
        yield self._write(*turn)
        for pattern in (self._conflict, self._initial):
            role, text = (
                pattern.sub(lambda match: f"&#{ord(match[0])};", part) for part in turn
            )
            yield self._write(turn.role, text, spelled=role)

    def _write_safely(self, turn: Turn) -> str:
        for rendered in self._spellings(turn):
            if self._spans_if_equal(rendered, [turn], continued=True):
                break
        return rendered

    def _spans_if_equal(
        self, text: str, turns: Sequence[Turn], continued: bool
    ) -> list[tuple[int, int]] | None:
        try:
            parsed = self.parse(text, continued)
        except ChatSyntaxError:
            return None
        turns_match = [turn for turn, _ in parsed] == list(turns)
        return [span for _, span in parsed] if turns_match else None
