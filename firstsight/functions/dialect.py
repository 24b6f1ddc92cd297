r"""Compatibility checks for when Arrow's regex engine (RE2) behaves exactly like Python's ``re``.

Rules are stored in Python's dialect, and a single differing output character changes the
fingerprint. RE2 is several times faster and never backtracks, but its ``\d``, ``\w``, ``\s`` and
``\b`` are ASCII-only, and it does not support lookarounds. The two engines agree on common syntax
and on *plain* text, whose letters, digits and whitespace are all ASCII.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc

from firstsight.functions.rules import CACHED_PATTERNS, Rule

# RE2 pattern matching any character that the two engines may classify differently.
NON_PLAIN_CHAR_PATTERN = r"[^\t\n\f\r -~\p{P}\p{S}]"

_PORTABLE_FLAGS = {re.IGNORECASE: "i", re.MULTILINE: "m", re.DOTALL: "s"}
_PORTABLE_ESCAPE = r"\\(?:[dDwWsStnr]|[^\w])"
_PORTABLE_SYNTAX = re.compile(
    rf"""
      \[\^?+(?:{_PORTABLE_ESCAPE}|[^\\\[\]])+\]              # character class
    | {_PORTABLE_ESCAPE} | \\b
    | \((?:\?:|(?!\?)) | \)                                # group
    | (?:[*+?]|\{{(?!0\d)\d+(?:,(?!0\d)\d*)?\}})\??        # repetition
    | [^\\\[\](){{}}*+?$]                                  # literal, dot, start or bar
    """,
    re.VERBOSE,
)
_SYNTAX_WITH_LOOKAROUNDS = re.compile(
    rf"\(\?<?[=!] | {_PORTABLE_SYNTAX.pattern}", re.VERBOSE
)
_LITERAL = re.compile(r"\\\W|[^.^*+?]")
_FINAL_LOOKAHEAD = re.compile(
    rf"(?<=\))\(\?=(\[(?:{_PORTABLE_ESCAPE}|[^\\\[\]])+\])\)\Z"
)
# Printable ASCII and single-digit backreferences. Plain replacements also allow named ones.
_PORTABLE_REPLACEMENT = re.compile(r"(?:[ -\[\]-~]|\\[1-9](?!\d))*")
_PLAIN_REPLACEMENT = re.compile(r"(?:[ -\[\]-~]|\\[1-9](?!\d)|\\g)*")


def preserves_plain_text(rule: Rule) -> bool:
    """Return whether plain text is guaranteed to remain plain after the rule is applied."""
    return _PLAIN_REPLACEMENT.fullmatch(rule.replacement) is not None


def arrow_pattern(rule: Rule) -> str | None:
    """Return the rule's pattern in RE2 syntax, or None if results on plain text might differ."""
    tokens = _PORTABLE_SYNTAX.findall(rule.pattern)
    flags = {
        flag: letter for flag, letter in _PORTABLE_FLAGS.items() if rule.flags & flag
    }
    if not (
        rule.pattern.isascii()
        and "".join(tokens) == rule.pattern
        and sum(flags) == rule.flags
        and _PORTABLE_REPLACEMENT.fullmatch(rule.replacement)
        and _always_consumes_input(tokens)
    ):
        return None
    return _validate_pattern(
        f"(?{''.join(flags.values())}:{rule.pattern})", rule.replacement
    )


def screening_pattern(rule: Rule) -> str | None:
    """Return an RE2 prefilter that matches every plain text the rule matches, or None.

    A trailing single-character lookahead can safely consume that character in a prefilter.
    """
    consuming_pattern = _FINAL_LOOKAHEAD.sub(r"\1", rule.pattern)
    return arrow_pattern(rule._replace(pattern=consuming_pattern, replacement=""))


@lru_cache(CACHED_PATTERNS)
def required_texts(pattern: str, flags: int) -> frozenset[str] | None:
    """Extract the required literals from a valid pattern, or return None if they are unknown.

    Any matching text contains at least one of them. Each alternative contributes its longest run of
    literal characters that are neither optional nor repeated.
    """
    tokens = _SYNTAX_WITH_LOOKAROUNDS.findall(pattern)
    if "".join(tokens) != pattern or flags & (re.IGNORECASE | re.VERBOSE):
        return None
    branches, group_stack = [[""]], []
    for token, next_token in pairwise([*tokens, "|"]):
        is_quantified = next_token[0] in "*+?{"
        if token.startswith("("):
            group_stack.append((token, branches))
            branches = [[""]]
        elif token == ")":
            inner_branches, (open_token, branches) = branches, group_stack.pop()
            if (
                len(inner_branches) == 1
                and not is_quantified
                and not open_token.endswith("!")
            ):
                branches[-1] += inner_branches[0]
            branches[-1].append("")
        elif token == "|":
            branches.append([""])
        elif _LITERAL.fullmatch(token) and not is_quantified:
            branches[-1][-1] += token[-1]
        else:
            branches[-1].append("")
    longest_literals = frozenset(max(literals, key=len) for literals in branches)
    return None if "" in longest_literals else longest_literals


def to_plain_text(text: str) -> str:
    """Convert text to plain ASCII, substituting placeholders that preserve word boundaries."""
    return re.sub(r"[^\t\n\f\r -~]", "\0", re.sub(r"[^\W\0-\x7f]", "_", text))


def widened_pattern(rule: Rule) -> str | None:
    """Return an RE2 pattern that matches ``to_plain_text(text)`` wherever the rule matches the text.

    Every token that consumes a character also accepts the placeholder characters.
    """
    if arrow_pattern(rule._replace(replacement="")) is None:
        return None
    tokens = (
        token if token[0] in "()*+?{|^" or token == r"\b" else rf"(?:{token}|[_\x00])"
        for token in _PORTABLE_SYNTAX.findall(rule.pattern)
    )
    inline_flags = (
        letter for flag, letter in _PORTABLE_FLAGS.items() if rule.flags & flag
    )
    return _validate_pattern(f"(?{''.join(inline_flags)}:{''.join(tokens)})", "")


def _validate_pattern(pattern: str, replacement: str) -> str | None:
    try:
        pc.replace_substring_regex(pa.array([""]), pattern, replacement)
    except pa.ArrowInvalid:
        return None
    return pattern


def _always_consumes_input(tokens: list[str]) -> bool:
    """Return whether the pattern and its quantified groups always consume input.

    Quantified groups must also be free of captures. The engines differ in how they advance after an
    empty match and in what a repeated group captures.
    """

    def can_match_empty(subpattern_tokens: list[str]) -> bool:
        regex = "".join(
            "(?:)" if token in (r"\b", "^") else token for token in subpattern_tokens
        )
        return re.fullmatch(regex, "") is not None

    open_groups = []
    for index, (token, next_token) in enumerate(pairwise(tokens)):
        if token.startswith("("):
            open_groups.append(index)
        elif token == ")":
            group = tokens[open_groups.pop() : index + 1]
            if next_token[0] in "*+?{" and ("(" in group or can_match_empty(group)):
                return False
    return not can_match_empty(tokens)
