r"""Apply rewrite rules to one Arrow batch of non-null texts, inside a Spark task.

Spark's ``regexp_replace`` differs from the rules' regex dialect on ``\b``, ``\w``, ``\s``, line
endings and group syntax, which would change fingerprints. Plain texts are therefore rewritten by
Arrow's vectorized string kernels, and only the remaining texts and rules fall back to ``re``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstsight.functions.dialect import (
    NON_PLAIN_CHAR_PATTERN,
    arrow_pattern,
    to_plain_text,
    preserves_plain_text,
    required_texts,
    screening_pattern,
    widened_pattern,
)
from firstsight.functions.rules import Rule, try_compile
from firstsight.functions.text import WHITE_SPACE

# Below this batch size, compiling a pattern for Arrow costs more than vectorization saves.
MIN_VECTORIZED_BYTES = 32 << 10
# ``re`` can be very slow on texts this long, so it only runs at candidate offsets found by RE2.
MIN_GUIDED_LENGTH = 2000

# Rules per combined prefilter scan. Most rules match few texts, so most texts skip per-rule scans.
_RULES_PER_SCAN = 4
_IRREGULAR_WHITESPACE_PATTERN = (
    f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
)


class CompiledRule:
    """A usable rule, compiled for batch execution."""

    def __init__(self, rule: Rule):
        self.rule = rule
        self.regex = try_compile(rule.pattern, rule.flags) or re.compile(
            rule.pattern, rule.flags
        )
        self.required_texts = required_texts(rule.pattern, rule.flags)

    @cached_property
    def arrow_pattern(self) -> str | None:
        return arrow_pattern(self.rule)

    @cached_property
    def screening_pattern(self) -> str | None:
        return screening_pattern(self.rule)

    @cached_property
    def widened_pattern(self) -> str | None:
        return widened_pattern(self.rule)

    def replace_all(self, text: str) -> tuple[str, int]:
        """Like ``re.subn``. For long texts, RE2 finds candidate match offsets in linear time."""
        if len(text) < MIN_GUIDED_LENGTH or not self.widened_pattern:
            return self.regex.subn(self.rule.replacement, text)
        delimited = pc.replace_substring_regex(
            to_plain_text(text), self.widened_pattern, "\x01\\0\x01"
        )
        bounds = accumulate(map(len, delimited.as_py().split("\x01")[:-1]))
        parts, last_end = [], 0
        for start, end in batched(bounds, 2):
            for offset in range(start, end):
                if offset >= last_end and (match := self.regex.match(text, offset)):
                    parts += [
                        text[last_end:offset],
                        match.expand(self.rule.replacement),
                    ]
                    last_end = match.end()
        return "".join(parts) + text[last_end:], len(parts) // 2

    def replace_in(self, strings: list[str]) -> list[int]:
        """Rewrite a list in place and return the indices of the strings that matched."""
        candidate_indices = range(len(strings))
        matched_indices = []
        if literals := self.required_texts:
            candidate_indices = {
                i
                for literal in literals
                for i, text in enumerate(strings)
                if literal in text
            }
        for index in candidate_indices:
            strings[index], match_count = self.replace_all(strings[index])
            if match_count:
                matched_indices.append(index)
        return matched_indices


RuleChain = Sequence[CompiledRule]


class RewriteResult(NamedTuple):
    """The rewritten texts and ``hits[text, rule]``, true where the rule matched when applied."""

    texts: pa.Array
    hits: np.ndarray


def compile_chain(rules: Iterable[Rule]) -> list[CompiledRule]:
    return [CompiledRule(rule) for rule in rules]


def rewrite(texts: pa.Array, chain: RuleChain) -> RewriteResult:
    """Apply the rules in order, each replacing all its matches in the previous rule's output."""
    if not chain:
        return RewriteResult(texts, np.zeros((len(texts), 0), bool))
    plain_mask = np.zeros(len(texts), bool)
    if all(preserves_plain_text(compiled.rule) for compiled in chain):
        plain_mask = _is_arrow_compatible(texts)
    texts, plain_hits = _rewrite_where(plain_mask, _rewrite_plain, texts, chain)
    texts, fallback_hits = _rewrite_where(~plain_mask, _rewrite_with_re, texts, chain)
    return RewriteResult(texts, plain_hits | fallback_hits)


def rewrite_list(strings: list[str], chain: RuleChain) -> list[list[int]]:
    """Rewrite a list in place and return the matching indices for each rule.

    This variant of ``rewrite`` suits workloads with many chains. Searching for a rule's required
    literals is much cheaper than running its regex and needs no Arrow compilation, so only rules
    without such literals use Arrow.
    """
    is_large_batch = sum(map(len, strings)) >= MIN_VECTORIZED_BYTES
    hits = []
    for vectorized, rule_group in groupby(
        chain, lambda rule: is_large_batch and not rule.required_texts
    ):
        if vectorized:
            texts, group_hits = rewrite(
                pa.array(strings, pa.string()), list(rule_group)
            )
            strings[:] = texts.to_numpy(zero_copy_only=False)
            hits += [np.flatnonzero(column).tolist() for column in group_hits.T]
        else:
            hits += [compiled.replace_in(strings) for compiled in rule_group]
    return hits


def find(texts: pa.Array, chain: RuleChain) -> np.ndarray:
    """Return ``hits[text, rule]``, true where the rule matches the unmodified text."""
    hits = np.zeros((len(texts), len(chain)), bool)
    strings = texts.to_numpy(zero_copy_only=False)
    incompatible_mask = ~_is_arrow_compatible(texts)
    for rule_index, compiled in enumerate(chain):
        fallback_rows = slice(None)
        if not incompatible_mask.all() and compiled.arrow_pattern:
            hits[:, rule_index], fallback_rows = (
                _match_mask(texts, compiled.arrow_pattern),
                incompatible_mask,
            )
        hits[fallback_rows, rule_index] = [
            compiled.replace_all(text)[1] for text in strings[fallback_rows]
        ]
    return hits


def collapse_white_space(texts: pa.Array) -> pa.Array:
    """Collapse each run of whitespace to one space and trim. This is the last sanitization step."""
    return pc.ascii_trim(
        pc.replace_substring_regex(texts, _IRREGULAR_WHITESPACE_PATTERN, " "), " "
    )


def _is_arrow_compatible(texts: pa.Array) -> np.ndarray:
    if texts.nbytes < MIN_VECTORIZED_BYTES:
        return np.zeros(len(texts), bool)
    return ~_match_mask(texts, NON_PLAIN_CHAR_PATTERN)


def _rewrite_where(
    mask: np.ndarray,
    run: Callable[[pa.Array, RuleChain], RewriteResult],
    texts: pa.Array,
    chain: RuleChain,
) -> RewriteResult:
    """Apply ``run`` to the texts selected by ``mask``, leaving the rest unchanged."""
    if mask.any() and mask.all():
        return run(texts, chain)
    hits = np.zeros((len(texts), len(chain)), bool)
    if mask.any():
        rewritten, hits[mask] = run(texts.filter(mask), chain)
        texts = pc.replace_with_mask(texts, mask, rewritten)
    return RewriteResult(texts, hits)


def _rewrite_plain(texts: pa.Array, chain: RuleChain) -> RewriteResult:
    hits = []
    for needs_re, rule_group in groupby(
        chain, lambda compiled: compiled.arrow_pattern is None
    ):
        if needs_re:
            for compiled in rule_group:
                candidate_mask = _match_mask(texts, compiled.screening_pattern or "")
                texts, rule_hits = _rewrite_where(
                    candidate_mask, _rewrite_with_re, texts, [compiled]
                )
                hits.append(rule_hits)
            continue
        for rule_batch in batched(rule_group, _RULES_PER_SCAN):
            candidate_mask = _match_mask(
                texts, "|".join(compiled.arrow_pattern for compiled in rule_batch)
            )
            texts, rule_hits = _rewrite_where(
                candidate_mask, _rewrite_with_arrow, texts, rule_batch
            )
            hits.append(rule_hits)
    return RewriteResult(texts, np.hstack(hits))


def _rewrite_with_arrow(texts: pa.Array, chain: RuleChain) -> RewriteResult:
    hits = np.zeros((len(texts), len(chain)), bool)
    for rule_index, compiled in enumerate(chain):
        pattern = compiled.arrow_pattern
        replacement = compiled.rule.replacement
        mask = hits[:, rule_index] = _match_mask(texts, pattern)
        if mask.any():
            rewritten = pc.replace_substring_regex(
                texts.filter(mask), pattern, replacement
            )
            texts = pc.replace_with_mask(texts, mask, rewritten)
    return RewriteResult(texts, hits)


def _rewrite_with_re(texts: pa.Array, chain: RuleChain) -> RewriteResult:
    hits = np.zeros((len(texts), len(chain)), bool)
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    for rule_index, compiled in enumerate(chain):
        hits[compiled.replace_in(strings), rule_index] = True
    return RewriteResult(pa.array(strings, texts.type), hits)


def _match_mask(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
