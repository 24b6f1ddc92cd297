"""Check that rewrites match Python's ``re`` exactly, whichever regex engine a batch uses."""

import random
import re
import sys
import time

import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from firstsight.functions import rewrite
from firstsight.functions.dialect import arrow_pattern
from firstsight.functions.rules import DEFAULT_RULES, USABLE, Rule
from firstsight.functions.text import WHITE_SPACE

pytestmark = pytest.mark.filterwarnings("ignore::FutureWarning")

ALL_CHARACTERS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
]

_rng = random.Random(0)
TEXTS = [
    "".join(_rng.choices(alphabet, k=_rng.randrange(9)))
    for alphabet in ["aabbkKs01 _-.\n", "ab", "a{},2]:\t\r😀€", "aks1 \v\x1cé٣Kſ\xa0"]
    for _ in range(60)
]

ATOMS = r"""a b k S 0 1 . - ^ $ \d \D \w \W \s \S \b \B \. \- \n \A \Z \1 é
    [ab] [^a] [a-k] [^\W] [\w-] [\s\d] [^\S\n] []a] [^]] [[:alpha:]] [a\]] [+--] [\b]""".split()
QUANTIFIERS = ["", "", "", *"* + ? *? +? ?? ++ {2} {1,2} {,2} {2,} {02}".split()]
GROUP_TEMPLATES = ["(%s)", "(%s)", "(?:%s)", "(?:%s)", "(?=%s)", "(?i:%s)"]


def with_quantifier(strategy):
    return st.tuples(strategy, st.sampled_from(QUANTIFIERS)).map("".join)


PATTERNS = st.recursive(
    with_quantifier(st.sampled_from([*ATOMS, " ", r"\ "])),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=3).map("".join),
        st.lists(inner | st.just(""), min_size=2, max_size=3).map("|".join),
        with_quantifier(
            st.builds(str.__mod__, st.sampled_from(GROUP_TEMPLATES), inner)
        ),
    ),
    max_leaves=6,
)
RULES = st.builds(
    Rule,
    st.just("ANY"),
    PATTERNS,
    st.sampled_from(
        ["", "<X>", "<X>", "$1", r"[\1]", r"\2\1", r"\g<0>k", r"\\", "é", r"\v"]
    ),
    st.sampled_from([0, 0, 2, 8, 16, 26, 64]),
    st.just(0),
)


@pytest.fixture(autouse=True, scope="module")
def vectorize_small_batches_too():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rewrite, "MIN_VECTORIZED_BYTES", 0)
        patch.setattr(rewrite, "MIN_GUIDED_LENGTH", 7)
        yield


def assert_matches_re(texts, rules):
    rewritten, hits = rewrite.rewrite(pa.array(texts), rewrite.compile_chain(rules))
    for rule_index, rule in enumerate(rules):
        regex = re.compile(rule.pattern, rule.flags)
        results = [regex.subn(rule.replacement, text) for text in texts]
        texts = [text for text, _ in results]
        assert hits[:, rule_index].tolist() == [count > 0 for _, count in results]
    assert rewritten.to_pylist() == texts


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(RULES, min_size=1, max_size=3))
def test_rewrite_matches_re_for_random_rules(rules):
    usable = [rule for rule in rules if rule.verdict() == USABLE]
    assume(usable)
    assert_matches_re(TEXTS, usable)
    hit_matrix = rewrite.find(pa.array(TEXTS), rewrite.compile_chain(usable))
    for rule, hits in zip(usable, hit_matrix.T):
        assert_matches_re(TEXTS, [rule])
        assert hits.tolist() == [
            bool(re.search(rule.pattern, text, rule.flags)) for text in TEXTS
        ]


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(RULES, min_size=1, max_size=3))
def test_rewrite_list_matches_re_for_random_rules(rules):
    usable = [rule for rule in rules if rule.verdict() == USABLE]
    actual, expected = list(TEXTS), TEXTS
    hits = rewrite.rewrite_list(actual, rewrite.compile_chain(usable))
    for rule, indices in zip(usable, hits, strict=True):
        regex = re.compile(rule.pattern, rule.flags)
        assert sorted(indices) == [
            i for i, text in enumerate(expected) if regex.search(text)
        ]
        expected = [regex.sub(rule.replacement, text) for text in expected]
    assert actual == expected


def test_rule_runs_only_on_texts_containing_its_required_literal(monkeypatch):
    calls = []
    original_replace_all = rewrite.CompiledRule.replace_all

    def spy_replace_all(compiled_rule, text):
        calls.append(text)
        return original_replace_all(compiled_rule, text)

    monkeypatch.setattr(rewrite.CompiledRule, "replace_all", spy_replace_all)
    rules = [
        Rule("R", rf"\b(k{n}=)\w+|(-)\w+(?=\s+step{n};)", r"\1\2<ID>")
        for n in range(50)
    ]
    templates = [
        template for n in range(50) for template in (f"k{n}=%s", f"-%s step{n};")
    ]
    texts = pa.array([template % "a1" for template in templates])
    rewritten = rewrite.rewrite(texts, rewrite.compile_chain(rules))
    assert rewritten.texts.to_pylist() == [template % "<ID>" for template in templates]
    assert len(calls) == len(texts)


def test_long_call_chain_is_rewritten_without_truncation():
    calls = ".".join(["frame"] * 40_000)
    chain = rewrite.compile_chain(DEFAULT_RULES)
    rewritten = rewrite.rewrite(pa.array([f"{calls} at 10.0.0.1"]), chain)
    assert rewritten.texts.to_pylist() == [f"{calls} at <IPv4>"]


def test_long_non_ascii_call_chain_is_rewritten_in_linear_time():
    calls = ".".join(["frame"] * 17_000)
    template = f"é {calls}.café.{calls} at %s and %s"
    chain = rewrite.compile_chain(DEFAULT_RULES)
    start = time.process_time()
    rewritten = rewrite.rewrite(
        pa.array([template % ("\u212a.example.com", "10.0.0.1")]), chain
    )
    assert time.process_time() - start < 1
    assert rewritten.texts.to_pylist() == [template % ("<FQDN>", "<IPv4>")]


@pytest.mark.parametrize("pattern", [r"\w", r"\s", r"\d", r"x\b", "[a-z]", "x."])
def test_character_classes_match_re_for_all_characters(pattern):
    assert_matches_re(
        ["x" + character for character in ALL_CHARACTERS], [Rule("R", pattern, "#", 2)]
    )


def test_default_rules_are_vectorized_unless_they_use_lookahead():
    non_vectorized = [
        rule.name for rule in DEFAULT_RULES if arrow_pattern(rule) is None
    ]
    assert non_vectorized == ["JSON_UNQUOTED_NUMBER"]


def test_whitespace_handling_matches_python():
    assert WHITE_SPACE == "".join(filter(str.isspace, ALL_CHARACTERS))
    texts = [
        *TEXTS,
        *(f"{space}a{space}b {space}c{space}" for space in WHITE_SPACE + "\u200b"),
    ]
    collapsed = rewrite.collapse_white_space(pa.array(texts)).to_pylist()
    assert collapsed == [" ".join(text.split()) for text in texts]
