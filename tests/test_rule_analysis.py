"""Check rule ablation against hand-computed results. All rules and exports are synthetic."""

import json

import pytest

from firstsight.operators import rule_analysis
from firstsight.sources.exports import export_messages
from firstsight.sources.tables import BASE_RULES, LOG_EXPORTS
from tests.rows import assert_same_rows, make_df, collect_tuples

NUMBER = (1, "NUMBER", r"\d+", "<N>", 0)


def make_export(*messages):
    return 1, json.dumps([{"message": message} for message in messages])


@pytest.fixture
def ablation(spark):
    def run(exports, rules):
        messages_df = export_messages(make_df(spark, LOG_EXPORTS, exports))
        return collect_tuples(
            rule_analysis.run_ablation(messages_df, make_df(spark, BASE_RULES, rules))
        )

    return run


def test_ablation_drops_pattern_only_when_all_its_messages_depend_on_the_rule(ablation):
    rules = [
        (0, "HEX", r"0x\w+", "<N>", 0),
        NUMBER,
        (2, "SPLITS", "pair x", "odd", 0),
        (70, "SWALLOWS", "pair .*", "pair <ALL>", 0),
        (71, "IDLE", "never", "", 0),
    ]
    messages = "id 0x1", "id 7", "id 8", "port 1", "pair 1", "pair 0x1", "pair x"
    expected = [
        (0, "HEX", 5, 1),
        (1, "NUMBER", 6, 2),
        (2, "SPLITS", 3, -1),
        (70, "SWALLOWS", 4, 0),
        (71, "IDLE", 4, 0),
    ]
    assert_same_rows(ablation([make_export(*messages)], rules), expected)


def test_handles_duplicate_blank_null_and_invalid_rows(ablation):
    exports = [make_export("id 7", "id 7", "id 8", " ", "", None)] * 2 + [
        (2, None),
        (3, "[{"),
    ]
    expected = [(1, "NUMBER", 3, 1), (2, "BROKEN", 2, 0)]
    assert_same_rows(ablation(exports, [NUMBER, (2, "BROKEN", "(", "", 0)]), expected)


def test_removing_one_copy_of_a_duplicate_rule_has_no_effect(ablation):
    assert (
        ablation([make_export("id 7", "id 8")], [NUMBER, NUMBER])
        == [(1, "NUMBER", 1, 0)] * 2
    )


def test_handles_no_messages_or_no_rules(ablation):
    assert ablation([], [NUMBER]) == [(1, "NUMBER", 0, 0)]
    assert ablation([make_export("id 7")], []) == []
