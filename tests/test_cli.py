"""End-to-end CLI tests covering arguments, output and exit codes. The log exports are synthetic."""

import json

import pytest

from firstsight.cli import main
from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.operators.profiles import build_rule_catalog
from firstsight.plans import regression, reports
from firstsight.plans.detection import ALERTS
from firstsight.sources.tables import PATTERNS, STATE
from firstsight.streaming.alarms import ERROR_ALARMS
from firstsight.streaming.fingerprints import PATTERN_TRAFFIC, RUNNING_STATE
from firstsight.streaming.lifetimes import OPEN_LIFETIMES
from tests import brute_force
from tests.odd_tables import KEYWORD_LINES
from tests.rows import (
    assert_same_rows,
    make_log_events,
    collect_records,
    collect_tuples,
)


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "march").mkdir(parents=True)
    messages = [line % i for line in KEYWORD_LINES.values() for i in range(8)]
    entries = [{"@message": message} for message in messages]
    (export_dir / "march/all.json").write_text(json.dumps(entries, indent=1))
    (export_dir / "more.json").write_text('[{"message": "café"}]', encoding="utf-8")
    (export_dir / "cut.json").write_text('[{"@message": "a"}, {"@mess')
    return export_dir


def test_compression_report_reads_export_directory(run, store, exports, capsys):
    assert run("compression-report", exports, store.root, "--top", 2) == 0
    assert collect_tuples(store.read(reports.SUMMARY)) == [(81, 53, 81 / 53, 1)]
    top_df = store.read(reports.TOP).selectExpr("occurrences", "size(originals)")
    assert collect_tuples(top_df) == [(8, 3)] * 2
    assert store.read(reports.UNREADABLE_EXPORTS).first().export_id.endswith("cut.json")
    assert "VPC_FLOW_RAWMSG" in capsys.readouterr().out


def test_missing_inputs_fail_with_clear_error(run, store, tmp_path, capsys):
    assert run("compression-report", tmp_path / "nowhere", store.root) == 2
    assert run("regression-gate", store.root) == 2
    stderr = capsys.readouterr().err
    assert "No log exports at" in stderr and "No golden baseline at" in stderr


def test_regression_gate_passes_on_baseline_and_fails_on_rule_change(
    spark, run, store, exports
):
    rules = [*DEFAULT_RULES, Rule("PAGE", r"page \d", "page <N>", position=99)]
    rules_path = exports.parent / "rules"
    build_rule_catalog(spark, rules).write.parquet(str(rules_path))
    assert run("record-baseline", exports, store.root) == 0
    assert run("regression-gate", store.root) == 0
    assert run("regression-gate", store.root, "--base-rules", rules_path) == 1
    assert store.read(regression.MISMATCHES).count() == 7 + 2
    assert run("record-baseline", exports, store.root, "--base-rules", rules_path) == 0
    assert run("regression-gate", store.root, "--base-rules", rules_path) == 0


@pytest.mark.parametrize("command", [["detect"], ["stream-detect", "--once"]])
def test_detection_uses_imported_tables(
    spark, run, store, hand_made, tmp_path, command
):
    def table_path(name):
        return f"{hand_made.folder}/{name}.parquet"

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "alerts"
    spark.read.parquet(table_path("log_envelopes")).write.parquet(str(input_dir))
    adopt_options = (
        "--state",
        table_path("known_fingerprints"),
        "--profiles",
        table_path("stream_profiles"),
    )
    assert run("adopt", store.root, *adopt_options) == 0
    for _ in range(2):
        options = "--deployments", table_path("deployments"), "--output", output_dir
        assert run(*command, input_dir, store.root, *options) == 0
    alerts_df = spark.read.json(str(output_dir)).select("fingerprint", "release_id")
    expected = [(row[0], row[3]) for row in brute_force.detect_new_patterns(hand_made)]
    assert_same_rows(collect_tuples(alerts_df), expected)


def test_incremental_load_counts_files_once_and_rejects_overwritten_input(
    spark, run, store, tmp_path, capsys
):
    for messages in (["a"], ["a", "b"]):
        make_log_events(spark, *messages).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        assert [
            run("detect-events", tmp_path / "in", store.root) for _ in range(2)
        ] == [0, 0]
    make_log_events(spark, "a", "a", "b").write.parquet(
        str(tmp_path / "in"), mode="overwrite"
    )
    assert run("detect-events", tmp_path / "in", store.root) == 2
    assert "has changed since it was applied" in capsys.readouterr().err
    counts_df = store.read(STATE).select("sample_message", "occurrence_count")
    assert_same_rows(collect_tuples(counts_df), [("a", 2), ("b", 1)])
    assert_same_rows(
        collect_tuples(store.read(ALERTS).select("sample_message")), [("a",), ("b",)]
    )


def test_ingest_prints_counters(run, store, hand_made, capsys):
    assert (
        run(
            "ingest-deliveries", f"{hand_made.folder}/log_envelopes.parquet", store.root
        )
        == 0
    )
    counters = list(brute_force.ingest_counters(hand_made))
    totals = [sum(row[i] for row in counters) for i in (2, 3, 4)]
    assert "|{}|{}|{}|".format(*totals) in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "command, source, written",
    [
        (["detect-events", "--no-capture"], "log_events", ALERTS),
        (["count-events", "--ttl-hours=24"], "log_events", STATE),
        (["rebuild-state"], "log_events", STATE),
        (["upsert-patterns"], "store_requests", PATTERNS),
        (["update-statuses"], "store_requests", PATTERNS),
        (["stream-counts", "--once"], "log_events", RUNNING_STATE),
        (["stream-traffic", "--once"], "log_events", PATTERN_TRAFFIC),
        (["replay-dead-letters"], "invocations", ALERTS),
        (["stream-lifetimes", "--once", "--ttl-hours=0"], "log_events", OPEN_LIFETIMES),
        (["stream-alarms", "--once"], "invocations", ERROR_ALARMS),
    ],
)
def test_job_writes_output_table(
    spark, run, store, hand_made, tmp_path, command, source, written
):
    spark.read.parquet(f"{hand_made.folder}/{source}.parquet").write.parquet(
        str(tmp_path / "in")
    )
    assert run(*command, tmp_path / "in", store.root) == 0
    assert run("show", store.root, written.name, "--output", tmp_path / "out") == 0
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == store.read(written).count()
        > 0
    )


@pytest.mark.parametrize(
    "command, rows", [("stream-fingerprints", 4), ("stream-first-sights", 3)]
)
def test_stream_appends_to_output_directory_and_resumes(
    spark, run, store, tmp_path, command, rows
):
    for messages in (["a", "b"], ["b", "c"]):
        make_log_events(spark, *messages).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        assert (
            run(command, tmp_path / "in", store.root, tmp_path / "out", "--once") == 0
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_default_rules_and_sanitize_commands(run, capsys):
    assert run("default-rules") == run("sanitize", "no route to  10.0.0.1") == 0
    stdout = capsys.readouterr().out
    assert "AGENT_VERSION" in stdout and "no route to <IPv4>" in stdout


def test_regression_gate_reads_suites_from_json_files(run, store, exports, tmp_path):
    run("record-baseline", exports, store.root)
    suite = collect_records(store.read(regression.BASELINE))
    suite_path = tmp_path / "suite.json"
    suite_path.write_text(json.dumps(suite, indent=2))
    assert run("regression-gate", store.root, "--suite-files", suite_path) == 0
    suite_path.write_text(json.dumps([suite[0] | {"message": "changed"}, *suite[1:]]))
    assert run("regression-gate", store.root, "--suite-files", suite_path) == 1


def test_search_and_merge_replies_commands(
    spark, run, store, hand_made, tmp_path, capsys
):
    requests_path = f"{hand_made.folder}/store_requests.parquet"
    index_path = tmp_path / "index"
    run("adopt", store.root, f"--patterns={hand_made.folder}/unknown_patterns.parquet")
    assert run("build-index", store.root, index_path) == 0
    for name, options in {"exact": [], "indexed": ["--index", index_path]}.items():
        assert (
            run(
                "search",
                requests_path,
                store.root,
                "--output",
                tmp_path / name,
                *options,
            )
            == 0
        )
        hits = collect_tuples(spark.read.parquet(str(tmp_path / name)))
        assert_same_rows(hits, brute_force.similar_search(hand_made))
    assert (
        run("merge-replies", f"{hand_made.folder}/rule_replies.parquet", store.root)
        == 0
    )
    assert run("show", store.root, "no_such_table") == 2
    assert (
        "profile_growth, stream_profiles, unknown_patterns" in capsys.readouterr().err
    )


def test_maintenance_commands(spark, run, store, hand_made, tmp_path, capsys):
    state_option = f"--state={hand_made.folder}/known_fingerprints.parquet"
    run(
        "adopt",
        store.root,
        state_option,
        f"--patterns={hand_made.folder}/unknown_patterns.parquet",
    )
    assert run("mine", store.root, "--action", "list") == 0
    assert "/app/hot" in capsys.readouterr().out
    assert (
        run("rekey-state", store.root, "--rule", "HEX", *brute_force.HEX_TOKEN[1:3])
        == 0
    )
    assert store.read(STATE).count() == len(list(brute_force.state_rekey(hand_made)))
    assert run("expire-state", store.root, "--clock", "2030-01-01") == 0
    assert store.read(STATE).filter("ttl < 1893456000").isEmpty()
    assert run("train-triage", store.root, tmp_path / "model") == 0
    assert (
        run(
            "query",
            "pending_streams",
            hand_made.folder,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
