"""Deploy mined rules without re-alerting on known errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.operators.profiles import extend_profiles
from firstsight.operators.sanitize import Sanitizer
from firstsight.operators.state import build_migrated_state_rows, find_moved_patterns
from firstsight.plans.mining import PROFILE_GROWTH
from firstsight.scale import lookup
from firstsight.session import materialize
from firstsight.sources.events import get_non_empty_events
from firstsight.sources.store import Changes, Snapshot, Store
from firstsight.sources.tables import PROFILES, STATE, Table

MOVED_PATTERNS = Table(
    "moved_patterns", "old_fingerprint string, fingerprint string, moved_events bigint"
)


def roll_out(
    store: Store,
    rules: DataFrame,
    log_events: DataFrame,
    base_rules: Sequence[Rule] = DEFAULT_RULES,
) -> Snapshot:
    """Extend the profiles and migrate known patterns in ``log_events`` to their new fingerprints.

    The rules, migrated state and fingerprint mapping are committed atomically, so no rule goes
    live without its migration. Existing state rows are unchanged, and redeploying an active rule
    is a no-op.
    """

    def plan_changes(snapshot: Snapshot) -> Changes:
        profiles = snapshot.read(PROFILES)
        changed_profiles = materialize(
            extend_profiles(profiles, rules).filter("rules_added > 0")
        )
        if changed_profiles.isEmpty():
            return Changes()
        affected_groups = changed_profiles.selectExpr("stream_id AS log_group")
        events = lookup(
            get_non_empty_events(log_events),
            affected_groups,
            ["log_group"],
            "event_id",
            "left_semi",
        )
        old_sanitizer = Sanitizer(base_rules, profiles)
        new_sanitizer = Sanitizer(base_rules, changed_profiles)
        moved_patterns = materialize(
            find_moved_patterns(
                snapshot.read(STATE), events, old_sanitizer, new_sanitizer
            )
        )
        return Changes(
            add={
                PROFILES: changed_profiles,
                STATE: build_migrated_state_rows(moved_patterns),
                MOVED_PATTERNS: moved_patterns,
            },
            replace={PROFILE_GROWTH: changed_profiles},
        )

    return store.update(plan_changes)
