"""Tests for the silver and gold models, using hand-computed examples and property-based checks."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duetlens.plans.models import gains, gold, interest, silver, timelines
from duetlens.plans.reports import comparison
from duetlens.tables import BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST
from tests.support import (
    collect_multiset,
    day,
    make_df,
    make_timestamp,
    score,
    session_settings,
    make_snapshot,
)

BRONZE_ROWS = [
    make_snapshot(10, "pa", "v1", 100, 10, 1),
    make_snapshot(10, "pa", "v1", 120, 12, 2, at=make_timestamp(10, 18.5)),
    make_snapshot(10, "pa", "shared", 1000, 50, 20),
    make_snapshot(10, "pb", "shared", 1000, 50, 20),
    make_snapshot(11, "pa", "v1", 150, 15, 5),
    make_snapshot(11, "pa", "shared", 1100, 55, 0),
    make_snapshot(14, "pa", "v1", 200, 20, 9),
    make_snapshot(10, "pc", "v3", 500, 5, None, label="lb"),
    make_snapshot(11, "pc", "v3", 560, 6, 4, label="lb"),
    make_snapshot(11, "pc", "v3", 550, 6, 3, label="lb", at=make_timestamp(15)),
    make_snapshot(12, "pc", "v3", 600, 7, 8, label="lb"),
    make_snapshot(10, "pd", "v4", 3_000_000_000, 1, 1, genre="BL"),
]


@pytest.fixture
def bronze(spark):
    return make_df(spark, BRONZE_ENGAGEMENT, BRONZE_ROWS)


def test_gold_matches_expected_totals_and_deltas(bronze):
    assert collect_multiset(gold.build_content_engagement(bronze)) == Counter(
        [
            (day(10), "pa", "la", "GL", 1120, 62, 22, None, None),
            (day(11), "pa", "la", "GL", 1250, 70, 5, 130, -17),
            (day(14), "pa", "la", "GL", 200, 20, 9, -1050, 4),
            (day(10), "pb", "la", "GL", 1000, 50, 20, None, None),
            (day(10), "pc", "lb", "GL", 500, 5, None, None, None),
            (day(11), "pc", "lb", "GL", 550, 6, 3, 50, None),
            (day(12), "pc", "lb", "GL", 600, 7, 8, 50, 5),
            (day(10), "pd", "la", "BL", 3_000_000_000, 1, 1, None, None),
        ]
    )


def test_point_in_time_gold_flags_rows_restated_by_late_data(bronze):
    as_of_df = gold.build_as_of(bronze, make_timestamp(12)).filter("pairing_id = 'pc'")
    assert collect_multiset(
        as_of_df, "total_views", "views_delta_1d", "restated"
    ) == Counter([(500, None, False), (560, 60, True), (600, 40, False)])


def test_daily_gain_is_averaged_over_gap_days(bronze):
    gap_df = gains.daily_gains(gold.compute_daily_totals(bronze)).filter(
        "pairing_id = 'pa' AND gap_days > 1"
    )
    assert collect_multiset(gap_df, "gap_days", "view_gain") == Counter([(3, -350.0)])


def test_label_comparison_deduplicates_shared_videos(bronze):
    comparison_df = comparison.compare_by_label(silver.ENGAGEMENT.latest(bronze))
    assert (day(10), "la", 2, 2, 1120) in collect_multiset(
        comparison_df, *comparison_df.columns[:5]
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_local_time_is_independent_of_session_time_zone(spark, zone):
    # Both instants are 01:30 in New York because daylight saving time ends between them.
    timestamps = [datetime(2026, 11, 1, hour, 30, 0, 7, UTC) for hour in (5, 6)]
    bronze_df = make_df(
        spark,
        BRONZE_ENGAGEMENT,
        [make_snapshot(1, "p", f"v{ts.hour}", 1, at=ts) for ts in timestamps],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        result = collect_multiset(
            silver.ENGAGEMENT.rows(bronze_df), "snapshot_date", "ingested_at_ict"
        )
    assert result == Counter(
        (day(1), datetime(2026, 11, 1, hour, 30, 0, 7)) for hour in (12, 13)
    )


def test_interest_delta_resets_when_keyword_changes(spark):
    rows = [
        score(1, "p", 10),
        score(4, "p", 0),
        score(5, "p", 70, "new"),
        score(6, "p", 75, "new"),
    ]
    fact_df = interest.build_search_interest(
        make_df(spark, BRONZE_SEARCH_INTEREST, rows)
    )
    assert collect_multiset(fact_df, "interest_score", "interest_delta") == Counter(
        [(10, None), (0, -10), (70, None), (75, 5)]
    )


def test_reverting_to_earlier_label_creates_new_version(spark):
    labels_by_day = {1: "la", 3: "la", 4: None, 5: None, 9: "la"}
    bronze_df = make_df(
        spark,
        BRONZE_ENGAGEMENT,
        [
            make_snapshot(n, "p", "v", 1, label=label)
            for n, label in labels_by_day.items()
        ],
    )
    assert collect_multiset(
        timelines.build_pairing_history(bronze_df),
        "version_no",
        "label_id",
        "valid_to",
        "days_observed",
    ) == Counter([(1, "la", day(4), 2), (2, None, day(9), 2), (3, "la", None, 1)])


def _nullable_strategy(*values):
    return st.sampled_from([*values, None])


ROWS_STRATEGY = st.lists(
    st.tuples(
        _nullable_strategy(day(1), day(2), day(5)),
        _nullable_strategy("p", "q"),
        _nullable_strategy("la", "lb"),
        _nullable_strategy("GL"),
        _nullable_strategy("v", "w"),
        _nullable_strategy(0, 7, 100),
        _nullable_strategy(1),
        _nullable_strategy(2, 3),
        _nullable_strategy(make_timestamp(1), make_timestamp(9)),
    ),
    min_size=8,
    max_size=40,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=ROWS_STRATEGY)
def test_gold_is_invariant_to_row_order_and_duplicates(spark, rows):
    replayed_df = make_df(spark, BRONZE_ENGAGEMENT, rows[::-1] + rows[::2])
    assert collect_multiset(
        gold.build_content_engagement(replayed_df)
    ) == collect_multiset(
        gold.build_content_engagement(make_df(spark, BRONZE_ENGAGEMENT, rows))
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(old=ROWS_STRATEGY, late=ROWS_STRATEGY)
def test_applying_incremental_changes_matches_full_rebuild(spark, old, late):
    affected_keys = {row[:2] for row in late}
    affected_df = make_df(
        spark,
        BRONZE_ENGAGEMENT,
        [row for row in old + late if row[:2] in affected_keys],
    )
    existing_df = gold.build_content_engagement(make_df(spark, BRONZE_ENGAGEMENT, old))

    rows_by_key = {row[:4]: row for row in collect_multiset(existing_df)}
    changes_df = gold.compute_changed_rows(
        existing_df, gold.compute_daily_totals(affected_df)
    )
    for *values, outcome in collect_multiset(changes_df):
        key, row = tuple(values[:4]), tuple(values)
        existing_row = rows_by_key.pop(key, None)
        assert outcome == (
            "added"
            if existing_row is None
            else "removed" if existing_row == row else "replaced"
        )
        if outcome != "removed":
            rows_by_key[key] = row
    assert Counter(rows_by_key.values()) == collect_multiset(
        gold.build_content_engagement(make_df(spark, BRONZE_ENGAGEMENT, old + late))
    )
