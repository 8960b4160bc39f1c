"""Test reports on small inputs against hand-calculated results."""

from __future__ import annotations

from itertools import accumulate

import pytest

from duetlens import tables
from duetlens.registry import QUERIES
from tests import odd_tables
from tests.support import (
    day,
    make_catalog_entry,
    make_timestamp,
    make_response,
    score,
    make_snapshot,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **rows_by_table: list[tuple]) -> list[tuple]:
        data_dir = odd_tables.write(
            tmp_path,
            {
                getattr(tables, table.upper()): rows
                for table, rows in rows_by_table.items()
            },
        )
        result_rows = QUERIES[name](spark, data_dir).toArrow().to_pylist()
        return sorted(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row.values())
            for row in result_rows
        )

    return run_report


def make_view_snapshots(video_id: str, views_by_day: dict[int, int]) -> list[tuple]:
    return [
        make_snapshot(day_number, "p", video_id, view_count)
        for day_number, view_count in views_by_day.items()
    ]


def test_video_below_milestone_is_censored_at_last_snapshot(report):
    rows = (
        make_view_snapshots("old", {1: 500_000})
        + make_view_snapshots("fast", {10: 5, 11: 100_000})
        + make_view_snapshots("lost", {10: 5, 12: 9})
    )
    rows += make_view_snapshots(
        "slow", {10: 5, 13: 200_000, 14: 7}
    ) + make_view_snapshots("stuck", {10: 5, 13: 99_999})
    assert report("milestone_speed", bronze_engagement=rows) == [
        ("la", 1, 4, 1, 0, 0.25),
        ("la", 2, 3, 0, 1, 0.25),
        ("la", 3, 2, 1, 1, 0.625),
    ]


def test_release_lift_requires_snapshots_one_week_before_and_after(report):
    rows = (
        make_view_snapshots("old", {1: 100, 8: 140, 15: 240})
        + make_view_snapshots("patchy", {1: 1, 8: 900})
        + make_view_snapshots("new", {8: 5, 15: 50})
    )
    assert report("release_lift", bronze_engagement=rows) == [
        ("p", day(8), 1, 1, 40, 100, 2.5)
    ]


def test_views_delta_splits_into_retained_added_and_removed_videos(report):
    rows = (
        make_view_snapshots("stays", {1: 100, 4: 90})
        + make_view_snapshots("goes", {1: 30})
        + make_view_snapshots("comes", {4: 500})
    )
    assert report("views_delta_breakdown", bronze_engagement=rows) == [
        (day(4), "p", day(1), 460, -10, 1, 500, 1, 30)
    ]


def test_counter_recovers_on_reaching_pre_drop_value(report):
    assert report(
        "counter_drops",
        bronze_engagement=make_view_snapshots("v", {1: 50, 2: 0, 3: 49, 5: 50, 6: 45}),
    ) == [
        (day(2), "p", "v", "view_count", 0, day(1), 50, True, day(5)),
        (day(6), "p", "v", "view_count", 45, day(5), 50, False, None),
    ]


def test_spike_view_response_uses_previous_week_as_baseline(report):
    comment_counts = accumulate([10] * 20 + [500, 10, 10])
    view_counts = accumulate([100] * 20 + [150, 400, 50])
    rows = [
        make_snapshot(n, "p", "v", v, 0, c)
        for n, (v, c) in enumerate(
            zip(view_counts, comment_counts, strict=True), start=1
        )
    ]
    expected = [("la", 0, 1, 1.5), ("la", 1, 1, 4.0), ("la", 2, 1, 0.5)]
    assert report("spike_view_response", bronze_engagement=rows) == expected


def test_elasticity_is_two_when_gains_are_quadratic_in_interest(report):
    scores = [score(2, "p", 10), score(3, "p", 20), score(4, "p", 10)]
    rows = make_view_snapshots("v", {1: 0, 2: 100, 3: 500, 4: 600})
    actual = report(
        "interest_conversion", bronze_engagement=rows, bronze_search_interest=scores
    )
    assert actual == [
        ("la", 0, 3, 1, 2.0),
        ("la", 1, 2, 1, -2.0),
        ("la", 2, 1, 1, None),
    ]


class TestPublishedVideos:
    @pytest.fixture
    def rows(self):
        # 17:00 UTC is midnight in Bangkok, so the song's local publication date is the 5th.
        publications = [
            (1, "song", "p", "clip", make_timestamp(1)),
            (2, "song", "p", "music", make_timestamp(4, 17)),
            (3, "teaser", "p", "trailer", make_timestamp(2)),
            (4, "early", "p", "music", make_timestamp(1)),
        ]
        snapshots = (
            make_view_snapshots("song", {7: 1, 12: 300})
            + make_view_snapshots("teaser", {9: 200})
            + make_view_snapshots("unlisted", {3: 1})
        )
        return {
            "video_publications": publications,
            "pairings": [make_catalog_entry(0, "p")],
            "bronze_engagement": snapshots,
        }

    def test_dim_video_uses_latest_record_and_local_date(self, report, rows):
        assert report("dim_video", **rows) == [
            (
                "early",
                "p",
                "la",
                "GL",
                "music",
                make_timestamp(1),
                day(1),
                None,
                None,
                None,
            ),
            (
                "song",
                "p",
                "la",
                "GL",
                "music",
                make_timestamp(4, 17),
                day(5),
                day(7),
                2,
                300,
            ),
            (
                "teaser",
                "p",
                "la",
                "GL",
                "trailer",
                make_timestamp(2),
                day(2),
                day(9),
                7,
                200,
            ),
            ("unlisted", None, None, None, None, None, None, day(3), None, None),
        ]

    def test_music_is_matched_only_to_an_earlier_trailer(self, report, rows):
        assert report("music_conversion", **rows) == [("la", 2, 1, 3.0, 1, 1.5)]


def test_release_calendar_uses_latest_announcement_and_excludes_same_label_competitors(
    report,
):
    announcements = [
        (1, "la", None),
        (1, "la", 9),
        (1, "la", 7),
        (2, "la", 7),
        (3, "lb", 7),
        (4, "lb", 7),
        (4, "lb", None),
    ]
    rows = [
        (
            n,
            release_id,
            make_timestamp(1),
            label_id,
            "p",
            "GL",
            release_day and day(release_day),
        )
        for n, (release_id, label_id, release_day) in enumerate(announcements)
    ]
    assert report("release_calendar", release_announcements=rows) == [
        (1, "la", "p", "GL", day(7), -2, 1),
        (2, "la", "p", "GL", day(7), 0, 1),
        (3, "lb", "p", "GL", day(7), 0, 2),
    ]


def test_pooling_shared_videos_saves_requests(report):
    shared_videos = [f"v{i}" for i in range(30)]
    catalog = [
        make_catalog_entry(0, "p", shared_videos * 2),
        make_catalog_entry(1, "q", [*shared_videos, "own", None]),
        make_catalog_entry(2, "unasked", ["x"]),
    ]
    responses = [
        make_response("r", 1, "p", {}),
        make_response("r", 1, "p", {}),
        make_response("r", 1, "q", {}, status=500),
    ]
    actual = report(
        "poll_quota_usage", statistics_responses=responses, pairings=catalog
    )
    assert actual == [("r", day(1), 2, 2, 0.0002, False, 3, 91, 31, 1, 2)]
