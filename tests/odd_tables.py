"""A small synthetic dataset covering all input tables, with many data quality issues.

All data is generated for the tests, including the malformed JSON. Values are drawn from small pools, so that
nulls, ties, duplicates and key collisions are common, and rows are skewed toward one pairing and one keyword.
The date range spans a year boundary and a daylight saving time transition.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from duetlens import tables
from duetlens.tables import Table
from tests.support import make_arrow_table

_START_DATE = date(2025, 12, 1)
_NUM_DAYS = 44
_LABELS = ["aster", "aster", "birch", "Birch", "unlisted"]
_GENRES = ["GL", "GL", "GL", "BL", "gl"]
_PAIRINGS = [
    "busy",
    "p1",
    "P1",
    "p1 ",
    "p2",
    "p3",
    "p4",
    "p5",
    "คู่",
    "～",
    "\U0001f338",
    "",
]
_KEYWORDS = ["hot", "café", "café", "", "ฟ้า ดาว", "k1", "K1"]
_VIDEOS = [f"v{number}" for number in range(30)] + ["", " v1", "V1", "v1\n"]

_BAD_COUNTERS = ["n/a", "", " 12", "1.0", 12.5, 2**63, True, [1]]
_BAD_JSON = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "12",
    '{"cut": ',
    "{} trailing",
    "{}, {}",
    "{'a': 1}",
    "<html>",
]
_BAD_BODIES = [
    *_BAD_JSON,
    '{"items": {}}',
    '{"items": [null]}',
    '{"items": [3]}',
    '{"items": [{"statistics": {}}]}',
    '{"items": [{"id": "v1", "statistics": []}]}',
    *(
        json.dumps({"items": [{"id": "v1", "statistics": {"likeCount": bad}}]})
        for bad in _BAD_COUNTERS
    ),
]
_BAD_LINES = [
    *_BAD_JSON,
    *(json.dumps({"view_count": bad}) for bad in _BAD_COUNTERS),
    *(
        json.dumps({"snapshot_date": bad})
        for bad in ["2026-02-30", "2026-1-5", "2026-01-05 ", 20260105]
    ),
    *(
        json.dumps({"ingested_at": bad})
        for bad in ["soon", "2026-01-05T10:00:00", "2026-01-05T25:00:00Z"]
    ),
    '{"pairing_id": 7}',
    '{"genre": ["GL"]}',
]
_BAD_DOCUMENTS = [
    *_BAD_JSON,
    '{"labels": []}',
    '{"pairings": {}}',
    '{"pairings": [7]}',
    '{"pairings": [{"pairing_id": 7}]}',
    '{"pairings": [{"video_ids": "v1"}]}',
    '{"pairings": [{"video_ids": [1]}]}',
]


def generate_tables(seed: int) -> dict[Table, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    catalog = [
        (position, *_generate_catalog_entry(rng).values()) for position in range(24)
    ]
    catalog.append(
        (24, "busy", "aster", "GL", "a", "b", "hot", None, _VIDEOS[:12] * 10)
    )
    attempts, points = _generate_searches(rng)
    return {
        tables.MEDIA_LABELS: [
            (0, "aster", "Aster", False, None),
            (1, "birch", "Birch", False, "note"),
            (2, "Birch", None, None, None),
            (3, None, "Nameless", True, None),
            (4, "idle", "Idle", True, None),
            (5, "aster", "Aster again", True, None),
        ],
        tables.PAIRINGS: catalog,
        tables.CATALOG_DOCUMENTS: _generate_documents(rng),
        tables.BRONZE_ENGAGEMENT: (history := _generate_engagement(rng)),
        tables.BRONZE_SEARCH_INTEREST: _generate_interest(rng),
        tables.ENGAGEMENT_RECORDS: _generate_records(rng, history),
        tables.STATISTICS_RESPONSES: _generate_responses(rng, catalog),
        tables.INTEREST_ATTEMPTS: attempts,
        tables.INTEREST_POINTS: points,
        tables.VIDEO_PUBLICATIONS: _generate_publications(rng),
        tables.RELEASE_ANNOUNCEMENTS: _generate_announcements(rng),
    }


def write(folder: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


class _RandomDataGenerator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def holed(self, row: tuple, null_probability: float = 0.02) -> tuple:
        return tuple(None if self.chance(null_probability) else value for value in row)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def score(self, max_score: int) -> int | None:
        return None if self.chance(0.1) else self.randint(0, max_score)

    def fetch_time(self, offset: int) -> datetime:
        delay = timedelta(
            days=self.choice([0] * 8 + [-1, 1, 20]),
            hours=self.choice([1, 1, 18, 23.75]),
        )
        return datetime.combine(_date_at_offset(offset), time(), UTC) + delay


def _date_at_offset(offset: int) -> date:
    return _START_DATE + timedelta(days=offset)


def _generate_catalog_entry(rng: _RandomDataGenerator) -> dict:
    video_ids = rng.choices([*_VIDEOS, None], k=rng.choice([0, 1, 1, 2, 4]))
    attributes = (
        rng.choice(pool)
        for pool in (_PAIRINGS, _LABELS, _GENRES, ["ฟ้า", " "], ["ดาว"])
    )
    values = rng.holed(
        (*attributes, rng.choice([*_KEYWORDS, None, None]), "series", video_ids), 0.1
    )
    return dict(zip(tables.PAIRINGS.columns[1:], values, strict=True))


def _generate_documents(rng: _RandomDataGenerator) -> list[tuple]:
    labels = [
        {"label_id": "aster", "has_mascot_program": True, "extra": 1},
        {"label_name": None},
    ]
    bodies = [
        json.dumps(
            {
                "labels": labels,
                "pairings": [_generate_catalog_entry(rng) for _ in range(size)],
            },
            indent=size % 2 or None,
        )
        for size in (0, 1, 2, 3, 3)
    ]
    bodies += [
        bodies[-1],
        '{"pairings": [{}, {"pairing_id": "new", "extra": [1]}]}',
        *_BAD_DOCUMENTS,
    ]
    return [
        (document_id, rng.fetch_time(0), body)
        for document_id, body in enumerate(bodies)
    ]


def _generate_engagement(rng: _RandomDataGenerator) -> list[tuple]:
    start_offsets = {video_id: rng.choice([0, 0, 7, 9, 12, 25]) for video_id in _VIDEOS}
    rows = []
    for pairing_id in [*_PAIRINGS, "stray"]:
        label, genre, end_offset = (
            rng.choice(_LABELS),
            rng.choice(_GENRES),
            rng.choice([20, _NUM_DAYS, _NUM_DAYS]),
        )
        day_offsets = [
            offset for offset in range(end_offset) if offset != 17 and rng.chance(0.93)
        ]
        for video_id in (
            _VIDEOS[:12] if pairing_id == "busy" else rng.sample(_VIDEOS, 2)
        ):
            max_daily_views, counters = rng.choice([0, 40, 9_000, 400_000_000]), [
                0,
                0,
                0,
            ]
            for offset in (
                offset
                for offset in day_offsets
                if offset >= start_offsets[video_id] and rng.chance(0.97)
            ):
                deltas = [
                    rng.randint(max_daily_views // 2, max_daily_views),
                    rng.randint(0, 9),
                    rng.choice([0, 2, 3, 4, 90]),
                ]
                counters = [
                    count + delta for count, delta in zip(counters, deltas, strict=True)
                ]
                for _ in range(rng.choice([1, 1, 2])):
                    observed_counts = (
                        0 if rng.chance(0.02) else count + rng.choice([0, 0, 1])
                        for count in counters
                    )
                    dimensions = (
                        rng.choice(_LABELS) if rng.chance(0.03) else label,
                        genre,
                        video_id,
                    )
                    rows.append(
                        rng.holed(
                            (
                                _date_at_offset(offset),
                                pairing_id,
                                *dimensions,
                                *observed_counts,
                                rng.fetch_time(offset),
                            )
                        )
                    )

    # Add one clean, gap-free series for the models that require many consecutive valid days.
    views = comments = 0
    for offset in range(_NUM_DAYS):
        views = views + rng.randint(100, 900)
        comments = comments + rng.randint(0, 9)
        rows.append(
            (
                _date_at_offset(offset),
                "steady",
                "aster",
                "GL",
                "steady",
                views,
                0,
                comments,
                rng.fetch_time(offset),
            )
        )
    rows.append(
        (_date_at_offset(-3), "early", "aster", "GL", None, 1, 1, 1, rng.fetch_time(-3))
    )
    return rng.with_copies(rows)


def _generate_interest(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for pairing_id in [*_PAIRINGS[:8], "searched only"]:
        dimensions = (pairing_id, rng.choice(_LABELS), rng.choice(_GENRES))
        keywords = [rng.choice(_KEYWORDS)] * 5 + ["other"]
        max_score = rng.choice([0, 100, 100, 100])
        for offset in rng.choices(range(-1, _NUM_DAYS + 2), k=60):
            request = (rng.choice(keywords), rng.choice(["TH"] * 5 + ["th", "JP"]))
            row = (
                _date_at_offset(offset),
                *dimensions,
                *request,
                rng.randint(0, max_score),
                rng.fetch_time(offset),
            )
            rows.append(rng.holed(row, 0.04))
    return rng.with_copies(rows)


def _generate_records(rng: _RandomDataGenerator, history: list[tuple]) -> list[tuple]:
    def make_payload() -> str:
        record = dict(
            zip(tables.BRONZE_ENGAGEMENT.columns, rng.choice(history[:60]), strict=True)
        )
        if rng.chance(0.7):
            record.update(
                view_count=rng.choice([5, "6", -1]),
                genre=rng.choice(_GENRES),
                remark={},
            )
        if rng.chance(0.15):
            record["snapshot_date"] = _date_at_offset(rng.choice([17, _NUM_DAYS + 3]))
        timestamps = [
            "2026-03-01T07:00:00+07:00",
            "2026-03-01T00:00:00.000001Z",
            "2025-01-01T00:00:00+00:00",
        ]
        record["ingested_at"] = rng.choice(
            [*timestamps, record["ingested_at"] and record["ingested_at"].isoformat()]
        )
        return json.dumps(
            {field: value for field, value in record.items() if rng.chance(0.97)},
            default=str,
        )

    loads = [[make_payload() for _ in range(20)] for _ in range(8)] + [
        [make_payload(), bad_line] for bad_line in _BAD_LINES
    ]
    writers = ["primary", "backup", "primary", "backup", "Primary"]
    return rng.with_copies(
        [
            (load_id, line_no, writers[load_id % len(writers)], line)
            for load_id, lines in enumerate(loads)
            for line_no, line in enumerate(lines, start=1)
        ]
    )


def _generate_responses(rng: _RandomDataGenerator, catalog: list[tuple]) -> list[tuple]:
    def make_item(video_id: str) -> dict:
        statistics = {
            "viewCount": rng.choice(["12", 13, str(2**53 + 1)]),
            "likeCount": None,
            "other": "x",
        }
        counters = rng.choice(
            [{"statistics": statistics}] * 4 + [{"statistics": None}, {}]
        )
        return {"id": video_id, "kind": "video", **counters}

    def make_response(run_id: str, offset: int, entry: tuple) -> tuple:
        video_ids = [
            video_id
            for video_id in (entry[-1] or [])[:14]
            if video_id is not None and rng.chance(0.8)
        ]
        body = rng.choice(
            [{"items": [make_item(video_id) for video_id in [*video_ids, "unasked"]]}]
            * 6
            + [{}, {"items": None}]
        )
        status = rng.choice([200, 304])
        return (
            run_id,
            _date_at_offset(offset),
            entry[1],
            0,
            status,
            json.dumps(body),
            rng.fetch_time(offset),
        )

    rows = [
        make_response(f"good-{n}", offset, entry)
        for n, offset in enumerate([5, 5, 17, _NUM_DAYS])
        for entry in catalog
    ]
    failures = [(200, body) for body in _BAD_BODIES] + [
        (400, "{}"),
        (503, "<html>"),
        (None, None),
    ]
    for run_no, (status, body) in enumerate(failures):
        # The bad response has a different snapshot date from the rest of its run, but still invalidates the whole run.
        run_id = f"bad-{run_no}"
        rows += [
            make_response(run_id, 5, catalog[-1]),
            (run_id, _date_at_offset(6), "p1", 1, status, body, rng.fetch_time(6)),
        ]
    return rng.with_copies(rows)


def _generate_searches(rng: _RandomDataGenerator) -> tuple[list[tuple], list[tuple]]:
    attempts, points = [], []
    for run_no, offset in enumerate([0, 0, 0, 0, 0, 3, 3, 20, 20, 20, 97, 97, 120]):
        run_id, started_at = f"run-{run_no}", rng.fetch_time(offset)
        for keyword in ["hot", *rng.sample([*_KEYWORDS[1:], "unasked"], 3)]:
            for attempt in range(1, rng.randint(1, 4) + 1):
                fetched_at = started_at + timedelta(
                    minutes=5 * rng.randint(0, 8), microseconds=rng.randint(0, 1)
                )
                attempts.append(
                    (
                        run_id,
                        _date_at_offset(offset),
                        keyword,
                        attempt,
                        rng.chance(0.6),
                        fetched_at,
                    )
                )
                max_score, midnight = rng.choice([0] + [100] * 6), datetime.combine(
                    fetched_at.date(), time()
                )
                points += [
                    (
                        run_id,
                        keyword,
                        attempt,
                        country,
                        midnight - timedelta(days=days_ago),
                        rng.score(max_score),
                    )
                    for country in rng.choice([["TH"]] * 5 + [["TH", "JP"], ["th"], []])
                    for days_ago in range(-1, 34)
                ]
    return rng.with_copies(attempts), rng.with_copies(points)


def _generate_publications(rng: _RandomDataGenerator) -> list[tuple]:
    video_ids = [*_VIDEOS[3:], *(f"unpolled-{n}" for n in range(20))]
    content_types = ["trailer", "music"] * 4 + ["Music", "clip"]

    def make_publication() -> tuple:
        pairing_id = rng.choice(["busy"] * 12 + [*_PAIRINGS, "stray"])
        published_at = rng.fetch_time(rng.choice([-40, 0, 0, 3, 9, 9, 12, 20]))
        return rng.holed(
            (
                rng.choice(video_ids),
                pairing_id,
                rng.choice(content_types),
                published_at,
            ),
            0.05,
        )

    return [
        (record_id, *make_publication()) for record_id in rng.sample(range(999), 150)
    ]


def _generate_announcements(rng: _RandomDataGenerator) -> list[tuple]:
    def make_announcement() -> tuple:
        dimensions = (rng.choice(pool) for pool in (_LABELS, _PAIRINGS, _GENRES))
        release_fields = rng.holed(
            (*dimensions, _date_at_offset(_NUM_DAYS + rng.randint(-1, 3))), 0.15
        )
        return (rng.randrange(50), rng.fetch_time(0), *release_fields)

    return [
        (announcement_id, *make_announcement())
        for announcement_id in rng.sample(range(999), 120)
    ]
