"""Schema and storage layout definitions for all input and output tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``schema`` is a comma-separated list of ``name type`` pairs. Rows of an ``append_only`` table (a log) are
    never rewritten, and each append is stored separately so that replays are idempotent. A derived table with
    a ``key`` also supports merges, which replace all rows for a given key value.
    """

    name: str
    schema: str
    partition_by: str | None = None
    append_only: bool = False
    key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


# Catalog of tracked entities.

MEDIA_LABELS = Table(
    "media_labels",
    """label_position bigint, label_id string, label_name string, has_mascot_program boolean,
    mascot_note string""",
)
PAIRINGS = Table(
    "pairings",
    """catalog_position bigint, pairing_id string, label_id string, genre string, artist_1 string,
    artist_2 string, trend_keyword string, series string, video_ids array<string>""",
)
VIDEO_PUBLICATIONS = Table(
    "video_publications",
    "record_id bigint, video_id string, pairing_id string, content_type string, published_at timestamp",
)
RELEASE_ANNOUNCEMENTS = Table(
    "release_announcements",
    """announcement_id bigint, release_id bigint, announced_at timestamp, label_id string, pairing_id string,
    genre string, release_date date""",
)

# Landing: raw data from the pollers and catalog editors.

CATALOG_DOCUMENTS = Table(
    "catalog_documents", "document_id bigint, saved_at timestamp, body string"
)
ENGAGEMENT_RECORDS = Table(
    "engagement_records", "load_id bigint, line_no int, writer string, payload string"
)
STATISTICS_RESPONSES = Table(
    "statistics_responses",
    """run_id string, snapshot_date date, pairing_id string, batch_no int, status int, body string,
    fetched_at timestamp""",
)
INTEREST_ATTEMPTS = Table(
    "interest_attempts",
    "run_id string, snapshot_date date, keyword string, attempt int, ok boolean, fetched_at timestamp",
)
INTEREST_POINTS = Table(
    "interest_points",
    "run_id string, keyword string, attempt int, country string, point_ts timestamp_ntz, score bigint",
)

# Bronze: all ingested records, including duplicates, and all rejections.

BRONZE_ENGAGEMENT = Table(
    "bronze_engagement",
    """snapshot_date date, pairing_id string, label_id string, genre string, video_id string,
    view_count bigint, like_count bigint, comment_count bigint, ingested_at timestamp""",
    partition_by="snapshot_date",
    append_only=True,
)
BRONZE_SEARCH_INTEREST = Table(
    "bronze_search_interest",
    """snapshot_date date, pairing_id string, label_id string, genre string, keyword string, country string,
    interest_score bigint, ingested_at timestamp""",
    partition_by="snapshot_date",
    append_only=True,
)
REJECTIONS = Table(
    "rejections",
    "job string, unit string, item string, reason string",
    append_only=True,
)

# Silver is normally a view. This materialized version is for consumers that cannot afford to deduplicate on read.

STORED_SILVER_ENGAGEMENT = Table(
    "stored_silver_engagement",
    """snapshot_date date, pairing_id string, label_id string, genre string, video_id string,
    view_count bigint, like_count bigint, comment_count bigint, ingested_at_ict timestamp_ntz""",
    partition_by="snapshot_date",
    key=("snapshot_date", "pairing_id", "video_id"),
)

# Gold: the star schema.

FACT_CONTENT_ENGAGEMENT = Table(
    "fact_content_engagement",
    """snapshot_date date, pairing_id string, label_id string, genre string, total_views bigint,
    total_likes bigint, total_comments bigint, views_delta_1d bigint, comments_delta_1d bigint""",
    partition_by="snapshot_date",
    key=("snapshot_date", "pairing_id", "label_id", "genre"),
)
FACT_SEARCH_INTEREST = Table(
    "fact_search_interest",
    """snapshot_date date, pairing_id string, label_id string, genre string, keyword string,
    interest_score bigint, interest_delta bigint""",
    partition_by="snapshot_date",
)
DIM_LABEL = Table(
    "dim_label",
    """label_id string, label_name string, has_mascot_program boolean, mascot_note string,
    pairing_count bigint, gl_pairing_count bigint""",
)
DIM_PAIRING = Table(
    "dim_pairing",
    """pairing_id string, label_id string, label_name string, has_mascot_program boolean, genre string,
    artist_1 string, artist_2 string, series string, keyword string, video_count bigint""",
)
DIM_VIDEO = Table(
    "dim_video",
    """video_id string, pairing_id string, label_id string, genre string, content_type string,
    published_at timestamp, release_date date, first_date date, tracking_delay_days int, first_week_views bigint""",
)
BRIDGE_PAIRING_VIDEO = Table(
    "bridge_pairing_video",
    "pairing_id string, video_id string, share_count bigint, weight double",
)
DIM_CALENDAR = Table(
    "dim_calendar",
    """calendar_date date, iso_weekday int, iso_year int, iso_week int, week_start date, month_start date,
    is_weekend boolean, has_engagement boolean, has_interest boolean""",
)
PAIRING_HISTORY = Table(
    "pairing_history",
    """pairing_id string, version_no int, label_id string, genre string, valid_from date, valid_to date,
    is_current boolean, days_observed bigint""",
)
VIDEO_SKETCHES = Table(
    "video_sketches",
    "snapshot_date date, label_id string, row_count bigint, sketch binary",
)

# Parsed catalog files, and the catalog with their changes merged in.

CATALOG_FILE_LABELS = Table(
    "catalog_file_labels",
    """document_id bigint, label_position int, label_id string, label_name string, has_mascot_program boolean,
    mascot_note string""",
)
CATALOG_FILE_PAIRINGS = Table(
    "catalog_file_pairings",
    """document_id bigint, entry_position int, pairing_id string, label_id string, genre string,
    artist_1 string, artist_2 string, trend_keyword string, series string, video_ids array<string>""",
)
MERGED_PAIRINGS = Table(
    "merged_pairings",
    """pairing_id string, label_id string, genre string, artist_1 string, artist_2 string,
    trend_keyword string, series string, video_ids array<string>, document_id bigint, outcome string""",
)

# Tables maintained by the streaming jobs.

CURRENT_COUNTERS = Table(
    "current_counters",
    f"{BRONZE_ENGAGEMENT.schema}, first_date date, rows_seen bigint",
    key=("pairing_id", "video_id"),
)
INGEST_VOLUME = Table(
    "ingest_volume",
    """window_start timestamp, window_end timestamp, label_id string, row_count bigint, late_rows bigint,
    null_key_rows bigint""",
)
FAILED_ATTEMPTS = Table(
    "failed_attempts",
    "run_id string, keyword string, attempt int, fetched_at timestamp",
    append_only=True,
)
BLOCKED_SPELLS = Table(
    "blocked_spells",
    """run_id string, first_failure_at timestamp, last_failure_at timestamp, failures bigint,
    keyword_count bigint""",
    key=("run_id",),
)
ENGAGEMENT_WITH_INTEREST = Table(
    "engagement_with_interest",
    """snapshot_date date, pairing_id string, has_engagement boolean, has_interest boolean, total_views bigint,
    total_likes bigint, total_comments bigint, keyword string, interest_score bigint""",
    partition_by="snapshot_date",
    key=("snapshot_date", "pairing_id"),
)

MERGED_INTO = (
    STORED_SILVER_ENGAGEMENT,
    FACT_CONTENT_ENGAGEMENT,
    CURRENT_COUNTERS,
    BLOCKED_SPELLS,
    ENGAGEMENT_WITH_INTEREST,
)
