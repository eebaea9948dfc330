"""DuckDB reference SQL for :mod:`barmill.queries.streams`, run against the input tables."""

from barmill.queries.archive_sql import DEDUP_ROWS, LAST_LANDED_BARS
from barmill.queries.features_sql import FEATURE_TABLE, build_latest_features_sql
from barmill.queries.ingest_sql import (
    BAR,
    CLASSIFIED_RESPONSES,
    CLEAN_AND_COMBINE,
    FETCHED_BARS,
    LISTED,
    NEWEST_FETCHED_BARS,
)
from barmill.queries.scoring_sql import scored

STREAM_QUOTE_INGEST = f"SELECT * FROM ({FETCHED_BARS}) WHERE ticker IN {LISTED}"

STREAM_SNAPSHOT_REFRESH = NEWEST_FETCHED_BARS

STREAM_FETCH_HEALTH = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, outcome,
       count(*) AS n_responses, count(*) FILTER (attempt > 1) AS n_retries
FROM ({CLASSIFIED_RESPONSES}) GROUP BY ALL
"""

STREAM_FOLDER_COMBINE = f"SELECT {BAR} FROM ({CLEAN_AND_COMBINE})"

STREAM_DEDUP_BARS = DEDUP_ROWS

STREAM_DAILY_BAR_UPSERT = f"SELECT * EXCLUDE (n_versions) FROM ({LAST_LANDED_BARS})"

STREAM_FEATURE_TABLE = FEATURE_TABLE

STREAM_LATEST_PREDICTIONS = f"""
SELECT ticker, date, close, prediction FROM ({scored(build_latest_features_sql("daily_bars"))})
"""
