"""Warehouse table definitions: schemas, partitioning and sort order."""

from candlewick import schemas as s
from candlewick.history.versions import CLOSING_MONTH, OPEN_PARTITION
from candlewick.sources.feed import POSITION_COLUMNS
from candlewick.sources.warehouse import TableSpec

_BY_RUN = "run_date"

# Partitioned by quarter, so a load rewrites only the partitions in its lookback window. Each bar
# stores its load rank, which prevents a stream from overwriting it with data from an older load.
RAW_PRICES = TableSpec("raw_prices", s.RANKED_BAR, s.QUARTER, sort_by=s.BAR_KEY)

STAGING_VIEW = "price_staging"
FEATURES = TableSpec("price_features", s.FEATURES)
MART = TableSpec("price_mart", s.MART, s.QUARTER, sort_by=("price_date", "symbol"))
LATEST_SIGNALS = TableSpec("latest_signals", s.MART)

# Closed versions are immutable and soon make up most of the history. Partitioning by closing month
# keeps their partitions append-only, so a snapshot reads and rewrites only the open versions.
HISTORY = TableSpec("price_history", s.VERSION, partition_by=CLOSING_MONTH)
OPEN_PARTITIONS = (OPEN_PARTITION,)
COMPACT_HISTORY = TableSpec(
    "compact_price_history", s.schema(s.TIMELINE, n_versions=s.LONG)
)
INVALID_VERSIONS = TableSpec("unsound_versions", s.VERSION)
PRICE_TIMELINE = TableSpec(
    "price_timeline", s.schema(s.TIMELINE, row_id=s.LONG), s.QUARTER, sort_by=s.BAR_KEY
)

DOWNLOAD_LOG = TableSpec(
    "download_log",
    s.schema(
        download_id=s.LONG,
        symbol=s.TEXT,
        run_date=s.DATE,
        status=s.TEXT,
        n_rows=s.LONG,
        fetched_at=s.TIMESTAMP,
        error_text=s.TEXT,
        **dict.fromkeys(POSITION_COLUMNS.values(), s.INT),
    ),
    _BY_RUN,
)
SKIPPED_LINES = TableSpec(
    "skipped_feed_rows",
    s.schema(s.INPUTS["feed_rows"], run_date=s.DATE, status=s.TEXT),
    _BY_RUN,
)
KEYLESS_BARS = TableSpec("keyless_bars", s.BATCH_BAR, _BY_RUN)
FILE_LEDGER = TableSpec(
    "file_ledger",
    s.schema(
        file_id=s.LONG,
        run_date=s.DATE,
        status=s.TEXT,
        n_lines=s.LONG,
        n_bad_keys=s.LONG,
        path=s.TEXT,
    ),
    _BY_RUN,
)
REJECTED_FILES = TableSpec(
    "rejected_files", s.schema(s.PRICE_FILE, path=s.TEXT), _BY_RUN
)
LOAD_LOG = TableSpec(
    "load_log",
    s.schema(
        run_date=s.DATE,
        status=s.TEXT,
        batch_rows=s.LONG,
        keys_inserted=s.LONG,
        keys_updated=s.LONG,
        table_rows=s.LONG,
        error=s.TEXT,
    ),
    _BY_RUN,
)

SESSION_SUMMARY = TableSpec("session_summary", s.SESSION_SUMMARY)
# Partial session summaries from each increment. A view merges these rows.
LIVE_SESSIONS = TableSpec(
    "live_sessions", s.schema(s.SESSION_SUMMARY, claimed=s.BOOLEAN)
)
LIVE_SUMMARY_VIEW = "live_session_summary"
HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    s.schema(
        hour_start=s.TIMESTAMP, channel=s.TEXT, n_events=s.LONG, n_sessions=s.LONG
    ),
    "date(hour_start)",
    sort_by=("hour_start",),
)

# Append-only deduplication state for the session streams: the records counted in each increment.
_INCREMENT_EVENT_SCHEMA = s.schema(s.SESSION_EVENT, increment=s.TEXT)
_BY_DAY = "coalesce(string(date(ts)), 'undated')"
SUMMARY_EVENTS = TableSpec(
    "live_session_events", _INCREMENT_EVENT_SCHEMA, _BY_DAY, sort_by=("sessionid",)
)
TRAFFIC_EVENTS = TableSpec(
    "hourly_traffic_events", _INCREMENT_EVENT_SCHEMA, _BY_DAY, sort_by=("sessionid",)
)
TRAFFIC_HOURS = TableSpec(
    "hourly_traffic_sessions", _INCREMENT_EVENT_SCHEMA, _BY_DAY, sort_by=("sessionid",)
)

ALL = (
    *(RAW_PRICES, FEATURES, MART, LATEST_SIGNALS),
    *(HISTORY, COMPACT_HISTORY, INVALID_VERSIONS, PRICE_TIMELINE),
    *(DOWNLOAD_LOG, SKIPPED_LINES, KEYLESS_BARS, FILE_LEDGER, REJECTED_FILES, LOAD_LOG),
    *(SESSION_SUMMARY, LIVE_SESSIONS, HOURLY_TRAFFIC),
    *(SUMMARY_EVENTS, TRAFFIC_EVENTS, TRAFFIC_HOURS),
)
