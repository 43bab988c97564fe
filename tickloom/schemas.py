"""DDL schemas for the records exchanged between jobs. All fields are nullable."""

POLL_RESPONSE = (
    "response_id bigint, poller_id bigint, requested_symbol string, requested_at timestamp, "
    "received_at timestamp, http_status int, response_body string"
)

# Message schema shared by all topic backends.
MESSAGE = "message_id bigint, partition_no bigint, log_offset bigint, appended_at timestamp, payload binary"

TICK = "tick_id bigint, symbol string, price double, event_time timestamp, arrived_at timestamp"
QUOTE = "symbol string, event_time timestamp, price double"
ARCHIVED_TICK = f"{TICK}, event_date date, event_hour int"
LATE_TICK = f"{TICK}, missed_windows array<string>"

WINDOW_KEY = ("symbol", "window_label", "window_end")
WINDOW = "symbol string, window_label string, window_end timestamp"
WINDOW_STATS = f"{WINDOW}, tick_count bigint, avg_price double, std_price double"
WINDOW_ZSCORE = (
    f"{WINDOW}, price double, avg_price double, std_price double, zscore_price double"
)

# Array types for the per-window entries in statistics and z-score messages.
STATS_ENTRIES = "array<struct<window:string,avg_price:double,std_price:double>>"
ZSCORE_ENTRIES = "array<struct<window:string,zscore_price:double>>"

DOCUMENT_KEY = ("score_time", "symbol", "window_label")
DOCUMENT = (
    "document_id bigint, score_time string, symbol string, window_label string, "
    "zscore_price double, inserted_at timestamp"
)

FEED_SESSION = "symbol string, first_tick_at timestamp, last_tick_at timestamp, tick_count bigint, avg_price double"
PRICED_STATS = f"message_id bigint, timestamp timestamp, symbol string, price double, stats {STATS_ENTRIES}"
UNSCORED_STATS = (
    "message_id bigint, symbol string, window_end timestamp, entry_count int"
)
