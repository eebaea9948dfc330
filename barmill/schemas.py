"""Column names and declared schemas shared by all jobs."""

MEASURES = ("open", "high", "low", "close", "volume")

# The columns of a per-ticker file, and the sort key of a ticker's series (ascending, nulls last).
SERIES_COLUMNS = ("date", *MEASURES)

# The deduplication key for bars: rows that match on all of these columns are duplicates.
BAR_COLUMNS = ("ticker", *SERIES_COLUMNS)

# The values of the ``split`` column.
SKIP, TRAIN, VALID = "skip", "train", "valid"

# The partition column of stored tables: the first day of a bar's month.
MONTH = "trade_month"

EXCHANGE_TIME_ZONE = "America/Sao_Paulo"

SERIES_SCHEMA = "date timestamp_ntz, open double, high double, low double, close double, volume double"
BARS_SCHEMA = f"ticker string, {SERIES_SCHEMA}"

DAILY_BARS_SCHEMA = f"{BARS_SCHEMA}, landed_at timestamp"
QUOTE_RESPONSES_SCHEMA = (
    "response_id bigint, ticker string, fetched_at timestamp, attempt int, "
    "status_code int, body string"
)
EOD_FILES_SCHEMA = "file_name string, modified_at timestamp, content string"
TICKER_UNIVERSE_SCHEMA = "ticker string"
CORPORATE_ACTIONS_SCHEMA = (
    "action_id bigint, ticker string, effective_date date, split_ratio double, "
    "announced_at timestamp"
)
SAVED_MODELS_SCHEMA = (
    "model_name string, profile string, fold int, base_score double, "
    "trees array<array<struct<feature: string, threshold: double, "
    "left_node: int, right_node: int, leaf_value: double>>>"
)
