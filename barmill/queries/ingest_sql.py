"""DuckDB SQL reference implementations of :mod:`barmill.queries.ingest` over the input tables."""

from barmill.schemas import BAR_COLUMNS, MEASURES, SERIES_COLUMNS

BAR = ", ".join(BAR_COLUMNS)
SERIES = ", ".join(SERIES_COLUMNS)
LISTED = "(SELECT DISTINCT ticker FROM ticker_universe WHERE ticker IS NOT NULL)"

_JSON_NUMBERS = ", ".join(
    f"CASE WHEN json_type(element, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN json_extract(element, '$.{name}')::DOUBLE END AS {name}"
    for name in SERIES_COLUMNS
)
_FIELD_TEXTS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in SERIES_COLUMNS
)

CLASSIFIED_RESPONSES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM quote_responses
), shaped AS (
    SELECT *, json_extract(document, '$.results[0].historicalDataPrice[*]') AS history,
           flatten(list_transform(history, lambda element: json_keys(element))) AS keys
    FROM parsed
)
SELECT *, CASE
    WHEN status_code = 401 THEN 'auth'
    WHEN status_code = 429 THEN 'rate_limit'
    WHEN status_code >= 400 THEN 'http_error'
    WHEN status_code IS NULL OR json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_response'
    WHEN coalesce(json_array_length(document, '$.results'), 0) = 0 THEN 'no_results'
    WHEN coalesce(len(history), 0) = 0 THEN 'no_history'
    WHEN len(keys) = 0 THEN 'empty'
    WHEN NOT list_has_any(keys, {list(MEASURES)}) THEN 'no_ohlcv'
    ELSE 'ok' END AS outcome
FROM shaped
"""

CLASSIFY_RESPONSES = f"""
SELECT response_id, ticker, outcome,
       CASE WHEN outcome IN ('auth', 'http_error') THEN left(body, 100) END AS detail
FROM ({CLASSIFIED_RESPONSES})
"""

FETCHED_BARS = f"""
WITH elements AS (
    SELECT response_id, generate_subscripts(history, 1)::INT AS bar_no, fetched_at, ticker,
           unnest(history) AS element
    FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'ok'
), numbers AS (
    SELECT * EXCLUDE (element), {_JSON_NUMBERS} FROM elements
)
SELECT * REPLACE (
    CASE WHEN date = floor(date) AND date BETWEEN 0 AND epoch(TIMESTAMP '9999-12-31 23:59:59')
         THEN timezone('America/Sao_Paulo', to_timestamp(date)) END AS date)
FROM numbers
"""

QUOTE_PAYLOAD_BARS = f"SELECT * EXCLUDE (fetched_at) FROM ({FETCHED_BARS})"

BAR_REVISIONS = f"""
WITH days AS (
    SELECT *, date::DATE AS trade_date FROM ({FETCHED_BARS}) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY response_id, date::DATE ORDER BY date DESC, bar_no DESC) = 1
), pairs AS (
    SELECT response_id, ticker, lag(response_id) OVER fetches AS previous_id,
           greatest(first_day, lag(first_day) OVER fetches) AS first_day
    FROM (SELECT response_id, ticker, fetched_at, min(trade_date) AS first_day
          FROM days GROUP BY ALL)
    WINDOW fetches AS (PARTITION BY ticker ORDER BY fetched_at, response_id)
), compared AS (
    SELECT DISTINCT p.*, d.trade_date
    FROM pairs p JOIN days d
      ON d.ticker = p.ticker AND d.response_id IN (p.response_id, p.previous_id)
    WHERE p.previous_id IS NOT NULL AND d.trade_date >= p.first_day
)
SELECT c.response_id, c.trade_date, c.ticker, c.previous_id,
       CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.close AS old_close, n.close AS new_close
FROM compared c
LEFT JOIN days o ON o.response_id = c.previous_id AND o.trade_date = c.trade_date
LEFT JOIN days n ON n.response_id = c.response_id AND n.trade_date = c.trade_date
WHERE o.date IS NULL OR n.date IS NULL
   OR {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in MEASURES)}
"""

NEWEST_FETCHED_BARS = f"""
SELECT * EXCLUDE (fetched_at) FROM ({FETCHED_BARS}) WHERE ticker IN {LISTED}
QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1
"""

QUOTE_BATCH_INGEST = f"SELECT {BAR} FROM ({NEWEST_FETCHED_BARS})"

WRITTEN_BARS = rf"""
FROM ({NEWEST_FETCHED_BARS})
WHERE NOT regexp_matches(ticker, '[/\x00]') AND strlen(ticker || '.csv') <= 255
"""

FETCH_EOD_JOB = f"""
WITH newest AS (
    SELECT ticker, last(outcome ORDER BY fetched_at, response_id) AS outcome
    FROM ({CLASSIFIED_RESPONSES}) GROUP BY ticker
)
SELECT ticker, coalesce(outcome, 'not_fetched') AS outcome, response_id,
       count(bar_no) AS n_bars, min(date) AS first_date, max(date) AS last_date
FROM {LISTED} LEFT JOIN newest USING (ticker) LEFT JOIN ({WRITTEN_BARS}) USING (ticker)
GROUP BY ALL
"""

REFETCH_QUEUE = f"""
WITH newest AS (
    SELECT * FROM ({CLASSIFIED_RESPONSES})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT ticker, coalesce(outcome, 'not_fetched') AS outcome, fetched_at, attempt,
       CASE WHEN outcome = 'bad_response' THEN if(attempt < 3, 'retry', 'next_run')
            WHEN response_id IS NULL OR status_code = 429 OR status_code >= 500 THEN 'next_run'
            WHEN status_code = 401 THEN 'check_credentials' ELSE 'check_ticker' END AS action,
       CASE WHEN action = 'retry' THEN fetched_at + to_milliseconds(500 * attempt) END AS retry_at
FROM {LISTED} LEFT JOIN newest USING (ticker) WHERE outcome IS DISTINCT FROM 'ok'
"""

TICKER_FILES = """
SELECT *, left(file_name, -4) AS ticker FROM eod_files
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
"""

FILE_LINES = rf"""
WITH split AS (
    SELECT file_name, ticker, list_transform(
        list_filter(regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
                    lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                               THEN replace(field[2:-2], '""', '"') ELSE field END)) AS lines
    FROM ({TICKER_FILES})
), numbered AS (
    SELECT file_name, ticker, list_transform(lines[1], lambda name: lower(name)) AS header,
           generate_subscripts(lines, 1) > 1 AS is_data, unnest(lines) AS fields
    FROM split
)
SELECT *, {_FIELD_TEXTS} FROM numbered
"""

CHECKED_FILES = rf"""
WITH counted AS (
    SELECT file_name, header, count(*) FILTER (is_data) AS n_lines,
           count(*) FILTER (is_data AND (
               len(fields) > len(header)
               OR date < '0001'
               OR date NOT IN (coalesce(strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d'), ''),
                               coalesce(strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %X'), ''))
               OR NOT list_bool_and(list_transform([{", ".join(MEASURES)}], lambda text:
                   regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))))) AS n_bad,
           list_contains(header, 'date') AND list_unique(header) = len(header) AS is_usable
    FROM ({FILE_LINES}) GROUP BY file_name, header
)
SELECT file_name,
       CASE WHEN ticker IS NULL THEN 'ignored' WHEN header IS NULL THEN 'empty'
            WHEN NOT is_usable THEN 'bad_header' WHEN n_bad > 0 THEN 'bad_line'
            ELSE 'ok' END AS status,
       CASE WHEN is_usable THEN n_lines END AS n_lines,
       CASE WHEN is_usable THEN n_bad END AS n_bad, header
FROM eod_files LEFT JOIN ({TICKER_FILES}) USING (file_name) LEFT JOIN counted USING (file_name)
"""

VALIDATE_CSV_FILES = f"SELECT * EXCLUDE (header) FROM ({CHECKED_FILES})"

CSV_HEADER_LAYOUTS = f"""
SELECT array_to_string(header, ',') AS layout, count(*) AS n_files, sum(n_lines)::BIGINT AS n_rows,
       coalesce(array_to_string(list_filter({list(MEASURES)},
           lambda name: name NOT IN header), ','), '') AS missing_columns,
       coalesce(array_to_string(list_filter(header,
           lambda name: name NOT IN {list(SERIES_COLUMNS)}), ','), '') AS extra_columns
FROM ({CHECKED_FILES}) WHERE status = 'ok' GROUP BY header
"""

PANEL_LOAD = f"""
SELECT ticker, try_cast(date AS TIMESTAMP) AS date,
       {", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in MEASURES)}
FROM ({FILE_LINES})
WHERE is_data AND file_name IN (SELECT file_name FROM ({CHECKED_FILES}) WHERE status = 'ok')
ORDER BY 1, 2
"""

CSV_SCAN_STRICT = PANEL_LOAD

PANEL_SUMMARY = f"""
SELECT (SELECT count(*) FROM ({TICKER_FILES})) AS n_files,
       (SELECT count(*) FROM ({CHECKED_FILES}) WHERE status = 'ok') AS n_loaded,
       count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, 7 AS n_columns
FROM ({PANEL_LOAD})
"""

CLEAN_AND_COMBINE = f"SELECT DISTINCT {SERIES}, ticker FROM ({PANEL_LOAD})"

SNAPSHOT_REFRESH = f"""
WITH fetched AS (SELECT {BAR} FROM ({WRITTEN_BARS}))
SELECT *, true AS refreshed FROM fetched
UNION ALL
SELECT *, false FROM ({PANEL_LOAD}) WHERE ticker NOT IN (SELECT ticker FROM fetched)
"""

NIGHTLY_INGEST_RUN = f"SELECT DISTINCT {SERIES}, ticker FROM ({SNAPSHOT_REFRESH})"

UNIVERSE_COVERAGE = f"""
WITH fetches AS (
    SELECT ticker, max(fetched_at) FILTER (outcome = 'ok') AS last_ok_at
    FROM ({CLASSIFIED_RESPONSES}) GROUP BY ticker
), known AS (
    SELECT ticker, coalesce(on_list, false) AS listed, modified_at AS file_modified_at, last_ok_at
    FROM (SELECT ticker, true AS on_list FROM {LISTED})
    FULL JOIN ({TICKER_FILES}) USING (ticker) FULL JOIN fetches USING (ticker)
)
SELECT *, CASE
    WHEN NOT listed THEN 'unlisted'
    WHEN timezone('UTC', last_ok_at)::DATE
         = (SELECT timezone('UTC', max(fetched_at))::DATE FROM quote_responses) THEN 'current'
    WHEN file_modified_at IS NOT NULL OR last_ok_at IS NOT NULL THEN 'stale'
    ELSE 'missing' END AS state
FROM known
"""
