"""DuckDB SQL equivalents of the log jobs, using their default parameters."""

from cohortspark.plans.shared_sql import integer_sql, number


def _cells(record: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)
    )"""


def search_ids_sql(list_name: str) -> str:
    """Build a subquery that selects the distinct, non-empty IDs in a search list."""
    return f"""(
        SELECT DISTINCT target_id FROM search_ids
        WHERE list_name = '{list_name}' AND target_id <> ''
    )"""


_NOT_BLANK = r"'[^\s\pZ\x0b\x85]'"

HEADERS = f"""(
    SELECT *, {_cells("ltrim(header_line, chr(65279))")} AS header,
        list_filter(
            range(1, len(header) + 1),
            lambda i: lower(header[i]) IN ('#event_name', '$part_event', 'event_name', 'a_typ')
        ) AS named,
        if(len(named) > 0, named, [2]) AS event_places
    FROM log_files
)"""

RECORDS = f"""(
    SELECT *, {_cells("record_text")} AS cells,
        list_filter(list_select(cells, event_places), lambda c: regexp_matches(c, {_NOT_BLANK}))
            AS event_cells,
        coalesce(event_cells[1], 'Unknown') AS event_name
    FROM log_records JOIN {HEADERS} USING (file_id) WHERE record_text <> ''
)"""

CELLS = f"""
SELECT record_id, (place - 1)::INT AS column_no, file_id,
    coalesce(header[place], 'Column_' || (place - 1)) AS column_name, event_name, cell
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM {RECORDS})
WHERE cell <> ''
"""


def search_hits_sql(list_name: str) -> str:
    """Build a subquery with one row per (cell, ID) pair where the cell contains a listed ID."""
    return f"(SELECT * FROM ({CELLS}) JOIN {search_ids_sql(list_name)} ON contains(cell, target_id))"


EVENT_COUNTS = f"SELECT file_path, event_name, count(*) AS record_count FROM {RECORDS} GROUP BY ALL"

SCAN_SUMMARY = f"""
SELECT file_path, len(header)::INT AS header_columns,
    list_aggregate(list_select(header, event_places), 'string_agg', '|') AS event_columns,
    count(*) FILTER (record_text <> '') AS record_count,
    count(*) FILTER (record_text = '') AS blank_lines,
    count(*) FILTER (record_text <> '' AND width < len(header)) AS short_records,
    count(*) FILTER (width > len(header)) AS long_records
FROM {HEADERS}
LEFT JOIN (SELECT *, len({_cells("record_text")}) AS width FROM log_records) USING (file_id)
GROUP BY ALL
"""

COLUMN_TYPES = f"""
WITH slots AS (
    SELECT file_path, place, column_name, record_id, nullif(trim(cells[place], ' '), '') AS cell
    FROM (
        SELECT file_id, file_path, unnest(header) AS column_name,
            generate_subscripts(header, 1) AS place
        FROM {HEADERS}
    ) LEFT JOIN (SELECT file_id, record_id, cells FROM {RECORDS}) USING (file_id)
)
SELECT file_path, (place - 1)::INT AS column_no, column_name,
    CASE count(cell) WHEN 0 THEN 'empty'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN count({integer_sql("cell")}) THEN 'integer'
        WHEN count({number("cell")}) THEN 'float' ELSE 'text' END AS inferred_type,
    count(cell) AS filled_cells, count(record_id) - count(cell) AS missing_cells
FROM slots GROUP BY ALL
"""

MATCHING_RECORDS = f"""
SELECT target_id, record_id, file_path, count(*)::INT AS matched_cells,
    min(column_no) AS first_column_no, record_text
FROM {search_hits_sql("ticket")} JOIN log_records USING (record_id, file_id) JOIN log_files USING (file_id)
GROUP BY ALL
"""

WATCHLIST_TOTALS = f"""
SELECT target_id, count(record_id) AS hits, count(DISTINCT record_id) AS record_count,
    count(DISTINCT file_id) AS file_count
FROM {search_ids_sql("watchlist")} LEFT JOIN {search_hits_sql("watchlist")} USING (target_id) GROUP BY ALL
"""

EVENT_LOG_HITS = f"""
WITH cells AS (
    SELECT if(regexp_matches(event_name, {_NOT_BLANK}), event_name, 'Unknown') AS event,
        unnest(['#user_id', '#event_name', '$part_date', 'peer_id', 'props']) AS column_name,
        unnest([user_id::VARCHAR, event_name, part_date::VARCHAR, peer_id::VARCHAR, props]) AS cell
    FROM game_events
),
hits AS (SELECT * FROM cells JOIN {search_ids_sql("ticket")} ON contains(cell, target_id))
SELECT target_id, event AS event_name, column_name, count(cell) AS hits
FROM {search_ids_sql("ticket")} LEFT JOIN hits USING (target_id) GROUP BY ALL
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE links AS (
    SELECT user_id, peer_id FROM game_events UNION SELECT peer_id, user_id FROM game_events
),
reached (user_id, hops, seed_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM links WHERE user_id::VARCHAR IN {search_ids_sql("ticket")}
    UNION ALL
    SELECT peer_id, min(hops) + 1, min(seed_id) FROM reached JOIN links USING (user_id)
    WHERE peer_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY peer_id
)
SELECT * FROM reached
"""

TYPED_VALUES = f"""
WITH typed AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, column_name ORDER BY column_no) AS copy_no
    FROM ({COLUMN_TYPES})
),
converted AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY record_id) AS row_no
    FROM {RECORDS} WHERE len(cells) <= len(header)
),
slots AS (
    SELECT *, if(trim(cells[column_no + 1], ' ') <> '', cells[column_no + 1], NULL) AS cell,
        list_filter(
            list_transform(range(1, len(header) + 1), lambda n: column_name || '.' || n),
            lambda option: NOT list_contains(header, option)
        ) AS free_names
    FROM converted JOIN typed USING (file_path)
)
SELECT file_path, row_no, column_no,
    if(copy_no = 1, column_name, free_names[copy_no - 1]) AS column_name, inferred_type,
    if(inferred_type = 'boolean', lower(trim(cell, ' ')) = 'true', NULL) AS boolean_value,
    if(inferred_type = 'integer', {integer_sql("cell")}, NULL) AS integer_value,
    if(inferred_type = 'float', {number("cell")}, NULL) AS float_value,
    if(inferred_type = 'text', cell, NULL) AS text_value
FROM slots
"""
