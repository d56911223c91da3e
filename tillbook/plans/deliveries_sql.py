"""DuckDB SQL queries for the delivery and ledger reports."""

from tillbook.plans.shared_sql import (
    CHECKED_FILES_CTE,
    DELIVERED_SALES_CTE,
    FILE_STATES_CTE,
    REQUIRED_COLUMNS_SQL,
    parse_date_sql,
    parse_integer_sql,
)

VALIDATE_FILE_HEADERS = f"""
WITH {CHECKED_FILES_CTE}
SELECT path, verdict,
       if(verdict = 'not_csv', NULL, coalesce(array_to_string(missing, '|'), ''))
           AS missing_columns,
       if(verdict = 'not_csv', NULL, coalesce(array_to_string(extra, '|'), '')) AS extra_columns
FROM checked
"""

UNION_SALES_FILES = f"WITH {DELIVERED_SALES_CTE} SELECT * FROM delivered"

QUARANTINE_BAD_ROWS = f"""
WITH {DELIVERED_SALES_CTE}
SELECT path, raw_line, reason FROM parsed WHERE reason IS NOT NULL
"""

BATCH_SUMMARY = f"""
WITH {DELIVERED_SALES_CTE}
SELECT count(*) AS listed_files,
       count(*) FILTER (verdict <> 'not_csv') AS csv_files,
       count(*) FILTER (verdict = 'accepted') AS accepted_files,
       listed_files - accepted_files AS rejected_files,
       (SELECT count(*) FROM delivered) AS valid_lines,
       (SELECT count(reason) FROM parsed) AS invalid_lines,
       CASE 0 WHEN listed_files THEN 'no_files' WHEN csv_files THEN 'no_csv_files'
              WHEN accepted_files THEN 'no_valid_files' ELSE 'ready' END AS outcome
FROM checked
"""

INFER_COLUMN_TYPES = rf"""
WITH {DELIVERED_SALES_CTE},
header_columns AS (
    SELECT path, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
    FROM checked WHERE verdict = 'accepted'
),
cells AS (
    SELECT path, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS cell
    FROM split WHERE len(fields) = len(names)
)
SELECT path, position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'empty'
           WHEN count({parse_integer_sql("cell")}) THEN 'integer'
           WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
           WHEN count({parse_date_sql("cell")}) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(cell) AS filled_values
FROM header_columns LEFT JOIN (FROM cells WHERE cell <> '') USING (path, position)
GROUP BY path, position, column_name
"""

HEADER_LAYOUT_DRIFT = f"""
WITH {CHECKED_FILES_CTE}
SELECT coalesce(array_to_string(names, '|'), '') AS layout, count(*) AS files,
       count(*) FILTER (verdict = 'accepted') AS valid_files,
       sum(len(lines[2:]))::BIGINT AS data_lines,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM checked WHERE verdict <> 'not_csv'
GROUP BY ALL
"""

EXTRA_COLUMN_VALUES = f"""
WITH {DELIVERED_SALES_CTE}
SELECT column_name, nullif(cell, '') AS value, count(*) AS sale_rows,
       count(DISTINCT path) AS files, sum(total_cost)::DECIMAL(28,2) AS total_sales
FROM (SELECT path, total_cost, unnest(names) AS column_name, unnest(fields) AS cell
      FROM parsed WHERE reason IS NULL)
WHERE NOT list_contains({REQUIRED_COLUMNS_SQL}, column_name)
GROUP BY ALL
"""

DUPLICATE_FILE_DELIVERIES = """
SELECT path,
       first(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path,
       count(*) OVER (PARTITION BY content) AS copies, strlen(content) AS size_bytes
FROM landing_files
WHERE NOT ends_with(path, '/') AND content <> ''
QUALIFY path <> original_path
"""

LOAD_COMPLETENESS = f"""
WITH {DELIVERED_SALES_CTE},
both_sides AS (
    SELECT source_file, coalesce(total_cost, 0) AS amount, true AS in_file FROM delivered
    UNION ALL
    SELECT source_file, coalesce(total_cost, 0), false FROM sales_history
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
)
SELECT path, count(*) FILTER (in_file) AS valid_lines,
       sum(if(in_file, amount, 0))::DECIMAL(28,2) AS delivered_total,
       count(*) FILTER (NOT in_file) AS stored_rows,
       sum(if(NOT in_file, amount, 0))::DECIMAL(28,2) AS stored_total,
       CASE WHEN (stored_rows, stored_total) = (valid_lines, delivered_total) THEN 'complete'
            WHEN stored_rows >= valid_lines THEN 'differs'
            WHEN stored_rows > 0 THEN 'partly_stored' ELSE 'not_stored' END AS finding
FROM checked LEFT JOIN both_sides ON source_file = path WHERE verdict = 'accepted' GROUP BY path
"""

PENDING_FILES = f"""
WITH {CHECKED_FILES_CTE}, {FILE_STATES_CTE}
SELECT path, if(id IS NULL, 'new', 'retry') AS reason, size_bytes,
       row_number() OVER (ORDER BY modified_at, path) AS queue_position
FROM checked LEFT JOIN states ON file_location = path
WHERE verdict = 'accepted' AND status IS DISTINCT FROM 'I'
"""

LEDGER_UNFINISHED = f"""
WITH {FILE_STATES_CTE}
SELECT path, string_split(path, '/')[-1] AS file_name, count(*) AS attempts,
       min(created_date) AS first_started, max(created_date) AS last_started
FROM landing_files JOIN file_ledger ON file_location = path
WHERE starts_with(path, 'sales_data/') AND ends_with(path, '.csv') AND status = 'A'
  AND path IN (SELECT file_location FROM states WHERE status = 'A')
GROUP BY path
"""

LEDGER_DAILY_MONITOR = """
WITH logged AS (
    SELECT *, (created_date AT TIME ZONE 'UTC')::DATE AS run_date,
           (floor(epoch(updated_date)) - floor(epoch(created_date)))::BIGINT AS took,
           EXISTS (FROM file_ledger earlier
                   WHERE earlier.file_location = event.file_location AND earlier.id < event.id
                     AND earlier.status = 'A') AS tried_before
    FROM file_ledger event
),
days AS (
    SELECT run_date, count(DISTINCT created_date) AS runs,
           count(*) FILTER (status = 'A') AS registered, count(*) FILTER (status = 'I') AS finished,
           count(*) - registered - finished AS other_events,
           count(*) FILTER (status = 'A' AND tried_before) AS retries,
           list(took ORDER BY took) FILTER (status = 'I' AND took >= 0) AS times
    FROM logged GROUP BY run_date
)
SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS median_seconds,
       times[(19 * len(times) + 19) // 20] AS p95_seconds, times[-1] AS max_seconds
FROM days
"""

LEDGER_FACT_RECONCILIATION = f"""
WITH {FILE_STATES_CTE},
stored AS (
    SELECT source_file, count(*) AS n, count(DISTINCT loaded_at) AS times
    FROM sales_history GROUP BY ALL
)
SELECT coalesce(file_location, source_file) AS path, status, coalesce(n, 0) AS stored_rows,
       coalesce(times, 0) AS loads,
       CASE WHEN id IS NULL THEN 'not_in_ledger' WHEN status IS DISTINCT FROM 'I' THEN 'unfinished'
            WHEN n IS NULL THEN 'no_rows' WHEN times > 1 THEN 'loaded_again' ELSE 'ok'
       END AS finding
FROM states FULL JOIN stored ON file_location = source_file
"""
