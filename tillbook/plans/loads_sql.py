"""DuckDB SQL queries that reproduce the results of the load jobs."""

from tillbook.plans.shared_sql import (
    CHECKED_FILES_CTE,
    DELIVERED_SALES_CTE,
    FILE_STATES_CTE,
    INBOX_CTE,
    REQUIRED_COLUMNS_SQL,
    build_marts_cte,
    parse_money_sql,
    parse_date_sql,
    parse_integer_sql,
)

FILE_MANIFEST = f"""
WITH {INBOX_CTE}
SELECT path, string_split(path, '/')[-1] AS file_name, size_bytes, ends_with(path, '.csv') AS is_csv
FROM inbox
"""

CSV_HEADERS = f"""
WITH {CHECKED_FILES_CTE}
SELECT path, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
FROM checked WHERE verdict <> 'not_csv'
"""

QUARANTINE_FILES = f"""
WITH {CHECKED_FILES_CTE}
SELECT path, size_bytes, verdict AS reason,
       if(verdict = 'not_csv', NULL, coalesce(array_to_string(missing, '|'), '')) AS missing_columns
FROM checked WHERE verdict <> 'accepted'
"""

INGEST_SALES = f"WITH {DELIVERED_SALES_CTE} SELECT * FROM delivered"

INGEST_JSON_SALES = f"""
WITH {INBOX_CTE},
objects AS (
    SELECT path, TRY_CAST(line AS JSON) AS doc
    FROM (SELECT path, unnest(lines) AS line FROM inbox WHERE ends_with(path, '.json'))
),
typed AS (
    SELECT {parse_integer_sql("(doc -> 'customer_id')::VARCHAR")} AS customer_id,
           {parse_integer_sql("(doc -> 'store_id')::VARCHAR")} AS store_id,
           if(json_type(doc, 'product_name') = 'VARCHAR', doc ->> 'product_name', NULL)
               AS product_name,
           {parse_date_sql("(doc ->> 'sales_date')")} AS sales_date,
           {parse_integer_sql("(doc -> 'sales_person_id')::VARCHAR")} AS sales_person_id,
           {parse_money_sql("(doc -> 'price')::VARCHAR")} AS price,
           {parse_integer_sql("(doc -> 'quantity')::VARCHAR", "INTEGER")} AS quantity,
           {parse_money_sql("(doc -> 'total_cost')::VARCHAR")} AS total_cost,
           list_sort(list_filter(json_keys(doc), lambda k: NOT list_contains({REQUIRED_COLUMNS_SQL}, k)))
               AS others,
           doc, path
    FROM objects
    WHERE json_type(doc) = 'OBJECT' AND list_has_all(json_keys(doc), {REQUIRED_COLUMNS_SQL})
)
SELECT * EXCLUDE (others, doc, path),
       if(len(others) > 0, coalesce(array_to_string(list_transform(others, lambda k:
           if(json_type(doc, k) = 'VARCHAR', nullif(doc ->> k, ''), NULL)), ', '), ''), NULL)
           AS additional_column,
       path AS source_file
FROM typed
WHERE list_transform({REQUIRED_COLUMNS_SQL}, lambda k: json_type(doc, k) = 'NULL')
    = [customer_id IS NULL, store_id IS NULL, product_name IS NULL, sales_date IS NULL,
       sales_person_id IS NULL, price IS NULL, quantity IS NULL, total_cost IS NULL]
"""

ARCHIVE_LANDING_FILES = f"""
WITH {CHECKED_FILES_CTE},
moved AS (
    SELECT if(verdict = 'accepted', 'sales_data_processed/', 'sales_data_error/') || path[12:]
               AS path,
           checked.path AS former_path, size_bytes
    FROM checked
)
SELECT * FROM moved
UNION ALL
SELECT path, path, strlen(content)
FROM landing_files
WHERE NOT starts_with(path, 'sales_data/') AND NOT ends_with(path, '/')
  AND path NOT IN (SELECT path FROM moved)
"""

LANDING_TO_MARTS = f"""
WITH {DELIVERED_SALES_CTE}, {build_marts_cte("delivered")}
SELECT 'sales_team' AS mart, store_id, sales_person_id AS person_id, full_name, sales_month,
       total_sales, incentive
FROM sales_team_mart
UNION ALL
SELECT 'customer', NULL, customer_id, full_name, sales_date_month, total_sales, NULL
FROM customer_mart
"""

RESUME_FAILED_RUN = f"""
WITH {DELIVERED_SALES_CTE}, {FILE_STATES_CTE},
pending AS (
    SELECT path FROM checked LEFT JOIN states ON file_location = path
    WHERE verdict = 'accepted' AND status IS DISTINCT FROM 'I'
),
stored AS (
    SELECT source_file, total_cost, true AS loaded_now
    FROM delivered WHERE source_file IN (FROM pending)
    UNION ALL
    SELECT source_file, total_cost, false FROM sales_history WHERE source_file NOT IN (FROM pending)
)
SELECT source_file, count(*) AS sale_rows, sum(total_cost)::DECIMAL(28,2) AS total_sales,
       loaded_now, if(loaded_now, 'I', status) AS status
FROM stored LEFT JOIN states ON file_location = source_file
GROUP BY ALL
"""

LEDGER_COMPLETE = f"""
WITH {INBOX_CTE}, {FILE_STATES_CTE},
marked AS (
    SELECT *, status = 'A' AND file_location IN (SELECT path FROM inbox) AS finishes FROM states
)
SELECT file_location, file_name, created_date,
       if(finishes, TIMESTAMPTZ '2025-02-10 06:30:00+00', updated_date) AS updated_date,
       if(finishes, 'I', status) AS status,
       events + if(finishes, 1, 0) AS events
FROM marked
"""
