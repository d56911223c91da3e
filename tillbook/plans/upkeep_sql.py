"""DuckDB SQL for the expected results of database jobs, releases, backfills and rollbacks."""

from tillbook.plans.shared_sql import (
    DELIVERED_SALES_CTE,
    FILE_STATES_CTE,
    MARTS_CTE,
    build_marts_cte,
)


def _union_marts_sql(sales_condition: str) -> str:
    """Return a subquery that unions both marts of the filtered sales, with source row counts."""
    return f"""(
WITH chosen AS (FROM sales_history WHERE {sales_condition}), {build_marts_cte("chosen")},
totals AS (
    SELECT 'customer' AS mart, NULL::BIGINT AS store_id, customer_id AS person_id, sales_month,
           sum(total_cost)::DECIMAL(28,2) AS total, count(*) AS n
    FROM matched GROUP BY customer_id, sales_month
    UNION ALL
    SELECT 'sales_team', store_id, sales_person_id, sales_month,
           sum(total_cost)::DECIMAL(28,2), count(*)
    FROM matched GROUP BY store_id, sales_person_id, sales_month
)
SELECT *, concat_ws('/', mart, store_id, person_id, sales_month) AS row_key,
       CASE WHEN mart = 'customer' THEN NULL
            WHEN total = max(total) OVER (PARTITION BY store_id, sales_month)
            THEN round(total * 0.01, 2) ELSE 0 END::DECIMAL(28,2) AS incentive
FROM totals)"""


_OF_EARLY_CUSTOMERS = """customer_id IN (
    SELECT customer_id FROM dim_customer WHERE customer_joining_date < DATE '2024-12-01')"""
_OF_SOUND_FILES = """source_file NOT IN (
    SELECT source_file FROM sales_history
    WHERE strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') = '2024-11')"""

DATABASE_BACKED_LOAD = f"""
WITH {DELIVERED_SALES_CTE}, {FILE_STATES_CTE}, {build_marts_cte("delivered")},
valid_files AS (
    SELECT path, status IS DISTINCT FROM 'I' AS loaded_now
    FROM checked LEFT JOIN states ON file_location = path WHERE verdict = 'accepted'
)
SELECT path, loaded_now,
       (SELECT count(*) FROM delivered WHERE source_file = f.path AND loaded_now) AS sale_rows,
       (SELECT count(*) FROM matched WHERE source_file = f.path AND loaded_now) AS enriched_rows,
       coalesce((SELECT sum(total_cost) FROM matched WHERE source_file = f.path AND loaded_now), 0)
           ::DECIMAL(28,2) AS enriched_total,
       'I' AS status,
       (SELECT count(*) FROM file_ledger WHERE file_location = f.path) + if(loaded_now, 2, 0)
           AS ledger_rows
FROM valid_files f
"""

DATABASE_SALES_TEAM_MART = f"""
WITH {MARTS_CTE}
SELECT *, if(try_cast(store_id AS INTEGER) IS NULL OR try_cast(sales_person_id AS INTEGER) IS NULL
             OR length(full_name) > 255 OR abs(total_sales) >= 100000000,
             'rejected', 'stored') AS outcome
FROM sales_team_mart
"""

PUBLISH_MART_RELEASE = f"""
WITH {MARTS_CTE},
released AS (
    SELECT unnest(['sales_data_mart', 'sales_partition_data']) AS dataset, sales_month, store_id,
           total_sales, incentive
    FROM sales_team_mart
    UNION ALL
    SELECT 'customer_data_mart', sales_date_month, NULL, total_sales, NULL FROM customer_mart
)
SELECT 1740787200000 AS snapshot_ms, dataset, sales_month, store_id, count(*) AS mart_rows,
       sum(total_sales)::DECIMAL(28,2) AS total_sales, sum(incentive)::DECIMAL(28,2) AS incentive
FROM released GROUP BY dataset, sales_month, store_id
"""

LATE_CUSTOMER_BACKFILL = f"""
SELECT later.mart, later.store_id, later.person_id, later.sales_month, later.total AS total_sales,
       later.n - coalesce(earlier.n, 0) AS released_rows, later.incentive,
       if(later.mart = 'customer', NULL, coalesce(earlier.incentive, 0))::DECIMAL(28,2)
           AS former_incentive
FROM {_union_marts_sql("true")} later
LEFT JOIN {_union_marts_sql(_OF_EARLY_CUSTOMERS)} earlier USING (row_key)
"""

ROLL_BACK_FILES = f"""
SELECT earlier.mart, earlier.store_id, earlier.person_id, earlier.sales_month,
       if(later.n IS NULL, 'deleted', 'updated') AS change,
       earlier.total AS old_total, later.total AS new_total,
       earlier.incentive AS old_incentive, later.incentive AS new_incentive
FROM {_union_marts_sql("true")} earlier LEFT JOIN {_union_marts_sql(_OF_SOUND_FILES)} later USING (row_key)
WHERE later.n IS NULL OR earlier.total IS DISTINCT FROM later.total
   OR earlier.incentive IS DISTINCT FROM later.incentive
"""
