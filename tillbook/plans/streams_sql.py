"""DuckDB batch queries for the expected final output of the streaming jobs."""

from tillbook.plans.shared_sql import DELIVERED_SALES_CTE, MARTS_CTE, SALES_CTE

STREAM_INGEST = f"WITH {DELIVERED_SALES_CTE} SELECT * FROM delivered"

STREAM_CUSTOMER_MART = f"WITH {MARTS_CTE} SELECT * FROM customer_mart"

STREAM_INCENTIVE_LEADERS = f"""
WITH {MARTS_CTE}
SELECT store_id, sales_month, sales_person_id, total_sales, incentive
FROM sales_team_mart
WHERE sales_month IS NOT NULL
QUALIFY total_sales = max(total_sales) OVER (PARTITION BY store_id, sales_month)
"""

STREAM_STORE_DAILY_SALES = """
SELECT store_id, sales_date, count(*) AS sale_rows, count(DISTINCT source_file) AS files,
       sum(quantity)::BIGINT AS units, sum(total_cost)::DECIMAL(28,2) AS total_sales
FROM (FROM sales_history QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file))
GROUP BY ALL
"""

STREAM_CUSTOMER_SPELLS = f"""
WITH {SALES_CTE},
visits AS (
    SELECT customer_id, sales_date, count(*) AS n, sum(amount) AS spent,
           sales_date - lag(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date) AS gap
    FROM sales WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY customer_id, sales_date
),
numbered AS (
    SELECT *, sum(if(gap > 30, 1, 0)) OVER (PARTITION BY customer_id ORDER BY sales_date) AS spell
    FROM visits
)
SELECT customer_id, min(sales_date) AS first_day, max(sales_date) AS last_day,
       sum(n)::BIGINT AS sale_rows, sum(spent)::DECIMAL(28,2) AS total_sales
FROM numbered GROUP BY customer_id, spell
"""

STREAM_OVERDUE_FILES = """
SELECT a.file_location, a.created_date, min(i.updated_date) AS finished_at,
       if(finished_at IS NULL, 'never_finished', 'slow') AS alert
FROM file_ledger a
LEFT JOIN file_ledger i ON i.file_location = a.file_location AND i.created_date = a.created_date
                       AND i.status = 'I' AND i.updated_date >= i.created_date
WHERE a.status = 'A' AND a.file_location IS NOT NULL AND a.created_date IS NOT NULL
GROUP BY a.file_location, a.created_date
HAVING finished_at IS NULL OR epoch_us(finished_at) - epoch_us(a.created_date) > 3600000000
"""
