"""DuckDB SQL queries for the customer reports."""

from tillbook.plans.shared_sql import SALES_CTE, ascii_lower_sql

CUSTOMER_SEGMENTS = f"""
WITH {SALES_CTE}
SELECT customer_id, (DATE '2024-12-31' - max(sales_date))::INTEGER AS recency_days,
       count(*) AS sale_rows, sum(amount)::DECIMAL(28,2) AS total_sales,
       1 + (recency_days <= 30)::INTEGER + (recency_days <= 90)::INTEGER AS recency_score,
       1 + (sale_rows >= 40)::INTEGER + (sale_rows >= 10)::INTEGER AS frequency_score,
       1 + (total_sales >= 8000)::INTEGER + (total_sales >= 2000)::INTEGER AS spend_score,
       concat(recency_score, frequency_score, spend_score) AS segment
FROM sales WHERE customer_id IS NOT NULL AND sales_date <= DATE '2024-12-31'
GROUP BY customer_id
"""

SEGMENT_MIGRATION = f"""
WITH {SALES_CTE},
quarters AS (
    SELECT customer_id, date_trunc('quarter', sales_date)::DATE AS starts, sum(amount) AS spend,
           CASE WHEN spend >= 5000 THEN 'high' WHEN spend >= 1000 THEN 'middle' ELSE 'low' END
               AS tier
    FROM sales WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(q.starts, p.starts + INTERVAL 3 MONTH)::DATE AS quarter_start,
       coalesce(p.tier, 'none') AS from_tier, coalesce(q.tier, 'none') AS to_tier,
       count(*) AS customers,
       sum(coalesce(q.spend, 0) - coalesce(p.spend, 0))::DECIMAL(28,2) AS spend_change
FROM quarters q
FULL JOIN quarters p ON p.customer_id = q.customer_id AND p.starts + INTERVAL 3 MONTH = q.starts
WHERE quarter_start IN (SELECT starts FROM quarters)
GROUP BY ALL
"""

CUSTOMER_VALUE_RANKING = f"""
WITH {SALES_CTE},
totals AS (
    SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total_sales
    FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS position,
       (10 * (position - 1) // count(*) OVER () + 1)::INTEGER AS decile,
       (sum(total_sales) OVER ranked)::DECIMAL(28,2) AS cumulative_sales,
       cumulative_sales / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM totals WINDOW ranked AS (ORDER BY total_sales DESC, customer_id)
"""


def _favourite_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM sales s WHERE s.customer_id = c.customer_id AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


CUSTOMER_PROFILE = f"""
WITH {SALES_CTE},
habits AS (
    SELECT customer_id, first_name || ' ' || last_name AS full_name, min(sales_date) AS first_sale,
           max(sales_date) AS last_sale, count(DISTINCT sales_date) AS visit_days,
           count(DISTINCT product_name) AS products,
           coalesce(sum(total_cost), 0)::DECIMAL(28,2) AS total_sales
    FROM dim_customer LEFT JOIN sales USING (customer_id) GROUP BY ALL
)
SELECT *, {_favourite_sql("store_id")} AS favourite_store,
       {_favourite_sql("product_name")} AS favourite_product,
       {_favourite_sql("sales_person_id")} AS favourite_seller
FROM habits c
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {SALES_CTE},
members AS (
    SELECT *, strftime(customer_joining_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT cohort_month, date_diff('month', customer_joining_date, sales_date)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount)::DECIMAL(28,2) AS total_sales
FROM members JOIN sales USING (customer_id)
WHERE month_offset >= 0
GROUP BY 1, 2, 3
"""

CUSTOMER_LIFECYCLE_MONTHLY = f"""
WITH {SALES_CTE},
active AS (
    SELECT DISTINCT store_id, customer_id, month,
           min(month) OVER (PARTITION BY store_id, customer_id) AS since
    FROM sales WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND month IS NOT NULL
),
carried AS (
    SELECT store_id, customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active
    FROM active
)
SELECT store_id, strftime(month, '%Y-%m') AS sales_month,
       count(*) FILTER (since = month) AS new_customers,
       count(*) FILTER (since < month AND was_active) AS retained_customers,
       count(*) FILTER (since < month AND was_active IS NULL) AS returning_customers,
       count(*) FILTER (since IS NULL) AS lapsed_customers
FROM active FULL JOIN carried USING (store_id, customer_id, month)
GROUP BY ALL
"""

CUSTOMER_PURCHASE_GAPS = """
WITH visits AS (
    SELECT customer_id, sales_date,
           sales_date - lag(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date) AS gap
    FROM sales_history WHERE customer_id IS NOT NULL AND sales_date <= DATE '2024-12-31'
    GROUP BY customer_id, sales_date
)
SELECT customer_id, count(*) AS visit_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INTEGER AS max_gap,
       (DATE '2024-12-31' - max(sales_date))::INTEGER AS days_since_last,
       days_since_last > 2 * median_gap AS overdue
FROM visits GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_HOUSEHOLDS = f"""
WITH RECURSIVE
accounts AS (
    SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
           list_transform([last_name, address, pincode],
               lambda part: {ascii_lower_sql("nullif(trim(part, ' '), '')")}) AS home
    FROM dim_customer
),
links AS MATERIALIZED (
    SELECT a.customer_id AS a, b.customer_id AS b FROM accounts a JOIN accounts b USING (digits)
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (home)
    WHERE list_count(home) = 3
),
kin (customer_id, relative_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, b FROM kin JOIN links ON a = relative_id
),
spend AS (SELECT customer_id AS relative_id, sum(total_cost) AS spent FROM sales_history GROUP BY 1)
SELECT customer_id, min(relative_id) AS household_id, count(*) AS household_size,
       coalesce(sum(spent), 0)::DECIMAL(28,2) AS household_sales
FROM kin LEFT JOIN spend USING (relative_id)
GROUP BY customer_id
"""
