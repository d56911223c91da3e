"""DuckDB SQL for data quality checks and repairs on stored sales."""

from tillbook import schemas
from tillbook.plans.shared_sql import SALES_CTE, ascii_lower_sql

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (
           ORDER BY loaded_at DESC, source_file, {", ".join(schemas.SALE_SCHEMA.names)}
       ))::INTEGER AS position, *
FROM sales_history
QUALIFY position <= 20
"""

REMOVE_RELOADED_ROWS = """
SELECT * FROM sales_history QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
"""

LATE_ARRIVAL_REPORT = f"""
WITH {SALES_CTE}
SELECT store_id,
       CASE WHEN waited IS NULL THEN 'undated' WHEN waited < 0 THEN 'future'
            WHEN waited <= 2 THEN '0-2' WHEN waited <= 7 THEN '3-7' WHEN waited <= 30 THEN '8-30'
            ELSE 'over_30' END AS lag_band,
       count(*) AS sale_rows, max(waited)::INTEGER AS max_lag_days,
       sum(amount)::DECIMAL(28,2) AS total_sales,
       sum(if(date_trunc('month', loaded_utc) > month, amount, 0))::DECIMAL(28,2) AS after_month_end
FROM (SELECT *, loaded_utc::DATE - sales_date AS waited FROM sales)
GROUP BY ALL
"""

MISSING_STORE_DAYS = """
WITH expected AS (
    SELECT id AS store_id,
           unnest(generate_series(greatest(store_opening_date, DATE '2023-01-01'),
                                  DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS sales_date
    FROM dim_store
),
absent AS (
    SELECT *, sales_date - (row_number() OVER (PARTITION BY store_id ORDER BY sales_date))::INTEGER
                  AS stretch
    FROM expected ANTI JOIN sales_history USING (store_id, sales_date)
)
SELECT store_id, min(sales_date) AS first_day, max(sales_date) AS last_day,
       count(*)::INTEGER AS missing_days
FROM absent GROUP BY store_id, stretch
"""

UNMATCHED_SALES = """
WITH orphans AS (
    SELECT 'customer' AS dimension, customer_id AS missing_key, sales_date, total_cost
    FROM sales_history ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'store', store_id, sales_date, total_cost
    FROM sales_history ANTI JOIN dim_store ON id = store_id
    UNION ALL
    SELECT 'sales_team', sales_person_id, sales_date, total_cost
    FROM sales_history ANTI JOIN dim_sales_team ON id = sales_person_id
)
SELECT dimension, missing_key, count(*) AS sale_rows, sum(total_cost)::DECIMAL(28,2) AS total_sales,
       min(sales_date) AS first_sale, max(sales_date) AS last_sale
FROM orphans GROUP BY ALL
"""

MART_RECONCILIATION = f"""
WITH {SALES_CTE},
fates AS (
    SELECT sales_month, amount,
           CASE WHEN c.customer_id IS NULL THEN 1 WHEN s.id IS NULL THEN 2 WHEN t.id IS NULL THEN 3
                ELSE 0 END AS fate
    FROM sales
    LEFT JOIN dim_customer c ON c.customer_id = sales.customer_id
    LEFT JOIN dim_store s ON s.id = store_id
    LEFT JOIN dim_sales_team t ON t.id = sales_person_id
)
SELECT sales_month, count(*) AS stored_rows, count(*) FILTER (fate = 0) AS mart_rows,
       sum(amount)::DECIMAL(28,2) AS stored_total,
       sum(if(fate = 0, amount, 0))::DECIMAL(28,2) AS mart_total,
       sum(if(fate = 1, amount, 0))::DECIMAL(28,2) AS lost_to_customer,
       sum(if(fate = 2, amount, 0))::DECIMAL(28,2) AS lost_to_store,
       sum(if(fate = 3, amount, 0))::DECIMAL(28,2) AS lost_to_seller
FROM fates GROUP BY ALL
"""

SALES_RULE_AUDIT = f"""
WITH {SALES_CTE}
SELECT source_file, count(*) AS sale_rows,
       count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in schemas.DELIVERED_SALE_SCHEMA.names)})
           AS incomplete_rows,
       count(*) FILTER (total_cost <> price::DECIMAL(28,2) * quantity) AS wrong_totals,
       count(*) FILTER (price <= 0 OR quantity <= 0) AS non_positive,
       count(*) FILTER (sales_date > loaded_utc::DATE) AS future_dates,
       count(*) FILTER (sales_date < customer_joining_date OR sales_date < store_opening_date
                        OR sales_date < joining_date) AS too_early,
       count(*) - count(DISTINCT ({", ".join(schemas.SALE_SCHEMA.names)})) AS repeated_rows
FROM sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_store s ON s.id = store_id
LEFT JOIN dim_sales_team t ON t.id = sales_person_id
GROUP BY source_file
"""

UNBACKED_RETURNS = """
WITH refunds AS (
    SELECT customer_id, product_name, sales_date, -sum(quantity)::BIGINT AS returned_units
    FROM sales_history WHERE quantity < 0 GROUP BY ALL
)
SELECT r.*, -sum(quantity)::BIGINT AS excess_units,
       max(s.sales_date) FILTER (quantity > 0) AS last_purchase
FROM refunds r
JOIN sales_history s ON s.customer_id = r.customer_id AND s.product_name = r.product_name
                    AND s.sales_date <= r.sales_date
GROUP BY ALL HAVING excess_units > 0
"""


def _normalise_name_sql(name: str) -> str:
    return ascii_lower_sql(rf"trim(regexp_replace({name}, '[ \t]+', ' ', 'g'), ' ')")


PRODUCT_NAME_REPAIRS = f"""
WITH unlisted AS (
    SELECT product_name, count(*) AS sale_rows, sum(total_cost)::DECIMAL(28,2) AS total_sales
    FROM sales_history ANTI JOIN dim_product ON name = product_name
    WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT unlisted.*, id AS product_id, name AS catalogue_name
FROM unlisted LEFT JOIN dim_product ON {_normalise_name_sql("name")} = {_normalise_name_sql("product_name")}
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY id DESC) = 1
"""

SALES_COLUMN_PROFILE = f"WITH {SALES_CTE}" + "UNION ALL".join(f"""
    SELECT load_month, '{name}' AS column_name, sum(n)::BIGINT AS row_count,
           sum(if({name} IS NULL, n, 0))::BIGINT AS null_count, count({name}) AS distinct_count,
           max(if({name} IS NULL, 0, n)) AS top_count
    FROM (SELECT strftime(loaded_utc, '%Y-%m') AS load_month, {name}, count(*) AS n
          FROM sales GROUP BY ALL)
    GROUP BY load_month
    """ for name in schemas.SALE_SCHEMA.names)

STORE_DAY_ANOMALIES = f"""
WITH {SALES_CTE},
days AS (
    SELECT store_id, sales_date, dayofweek(sales_date) AS weekday,
           sum(amount)::DECIMAL(28,2) AS day_total
    FROM sales WHERE store_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT store_id, weekday, list_sort(list(day_total))[(count(*) + 1) // 2] AS usual_total
    FROM days GROUP BY ALL HAVING count(*) >= 8
),
spread AS (
    SELECT store_id, weekday, usual_total,
           list_sort(list(abs(day_total - usual_total)))[(count(*) + 1) // 2]::DECIMAL(28,2)
               AS usual_deviation
    FROM days JOIN usual USING (store_id, weekday) GROUP BY ALL
)
SELECT store_id, sales_date, day_total, usual_total, usual_deviation,
       if(day_total > usual_total, 'high', 'low') AS direction
FROM days JOIN spread USING (store_id, weekday)
WHERE abs(day_total - usual_total) > 6 * usual_deviation
"""
