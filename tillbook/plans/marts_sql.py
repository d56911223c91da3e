"""DuckDB SQL queries for sales enrichment and the data marts."""

from tillbook.plans.shared_sql import MARTS_CTE, SALES_CTE

JOIN_CUSTOMER = """
SELECT customer_id, store_id, sales_date, sales_person_id, total_cost,
       first_name, last_name, address, pincode, phone_number
FROM sales_history JOIN dim_customer USING (customer_id)
"""

JOIN_STORE = """
SELECT store_id, customer_id, sales_date, sales_person_id, total_cost,
       address AS store_address, store_manager_name
FROM sales_history JOIN dim_store ON id = store_id
"""

JOIN_SALES_TEAM = """
SELECT sales_person_id, customer_id, store_id, sales_date, total_cost,
       manager_id, is_manager, joining_date,
       first_name AS sales_person_first_name, last_name AS sales_person_last_name,
       address AS sales_person_address, pincode AS sales_person_pincode
FROM sales_history JOIN dim_sales_team ON id = sales_person_id
"""

ENRICH_SALES = """
SELECT customer_id, store_id, sales_date, sales_person_id, total_cost,
       c.first_name, c.last_name, c.address, c.pincode, c.phone_number,
       s.address AS store_address, s.store_manager_name,
       t.manager_id, t.is_manager, t.joining_date,
       t.first_name AS sales_person_first_name, t.last_name AS sales_person_last_name,
       t.address AS sales_person_address, t.pincode AS sales_person_pincode
FROM sales_history
JOIN dim_customer c USING (customer_id)
JOIN dim_store s ON s.id = store_id
JOIN dim_sales_team t ON t.id = sales_person_id
"""

ENRICH_PRODUCT = """
SELECT customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, id AS product_id, current_price::DECIMAL(18,2) AS list_price,
       sales_date > expiry_date AS sold_after_expiry
FROM sales_history
LEFT JOIN (FROM dim_product QUALIFY id = max(id) OVER (PARTITION BY name)) ON name = product_name
"""

CUSTOMER_MONTH_WINDOW = f"""
WITH {SALES_CTE}
SELECT customer_id, store_id, sales_date, total_cost, sales_month AS sales_date_month,
       (sum(total_cost) OVER (PARTITION BY customer_id, month))::DECIMAL(28,2) AS month_total
FROM sales
"""

CUSTOMER_MONTHLY_MART = f"WITH {MARTS_CTE} SELECT * FROM customer_mart"

DISTINCT_MART_ROWS = CUSTOMER_MONTHLY_MART

SALES_TEAM_MONTHLY_MART = f"WITH {MARTS_CTE} SELECT * FROM sales_team_mart"

INCENTIVE_RESTATEMENT = f"""
WITH {MARTS_CTE},
totals AS (
    SELECT store_id, sales_person_id, sales_month, sum(total_cost)::DECIMAL(28,2) AS whole,
           (sum(total_cost) FILTER (loaded_at AT TIME ZONE 'UTC'
               < date_trunc('month', sales_date) + INTERVAL '1 month 2 days'))::DECIMAL(28,2)
               AS at_close
    FROM matched WHERE sales_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, sales_person_id, sales_month,
       if(at_close = max(at_close) OVER contest, round(at_close * 0.01, 2), 0)::DECIMAL(28,2)
           AS paid_incentive,
       if(whole = max(whole) OVER contest, round(whole * 0.01, 2), 0)::DECIMAL(28,2)
           AS final_incentive,
       (final_incentive - paid_incentive)::DECIMAL(28,2) AS adjustment
FROM totals
WINDOW contest AS (PARTITION BY store_id, sales_month)
QUALIFY adjustment <> 0
"""

REFRESH_CUSTOMER_MART = f"""
WITH {MARTS_CTE}
SELECT customer_id, first_name || ' ' || last_name AS full_name, address, phone_number,
       sales_month AS sales_date_month, sum(total_cost)::DECIMAL(28,2) AS total_sales,
       CASE WHEN max(loaded_at) < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'kept'
            WHEN min(loaded_at) < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS change
FROM matched JOIN dim_customer USING (customer_id)
GROUP BY ALL
"""

REFRESH_SALES_TEAM_MART = SALES_TEAM_MONTHLY_MART

PUBLISH_PARTITIONED_MART = f"""
WITH {MARTS_CTE}
SELECT sales_month, store_id, sales_person_id, full_name, total_sales,
       if(EXISTS (FROM matched m
                  WHERE m.store_id = t.store_id AND m.sales_month IS NOT DISTINCT FROM t.sales_month
                    AND loaded_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'), 2, 1) AS publication
FROM seller_totals t
"""

PUBLISH_MART_SNAPSHOTS = f"""
WITH {MARTS_CTE},
versions AS (
    SELECT 1719792000000 AS snapshot_ms, * FROM matched
    WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00.750+00'
    UNION ALL
    SELECT 1740787200000, * FROM matched
)
SELECT snapshot_ms, customer_id, first_name || ' ' || last_name AS full_name, address,
       phone_number, sales_month AS sales_date_month, sum(total_cost)::DECIMAL(28,2) AS total_sales
FROM versions JOIN dim_customer USING (customer_id)
GROUP BY ALL
"""

DATABASE_MART_APPEND = f"""
WITH {MARTS_CTE}
SELECT * REPLACE ((sales_date_month || '-01')::DATE AS sales_date_month),
       if(length(full_name) > 100 OR length(address) > 200 OR length(phone_number) > 20
          OR abs(total_sales) >= 100000000, 'rejected', 'stored') AS outcome
FROM customer_mart
"""
