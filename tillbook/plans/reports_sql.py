"""DuckDB SQL for the store, product and seller reports."""

from tillbook.plans.shared_sql import SALES_CTE, ascii_lower_sql

PERIOD_OVER_PERIOD = f"""
WITH {SALES_CTE},
members AS (
    SELECT unnest(['product', 'store', 'sales_person']) AS level,
           unnest([product_name, store_id::VARCHAR, sales_person_id::VARCHAR]) AS member,
           month, sales_month, total_cost
    FROM sales WHERE sales_date IS NOT NULL
),
totals AS (
    SELECT * EXCLUDE (total_cost), sum(total_cost)::DECIMAL(28,2) AS total
    FROM members GROUP BY ALL
)
SELECT t.level, t.member, t.sales_month, t.total AS total_sales, p.total AS previous_total,
       (t.total - p.total)::DECIMAL(28,2) AS change, t.total / nullif(p.total, 0) AS ratio
FROM totals t
LEFT JOIN totals p ON p.level = t.level AND p.member IS NOT DISTINCT FROM t.member
                  AND p.month + INTERVAL 1 MONTH = t.month
"""

SAME_STORE_YEAR_OVER_YEAR = f"""
WITH {SALES_CTE},
totals AS (
    SELECT store_id, month, sales_month, (month - INTERVAL 1 YEAR)::DATE AS prior_month,
           sum(amount)::DECIMAL(28,2) AS total_sales
    FROM sales WHERE sales_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT t.store_id, t.sales_month, t.total_sales,
           (sum(o.total_sales) FILTER (year(o.month) = year(t.month) AND o.month <= t.month))
               ::DECIMAL(28,2) AS year_to_date,
           max(o.total_sales) FILTER (o.month = t.prior_month) AS prior_total,
           (sum(o.total_sales) FILTER (year(o.month) = year(t.prior_month)
                                       AND o.month <= t.prior_month))
               ::DECIMAL(28,2) AS prior_year_to_date,
           coalesce(store_opening_date <= t.prior_month, false) AS comparable
    FROM totals t JOIN totals o USING (store_id) JOIN dim_store ON id = t.store_id
    GROUP BY ALL
)
SELECT *, if(comparable AND prior_total > 0, (total_sales - prior_total) / prior_total, NULL)
              AS growth
FROM compared
"""

SALES_CUBE = f"""
WITH {SALES_CTE}
SELECT grouping(store_id, product_name, sales_month)::INTEGER AS level, store_id, product_name,
       sales_month, count(*) AS sale_rows, sum(quantity)::BIGINT AS units,
       sum(total_cost)::DECIMAL(28,2) AS total_sales, count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY CUBE (store_id, product_name, sales_month)
HAVING count(*) > 0
"""

STORE_ROLLING_SALES = f"""
WITH {SALES_CTE},
reach AS (
    SELECT store_id, sales_date, customer_id, amount, unnest(range(28))::INTEGER AS age
    FROM sales WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
)
SELECT store_id, sales_date + age AS sales_date,
       (sum(amount) FILTER (age = 0))::DECIMAL(28,2) AS day_total,
       (sum(amount) FILTER (age < 7))::DECIMAL(28,2) AS total_7d,
       sum(amount)::DECIMAL(28,2) AS total_28d, count(DISTINCT customer_id) AS customers_28d
FROM reach GROUP BY 1, 2 HAVING min(age) = 0
"""

PAYMENT_MODE_MIX = f"""
WITH {SALES_CTE},
modes AS (
    SELECT *, list_filter(
        list_transform(string_split(additional_column, ','),
                       lambda piece: {ascii_lower_sql("trim(piece, ' ')")}),
        lambda piece: piece IN ('cash', 'card', 'wallet', 'voucher', 'upi'))[1] AS named
    FROM sales
)
SELECT store_id, sales_month,
       if(additional_column IS NULL, 'not_sent', coalesce(named, 'unknown')) AS payment_mode,
       count(*) AS sale_rows, sum(total_cost)::DECIMAL(28,2) AS total_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id, sales_month) AS row_share
FROM modes GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_STORE = f"""
WITH {SALES_CTE},
totals AS (
    SELECT store_id, sales_month, product_name, sum(amount)::DECIMAL(28,2) AS total_sales,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM sales WHERE store_id IS NOT NULL AND product_name IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sales_month,
       (row_number() OVER (store_month ORDER BY total_sales DESC, product_name))::INTEGER
           AS position,
       product_name, total_sales, units,
       total_sales / nullif(sum(total_sales) OVER store_month, 0) AS share
FROM totals
WINDOW store_month AS (PARTITION BY store_id, sales_month)
QUALIFY position <= 5
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES_CTE},
totals AS (
    SELECT store_id, product_name, sum(amount)::DECIMAL(28,2) AS total_sales
    FROM sales WHERE store_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL HAVING total_sales > 0
),
running AS (
    SELECT *, sum(total_sales) OVER (store ORDER BY total_sales DESC, product_name) AS so_far,
           sum(total_sales) OVER store AS whole
    FROM totals WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id, product_name, total_sales, so_far / whole AS cumulative_share,
       CASE WHEN (so_far - total_sales) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - total_sales) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running
"""


def _modal_periods_sql(key_col: str, value_col: str) -> str:
    return f"""
WITH days AS (
    SELECT {key_col}, sales_date, {value_col}
    FROM sales_history
    WHERE {key_col} IS NOT NULL AND sales_date IS NOT NULL AND {value_col} IS NOT NULL
    GROUP BY {key_col}, sales_date, {value_col}
    QUALIFY row_number() OVER (
        PARTITION BY {key_col}, sales_date ORDER BY count(*) DESC, {value_col} DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY {key_col} ORDER BY sales_date)
            - row_number() OVER (PARTITION BY {key_col}, {value_col} ORDER BY sales_date) AS run
    FROM days
)
SELECT {key_col}, min(sales_date) AS valid_from,
       lead(min(sales_date)) OVER (PARTITION BY {key_col} ORDER BY min(sales_date)) AS valid_until,
       {value_col}, count(*) AS selling_days
FROM runs GROUP BY {key_col}, {value_col}, run
"""


PRODUCT_PRICE_PERIODS = _modal_periods_sql("product_name", "price")

SELLER_STORE_PERIODS = _modal_periods_sql("sales_person_id", "store_id")

PRICE_ELASTICITY = """
SELECT product_name, count(*) AS sale_rows, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept,
       pow(corr(ln(quantity), ln(price)), 2) AS r_squared
FROM sales_history
WHERE product_name IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY product_name
HAVING count(*) >= 30 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
"""

_BASKET_ITEMS = """
items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sales_date) AS basket,
           product_name AS product
    FROM sales_history
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sales_date IS NOT NULL
      AND product_name IS NOT NULL AND quantity > 0
),
everything AS (SELECT count(DISTINCT basket) FROM items)"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_BASKET_ITEMS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
       count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
       count(*) * (FROM everything) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n
HAVING count(*) >= 5
"""

_GROWN_SETS = ",".join(f"""
    sets_{size} AS MATERIALIZED (
        SELECT basket, list_append(s.names, product) AS names
        FROM sets_{size - 1} s JOIN items USING (basket)
        WHERE product > s.names[-1]
        QUALIFY count(*) OVER (PARTITION BY s.names, product) * 200
            >= greatest((FROM everything), 400)
    )""" for size in (2, 3, 4))

FREQUENT_PRODUCT_SETS = f"""
WITH {_BASKET_ITEMS}, sets_1 AS (SELECT basket, [product] AS names FROM items), {_GROWN_SETS}
SELECT names[1] AS product_1, names[2] AS product_2, names[3] AS product_3, names[4] AS product_4,
       len(names)::INTEGER AS set_size, count(*) AS baskets, count(*) / (FROM everything) AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4)
GROUP BY names
"""

SELLER_DISCOUNTS = f"""
WITH {SALES_CTE},
listed AS (
    SELECT sales.*,
           if(sales_date < (updated_date AT TIME ZONE 'UTC')::DATE, old_price, current_price)
               ::DECIMAL(27,2) AS list_price
    FROM sales
    JOIN (FROM dim_product QUALIFY id = max(id) OVER (PARTITION BY name)) ON name = product_name
)
SELECT sales_person_id, sales_month, count(*) AS sale_rows,
       count(*) FILTER (price < list_price) AS discounted_rows,
       sum(list_price * quantity)::DECIMAL(28,2) AS list_value,
       sum(greatest(list_price - price, 0) * quantity)::DECIMAL(28,2) AS discount,
       discount / nullif(list_value, 0) AS discount_rate
FROM listed
WHERE list_price IS NOT NULL AND sales_date IS NOT NULL AND sales_person_id IS NOT NULL
  AND price IS NOT NULL AND quantity > 0
GROUP BY sales_person_id, sales_month
"""

SELLER_SCORECARD = f"""
WITH {SALES_CTE}
SELECT sales_person_id, sales_month, sum(amount)::DECIMAL(28,2) AS total_sales,
       sum(if(quantity < 0, amount, 0))::DECIMAL(28,2) AS returned_sales,
       count(DISTINCT sales_date) AS active_days, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (sales_date = first_day) AS new_customers,
       rank() OVER (PARTITION BY sales_month ORDER BY sum(amount) DESC) AS chain_rank
FROM (SELECT *, min(sales_date) OVER (PARTITION BY customer_id) AS first_day FROM sales)
WHERE sales_date IS NOT NULL AND sales_person_id IN (SELECT id FROM dim_sales_team)
GROUP BY sales_person_id, sales_month
"""

MANAGER_SALES_ROLLUP = f"""
WITH RECURSIVE {SALES_CTE},
teams (person_id, member) AS (
    SELECT id, id FROM dim_sales_team
    UNION
    SELECT person_id, id FROM teams JOIN dim_sales_team ON manager_id = member
)
SELECT person_id, sales_month, team_size,
       sum(if(member = person_id, amount, 0))::DECIMAL(28,2) AS own_sales,
       sum(amount)::DECIMAL(28,2) AS team_sales
FROM (SELECT *, count(*) OVER (PARTITION BY person_id) AS team_size FROM teams)
JOIN sales ON sales_person_id = member
GROUP BY ALL
"""
