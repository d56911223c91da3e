"""Common table expressions shared by the DuckDB queries."""

import string

REQUIRED_COLUMNS_SQL = """
['customer_id', 'store_id', 'product_name', 'sales_date', 'sales_person_id', 'price', 'quantity',
 'total_cost']
"""


def _split_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                       THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def parse_money_sql(expr: str) -> str:
    """Return SQL that parses a string as a decimal amount, yielding null if it is invalid."""
    pattern = r"-?[0-9]+(\.[0-9]+)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS DECIMAL(18,2)), NULL)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string as an ISO date, yielding null if it is invalid."""
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"if({format_check}, TRY_CAST({expr} AS DATE), NULL)"


def ascii_lower_sql(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in a string."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _raw_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _invalid_field_case_sql(name: str) -> str:
    return f"WHEN {name} IS NULL AND {_raw_field_sql(name)} IS NOT NULL THEN '{name}'"


INBOX_CTE = r"""
inbox AS (
    SELECT path, modified_at, strlen(content) AS size_bytes,
           list_filter(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                       lambda line: regexp_matches(line, '[^ \t]')) AS lines
    FROM landing_files
    WHERE starts_with(path, 'sales_data/') AND NOT ends_with(path, '/')
)"""

CHECKED_FILES_CTE = f"""{INBOX_CTE},
headed AS (SELECT *, coalesce({_split_fields_sql("lines[1]")}, []) AS names FROM inbox),
checked AS (
    SELECT *,
           list_filter({REQUIRED_COLUMNS_SQL}, lambda n: NOT list_contains(names, n)) AS missing,
           list_filter(names, lambda n: NOT list_contains({REQUIRED_COLUMNS_SQL}, n)) AS extra,
           CASE WHEN NOT ends_with(path, '.csv') THEN 'not_csv'
                WHEN NOT list_has_all(names, {REQUIRED_COLUMNS_SQL}) THEN 'missing_columns'
                WHEN list_unique(list_transform(names, lambda n: lower(n))) < len(names)
                    THEN 'repeated_columns'
                ELSE 'accepted' END AS verdict
    FROM headed
)"""

DELIVERED_SALES_CTE = f"""{CHECKED_FILES_CTE},
split AS (
    SELECT *, {_split_fields_sql("raw_line")} AS fields
    FROM (SELECT path, names, unnest(lines[2:]) AS raw_line FROM checked WHERE verdict = 'accepted')
),
typed AS (
    SELECT *,
           {parse_integer_sql(_raw_field_sql("customer_id"))} AS customer_id,
           {parse_integer_sql(_raw_field_sql("store_id"))} AS store_id,
           {_raw_field_sql("product_name")} AS product_name,
           {parse_date_sql(_raw_field_sql("sales_date"))} AS sales_date,
           {parse_integer_sql(_raw_field_sql("sales_person_id"))} AS sales_person_id,
           {parse_money_sql(_raw_field_sql("price"))} AS price,
           {parse_integer_sql(_raw_field_sql("quantity"), "INTEGER")} AS quantity,
           {parse_money_sql(_raw_field_sql("total_cost"))} AS total_cost,
           list_filter(
               fields, lambda f, i: f <> '' AND NOT list_contains({REQUIRED_COLUMNS_SQL}, names[i])
           ) AS extras
    FROM split
),
parsed AS (
    SELECT *,
           CASE WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                {_invalid_field_case_sql("customer_id")} {_invalid_field_case_sql("store_id")} {_invalid_field_case_sql("sales_date")}
                {_invalid_field_case_sql("sales_person_id")} {_invalid_field_case_sql("price")} {_invalid_field_case_sql("quantity")}
                {_invalid_field_case_sql("total_cost")}
           END AS reason
    FROM typed
),
delivered AS (
    SELECT customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
           total_cost,
           if(len(names) > 8, coalesce(array_to_string(extras, ', '), ''), NULL)
               AS additional_column,
           path AS source_file
    FROM parsed WHERE reason IS NULL
)"""

FILE_STATES_CTE = """
states AS (
    SELECT *, count(*) OVER (PARTITION BY file_location) AS events
    FROM file_ledger
    WHERE file_location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_location ORDER BY id DESC) = 1
)"""

SALES_CTE = """
sales AS (
    SELECT *,
           strftime(sales_date, '%Y-%m') AS sales_month,
           date_trunc('month', sales_date)::DATE AS month,
           loaded_at AT TIME ZONE 'UTC' AS loaded_utc,
           coalesce(total_cost, 0) AS amount
    FROM sales_history
)"""


def build_marts_cte(sales_table: str) -> str:
    """Return CTEs for both marts of ``sales_table`` and their ``matched`` input rows."""
    return f"""
matched AS (
    SELECT *, strftime(sales_date, '%Y-%m') AS sales_month
    FROM {sales_table}
    WHERE customer_id IN (SELECT customer_id FROM dim_customer)
      AND store_id IN (SELECT id FROM dim_store)
      AND sales_person_id IN (SELECT id FROM dim_sales_team)
),
customer_mart AS (
    SELECT customer_id, first_name || ' ' || last_name AS full_name, address, phone_number,
           sales_month AS sales_date_month, sum(total_cost)::DECIMAL(28,2) AS total_sales
    FROM matched JOIN dim_customer USING (customer_id)
    GROUP BY ALL
),
seller_totals AS (
    SELECT store_id, sales_person_id, first_name || ' ' || last_name AS full_name, sales_month,
           sum(total_cost)::DECIMAL(28,2) AS total_sales
    FROM matched JOIN dim_sales_team ON id = sales_person_id
    GROUP BY ALL
),
sales_team_mart AS (
    SELECT *,
           if(total_sales = max(total_sales) OVER (PARTITION BY store_id, sales_month),
              round(total_sales * 0.01, 2), 0)::DECIMAL(28,2) AS incentive
    FROM seller_totals
)"""


MARTS_CTE = build_marts_cte("sales_history")
