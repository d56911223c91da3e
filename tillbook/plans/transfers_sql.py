"""DuckDB SQL for the expected round-trip results of table copies and exports."""

from tillbook import schemas
from tillbook.sources.dataset import DIMENSION_SCHEMAS

LOAD_DIMENSIONS = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count,
           max(length({field.name if field.dataType == schemas.STRING else "NULL"}))::INTEGER
               AS max_length
    FROM {table}
    """ for table, schema in DIMENSION_SCHEMAS.items() for field in schema)

EXPORT_SALES_FORMATS = """
SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS format, store_id, count(*) AS sale_rows,
       sum(quantity)::BIGINT AS units, sum(total_cost)::DECIMAL(28,2) AS total_sales,
       max(sales_date) AS last_sale,
       sum(length(concat(product_name, additional_column)))::BIGINT AS text_length,
       count(*) FILTER (additional_column IS NULL) AS null_extras,
       count(*) FILTER (additional_column = '') AS empty_extras
FROM sales_history
GROUP BY store_id
"""

DATABASE_TABLE_SCAN = "SELECT * FROM dim_customer"
