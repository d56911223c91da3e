"""Data profiling: latest rows, column statistics and control totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import month_label, month_start, utc_date
from tillbook.functions.money import total


def get_latest_rows(sales: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the most recently loaded sales, numbered in a deterministic order.

    A first pass reads only ``loaded_at`` to find a cutoff, so the scan of all columns can skip
    nearly all files.
    """
    load_times = sales.select("loaded_at").orderBy(F.desc("loaded_at")).limit(num_rows)
    (cutoff,) = load_times.agg(F.unix_micros(F.min("loaded_at"))).first()
    recent = sales.filter(
        F.col("loaded_at") >= F.timestamp_micros(F.lit(cutoff).cast("long"))
    )
    tie_breakers = ["source_file", *schemas.SALE_SCHEMA.names]
    order = [F.desc("loaded_at"), *[F.asc_nulls_last(name) for name in tie_breakers]]
    latest = recent.orderBy(*order).limit(num_rows)
    return latest.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute exact statistics for each of ``columns`` per ``group_by`` group in a single scan.

    Returns ``row_count``, ``null_count``, ``distinct_count``, ``top_count`` (occurrences of the
    most frequent value) and, for string columns, ``max_length``.
    """

    def cast_to_string(name: str) -> Column:
        # Use epoch microseconds: distinct timestamps can share a local time when DST ends.
        is_timestamp = df.schema[name].dataType == schemas.TIMESTAMP
        return (
            (F.unix_micros(name) if is_timestamp else F.col(name))
            .cast("string")
            .alias(name)
        )

    frequencies = (
        df.select(*group_by, *map(cast_to_string, columns))
        .unpivot(list(group_by), list(columns), "column_name", "value")
        .groupBy(*group_by, "column_name", "value")
        .count()
    )
    count = F.col("count")
    is_null = F.col("value").isNull()
    string_columns = [
        name for name in columns if df.schema[name].dataType == schemas.STRING
    ]
    length = F.when(F.col("column_name").isin(string_columns), F.char_length("value"))
    return frequencies.groupBy(*group_by, "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(count)).alias("top_count"),
        F.max(length).alias("max_length"),
    )


def profile_by_load_month(sales: DataFrame) -> DataFrame:
    """Profile nulls, cardinality and skew of each sales column by load month to reveal drift."""
    by_month = sales.withColumn("load_month", month_start(utc_date("loaded_at")))
    profile = profile_columns(by_month, schemas.SALE_SCHEMA.names, ["load_month"])
    return profile.withColumn("load_month", month_label("load_month")).drop(
        "max_length"
    )


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, even if the table is empty."""
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.lit(df.columns)).alias("column_name"),
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        columns_df.join(profile_columns(df, df.columns, []), "column_name", "left")
        .fillna(0, count_columns)
        .select("table_name", "column_name", *count_columns, "max_length")
    )


def compute_control_totals(sales: DataFrame) -> DataFrame:
    """Compute per-store control totals to detect lost or altered data in a copy of the sales."""
    extras = F.col("additional_column")
    return sales.groupBy("store_id").agg(
        F.count("*").alias("sale_rows"),
        F.sum("quantity").alias("units"),
        total().alias("total_sales"),
        F.max("sales_date").alias("last_sale"),
        F.sum(F.char_length(F.concat_ws("", "product_name", extras))).alias(
            "text_length"
        ),
        F.count_if(extras.isNull()).alias("null_extras"),
        F.count_if(extras == "").alias("empty_extras"),
    )
