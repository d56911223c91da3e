"""Reconstruct the history of a slowly changing attribute (SCD Type 2) from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.frames import filter_not_null


def find_modal_value_periods(
    sales: DataFrame, key_column: str, attribute: str
) -> DataFrame:
    """Return validity periods for the daily mode of ``attribute`` per ``key_column``.

    Ties go to the greatest value. Days without sales do not end a period, so ``valid_until`` is
    the next period's ``valid_from``, or null for the last. Windows run over daily aggregates.
    """
    daily_modes = (
        filter_not_null(sales, key_column, "sales_date", attribute)
        .groupBy(key_column, "sales_date", attribute)
        .count()
        .groupBy(key_column, "sales_date")
        .agg(F.max(F.struct("count", attribute))[attribute].alias(attribute))
    )
    date_window = Window.partitionBy(key_column).orderBy("sales_date")
    periods = (
        daily_modes.withColumn(
            "is_change", F.lag(attribute).over(date_window) != F.col(attribute)
        )
        .withColumn("period", F.count_if("is_change").over(date_window))
        .groupBy(key_column, "period", attribute)
        .agg(
            F.min("sales_date").alias("valid_from"), F.count("*").alias("selling_days")
        )
    )
    valid_until = F.lead("valid_from").over(
        Window.partitionBy(key_column).orderBy("period")
    )
    return periods.select(
        key_column,
        "valid_from",
        valid_until.alias("valid_until"),
        attribute,
        "selling_days",
    )
