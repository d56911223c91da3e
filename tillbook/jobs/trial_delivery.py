"""Generate one day of synthetic sales in three CSV layouts to test the load job."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.functions.draws import RowRandom
from tillbook.functions.paths import INBOX_PREFIX, is_csv
from tillbook.jobs.ingest import check_files
from tillbook.operators.csv_lines import is_valid, parse_text
from tillbook.operators.generate import MAX_QUANTITY, SalesGenerator
from tillbook.operators.headers import is_accepted
from tillbook.operators.joins import broadcast_if_small
from tillbook.runtime import materialize, run_concurrently
from tillbook.sources.bucket import Bucket
from tillbook.sources.files import FolderTable

PAYMENT_MODES = ("cash", "UPI")
_REQUIRED_COLUMNS = schemas.DELIVERED_SALE_SCHEMA.names
LAYOUTS = {
    "plain": _REQUIRED_COLUMNS,
    "extra_column": [*_REQUIRED_COLUMNS, "payment_mode"],
    "missing_column": [
        *(name for name in _REQUIRED_COLUMNS if name != "store_id"),
        "payment_mode",
    ],
}
DEFAULT_LINE_COUNTS = {"plain": 400_000, "extra_column": 1_000, "missing_column": 200}


def deliver(
    bucket: Bucket,
    dimensions: Dimensions,
    products: DataFrame,
    sales_date: date,
    line_counts: Mapping[str, int] = DEFAULT_LINE_COUNTS,
    seed: int = 0,
) -> None:
    """Write the given number of lines per layout to the inbox, under ``<sales_date>/<layout>/``."""
    has_single_line_name = F.col("name").rlike(r"\A[^\r\n]++\z")
    generator = SalesGenerator(dimensions, products.filter(has_single_line_name))

    def write_layout(layout: str) -> None:
        layout_seed = seed * len(LAYOUTS) + list(LAYOUTS).index(layout)
        payment_mode = RowRandom(layout_seed, "row_id").choice(
            "payment_mode", PAYMENT_MODES
        )
        sales = generator.generate(
            line_counts[layout], sales_date, sales_date, layout_seed
        )
        output_df = sales.withColumn("payment_mode", payment_mode).select(
            *LAYOUTS[layout]
        )
        folder = f"{bucket.location}/{INBOX_PREFIX}{sales_date}/{layout}"
        FolderTable(bucket.spark, folder, output_df.schema, "csv").write(output_df)

    run_concurrently(
        bucket.spark, *[partial(write_layout, layout) for layout in line_counts]
    )


def verify_delivery(
    bucket: Bucket, dimensions: Dimensions, products: DataFrame, sales_date: date
) -> DataFrame:
    """Read a day's generated files as the load job would and summarize row validation per layout."""
    csv_files = bucket.list_files(f"{INBOX_PREFIX}{sales_date}/").filter(is_csv())
    checked_files = materialize(check_files(bucket, csv_files), "checked-files").select(
        "path",
        "size_bytes",
        "columns",
        "text_offset",
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("layout"),
        F.array_join("columns", ",").alias("header"),
        is_accepted().alias("accepted"),
    )
    lines = parse_text(bucket.read_text(checked_files, F.col("text_offset")))

    product_prices = (
        products.select("name", "current_price")
        .toDF("product_name", "price")
        .distinct()
    )
    dimension_keys = {
        key: dimensions.keys(key)
        for key in ("customer_id", "store_id", "sales_person_id")
    }
    for name, lookup_df in {**dimension_keys, "offer": product_prices}.items():
        flagged_df = lookup_df.withColumn(f"known_{name}", F.lit(True))
        lines = lines.join(broadcast_if_small(flagged_df), lookup_df.columns, "left")
    additional_col = F.col("additional_column")
    is_consistent = (
        is_valid()
        & F.col("known_customer_id")
        & (F.col("known_store_id") | ~F.array_contains("columns", "store_id"))
        & F.col("known_sales_person_id")
        & F.col("known_offer")
        & (F.col("sales_date") == sales_date)
        & F.col("quantity").between(1, MAX_QUANTITY)
        & (F.col("total_cost") == F.col("price") * F.col("quantity"))
        & (additional_col.isNull() | additional_col.isin(*PAYMENT_MODES))
    )
    return lines.groupBy("layout", "header").agg(
        F.count("*").alias("data_lines"),
        F.min("sales_date").alias("sales_date"),
        F.count_if(is_consistent).alias("consistent_lines"),
        F.bool_and("accepted").alias("accepted"),
    )
