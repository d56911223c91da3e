"""Reports on delivered files. ``checked_files`` has one row per file, including its full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import compute_once, make_struct
from tillbook.functions.delimited import (
    DECIMAL_PATTERN,
    is_blank,
    split_blocks,
    split_lines,
    strict_cast,
)
from tillbook.functions.money import coalesce_zero, total
from tillbook.functions.paths import is_file
from tillbook.operators.csv_lines import is_valid, parse_text, split_text
from tillbook.operators.headers import delivery_outcome, file_counts, is_accepted
from tillbook.operators.joins import join_lookup
from tillbook.runtime import is_underpartitioned, materialize, get_task_slots

BLOCK_CHARACTERS = 128 * 1024
LARGE_FILE_BYTES = 4 * 1024 * 1024


def split_text_blocks(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Split ``text`` into blocks indexed by ``block``, so large files are processed in parallel.

    An underpartitioned input is fully repartitioned. Otherwise it is scanned twice to avoid a full
    shuffle: small files stay in their partitions, and only the blocks of large files are shuffled.
    """
    blocks = F.posexplode(split_blocks(F.col("text"), BLOCK_CHARACTERS)).alias(
        "block", "text"
    )
    if is_underpartitioned(files):
        return files.select(*keep_columns, blocks).repartition(
            get_task_slots(files.sparkSession)
        )
    is_large = F.zeroifnull("size_bytes") > LARGE_FILE_BYTES
    small_files = files.filter(~is_large).select(
        *keep_columns, F.lit(0).alias("block"), "text"
    )
    return small_files.unionByName(
        files.filter(is_large).select(*keep_columns, blocks).hint("rebalance")
    )


def get_accepted_text_blocks(checked_files: DataFrame) -> DataFrame:
    """Return the text blocks of accepted files, each with its file's path and columns."""
    return split_text_blocks(
        checked_files.filter(is_accepted()), "path", "columns"
    ).drop("block")


def summarise_delivery(checked_files: DataFrame) -> DataFrame:
    """Return one row with file and line counts by outcome, and whether the run can proceed."""
    lines = parse_text(get_accepted_text_blocks(checked_files)).select(
        is_valid().alias("valid")
    )
    return (
        checked_files.select("verdict")
        .unionByName(lines, allowMissingColumns=True)
        .agg(
            *file_counts(),
            F.count_if("valid").alias("valid_lines"),
            F.count_if(~F.col("valid")).alias("invalid_lines"),
        )
        .withColumn("outcome", delivery_outcome())
    )


def summarise_header_layouts(checked_files: DataFrame) -> DataFrame:
    """Return file and line counts and first and last seen times for each CSV header layout."""
    data_lines = F.size(
        F.filter(split_lines(F.col("text")), lambda line: ~is_blank(line))
    )
    csv_files = checked_files.filter(F.col("verdict") != "not_csv")
    is_first_block = F.col("block") == 0
    return (
        split_text_blocks(csv_files, "columns", "verdict", "modified_at")
        .groupBy(F.array_join("columns", "|").alias("layout"))
        .agg(
            F.count_if(is_first_block).alias("files"),
            F.count_if(is_first_block & is_accepted()).alias("valid_files"),
            F.sum(data_lines).alias("data_lines"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def infer_file_column_types(checked_files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each accepted file.

    Every line whose field count matches the header is included, even if it is invalid.
    """
    accepted_files = checked_files.filter(is_accepted())
    values = (
        split_text(get_accepted_text_blocks(checked_files))
        .filter(F.size("fields") == F.size("columns"))
        .select("path", F.posexplode("fields").alias("at", "value"))
        .filter(F.col("value") != "")
    )
    value_type = F.col("kind")
    type_counts = (
        compute_once(values, kind=_infer_narrowest_type(F.col("value")))
        .groupBy("path", "at")
        .agg(
            F.count("*").alias("filled"),
            *[
                F.count_if(value_type == name).alias(name)
                for name in ("integer", "decimal", "date")
            ],
        )
    )
    non_empty_count = F.coalesce("filled", F.lit(0))
    inferred_type = (
        F.when(non_empty_count == 0, "empty")
        .when(non_empty_count == F.col("integer"), "integer")
        .when(non_empty_count == F.col("integer") + F.col("decimal"), "decimal")
        .when(non_empty_count == F.col("date"), "date")
        .otherwise("string")
    )
    columns = accepted_files.select(
        "path", F.posexplode("columns").alias("at", "column_name")
    )
    return columns.join(type_counts, ["path", "at"], "left").select(
        "path",
        (F.col("at") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        non_empty_count.alias("filled_values"),
    )


def summarise_extra_columns(checked_files: DataFrame) -> DataFrame:
    """Aggregate sales by extra column name and value, which merging those columns would lose."""
    lines = parse_text(
        get_accepted_text_blocks(checked_files.filter(F.size("extra") > 0))
    ).filter(is_valid())
    per_file = (
        lines.withColumn("at", F.explode("extra_positions"))
        .groupBy(
            "path",
            F.get("columns", "at").alias("column_name"),
            strict_cast(F.get("fields", "at"), schemas.STRING).alias("value"),
        )
        .agg(F.count("*").alias("sale_rows"), total().alias("total_sales"))
    )
    return per_file.groupBy("column_name", "value").agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.count("*").alias("files"),
        total("total_sales").alias("total_sales"),
    )


def load_completeness(checked_files: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile each accepted file's valid lines with the rows of its latest load.

    The ledger cannot detect partial loads, so this checks against the source file. Every accepted
    file gets a row. A file with no valid lines is complete if no rows are stored for it.
    """
    delivered = (
        parse_text(get_accepted_text_blocks(checked_files))
        .filter(is_valid())
        .groupBy("path")
        .agg(make_struct(rows=F.count("*"), amount=total()).alias("file"))
    )
    stored = (
        sales.groupBy(F.col("source_file").alias("path"), "loaded_at")
        .agg(make_struct(rows=F.count("*"), amount=total()).alias("load"))
        .groupBy("path")
        .agg(F.max_by("load", "loaded_at").alias("load"))
    )
    valid_lines = F.zeroifnull("file.rows")
    delivered_total = coalesce_zero("file.amount")
    stored_rows = F.zeroifnull("load.rows")
    stored_total = coalesce_zero("load.amount")
    load_status = (
        F.when(
            (stored_rows == valid_lines) & (stored_total == delivered_total), "complete"
        )
        .when(stored_rows >= valid_lines, "differs")
        .when(stored_rows > 0, "partly_stored")
        .otherwise("not_stored")
    )
    return (
        checked_files.filter(is_accepted())
        .select("path")
        .join(delivered, "path", "left")
        .join(stored, "path", "left")
        .select(
            "path",
            valid_lines.alias("valid_lines"),
            delivered_total.alias("delivered_total"),
            stored_rows.alias("stored_rows"),
            stored_total.alias("stored_total"),
            load_status.alias("finding"),
        )
    )


def find_duplicate_files(objects: DataFrame) -> DataFrame:
    """Find files that are byte-identical to an earlier file anywhere in a bucket snapshot.

    Contents are read once and compared by SHA-256; only the digests are shuffled.
    """
    content = F.col("content")
    digests = materialize(
        objects.filter(is_file() & (content != "")).select(
            "path",
            "modified_at",
            F.octet_length(content).cast("long").alias("size_bytes"),
            F.sha2(content, 256).alias("digest"),
        ),
        "digests",
    )
    earliest_file = F.min(
        make_struct(modified_at=F.col("modified_at"), path=F.col("path"))
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(earliest_file["path"].alias("original_path"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        join_lookup(digests, duplicate_digests, ["digest"], salt_by=["path"])
        .filter(F.col("path") != F.col("original_path"))
        .select("path", "original_path", "copies", "size_bytes")
    )


def _infer_narrowest_type(value: Column) -> Column:
    return (
        F.when(strict_cast(value, schemas.LONG).isNotNull(), "integer")
        .when(value.rlike(DECIMAL_PATTERN), "decimal")
        .when(strict_cast(value, schemas.DATE).isNotNull(), "date")
        .otherwise("string")
    )
