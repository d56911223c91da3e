"""Validate input files by path and header, accepting or rejecting each file as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.frames import compute_once
from tillbook.functions.delimited import split_fields
from tillbook.functions.paths import base_name, is_csv, is_normalized_path

ACCEPTED = "accepted"
READY = "ready"


def is_accepted() -> Column:
    """Return a predicate for files that passed validation."""
    return F.col("verdict") == ACCEPTED


def build_manifest(files: DataFrame) -> DataFrame:
    """Return the path, name, size and CSV flag of each listed file."""
    return files.select(
        "path",
        base_name("path").alias("file_name"),
        "size_bytes",
        is_csv().alias("is_csv"),
    )


def check_headers(
    files: DataFrame, required_schema: StructType = schemas.DELIVERED_SALE_SCHEMA
) -> DataFrame:
    """Validate each file's ``path`` and ``header`` without inspecting its data rows.

    Adds the header's ``columns``, the ``missing`` and ``extra`` names, and a ``verdict``:
    ``not_csv``, ``unusable_path``, ``missing_columns``, ``repeated_columns`` or ``accepted``.
    Required names must match exactly, in any order. Duplicate detection is case-insensitive.
    """
    header = F.col("header")
    columns = F.col("columns")
    required_names = required_schema.names
    parsed = compute_once(
        files, columns=F.when(header == "", F.array()).otherwise(split_fields(header))
    )
    missing = F.array_except(F.lit(required_names), columns)
    distinct_count = F.size(
        F.array_distinct(F.transform(columns, lambda name: F.lower(name)))
    )
    verdict = (
        F.when(~is_csv(), "not_csv")
        .when(~is_normalized_path(), "unusable_path")
        .when(F.size(missing) > 0, "missing_columns")
        .when(distinct_count < F.size(columns), "repeated_columns")
        .otherwise(ACCEPTED)
    )
    extra = F.filter(columns, lambda name: ~name.isin(required_names))
    result_columns = {"missing": missing, "extra": extra, "verdict": verdict}
    return parsed.drop("header").withColumns(result_columns)


def build_header_report(checked_files: DataFrame) -> DataFrame:
    """Return each file's verdict and its missing and extra column names, delimited by ``|``."""
    return checked_files.select(
        "path",
        "verdict",
        F.array_join("missing", "|").alias("missing_columns"),
        F.array_join("extra", "|").alias("extra_columns"),
    )


def rejected_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    return checked_files.filter(~is_accepted()).select(
        *schemas.LISTED_FILE_SCHEMA.names,
        F.col("verdict").alias("reason"),
        F.array_join("missing", "|").alias("missing_columns"),
    )


def file_counts() -> list[Column]:
    """Return aggregates that count files by verdict, ignoring non-file rows (null verdict)."""
    return [
        F.count("verdict").alias("listed_files"),
        F.count_if(F.col("verdict") != "not_csv").alias("csv_files"),
        F.count_if(is_accepted()).alias("accepted_files"),
        F.count_if(~is_accepted()).alias("rejected_files"),
    ]


def delivery_outcome() -> Column:
    """Return ``ready`` or the reason the run cannot proceed, based on :func:`file_counts`."""
    return (
        F.when(F.col("listed_files") == 0, "no_files")
        .when(F.col("csv_files") == 0, "no_csv_files")
        .when(F.col("accepted_files") == 0, "no_valid_files")
        .otherwise(READY)
    )
