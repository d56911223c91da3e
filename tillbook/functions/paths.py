"""Key prefixes of the landing bucket, and expressions on the object ``path`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INBOX_PREFIX = "sales_data/"
PROCESSED_PREFIX = "sales_data_processed/"
REJECTED_PREFIX = "sales_data_error/"


def is_file() -> Column:
    """Check whether a key is a file rather than an object store directory marker."""
    return ~F.col("path").endswith("/")


def is_normalized_path() -> Column:
    """Check whether a key can be opened as a path: no segment is empty, ``.`` or ``..``."""
    return ~F.arrays_overlap(F.split("path", "/"), F.lit(["", ".", ".."]))


def is_inbox_file() -> Column:
    """Check whether a key is a file at any depth under the inbox prefix."""
    return F.col("path").startswith(INBOX_PREFIX) & is_file()


def is_csv() -> Column:
    """Check whether a key ends in ``.csv`` (case-sensitive)."""
    return F.col("path").endswith(".csv")


def is_json() -> Column:
    """Check whether a key ends in ``.json`` (case-sensitive)."""
    return F.col("path").endswith(".json")


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def destination_path(target_prefix: Column) -> Column:
    """Return an inbox file's path with the inbox prefix replaced by ``target_prefix``."""
    return F.concat(target_prefix, F.substr("path", F.lit(len(INBOX_PREFIX) + 1)))
