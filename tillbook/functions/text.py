"""Column expressions for names and other strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
