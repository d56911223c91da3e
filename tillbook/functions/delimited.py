"""Parse the lines, fields and values of incoming CSV files using built-in expressions.

Spark's CSV source applies one schema to a whole scan and parses values leniently. Incoming files
have mixed layouts and need strict validation, so each line is split into an array instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Possessive quantifiers give linear-time matching and constant stack depth for any input length.
_HEADER_PATTERN = r"\A\x{FEFF}?+(?:[ \t]*+(?:[\r\n]|\z))*+([^\r\n]*+)"
_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)",|([^,]*+),'


def extract_header(content: Column) -> Column:
    """Return the first line after any byte-order mark and blank lines, or ``''`` if there is none."""
    return F.regexp_extract(content, _HEADER_PATTERN, 1)


def strip_header(content: Column) -> Column:
    """Return the content after the header line, replacing each CR with LF."""
    return F.replace(
        F.regexp_replace(content, _HEADER_PATTERN, ""), F.lit("\r"), F.lit("\n")
    )


def split_blocks(text: Column, block_size: int) -> Column:
    """Split text into blocks of about ``block_size`` characters, ending on line boundaries."""
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{block_size}}}+[^\r\n]*+"), 0)
    return F.when(F.octet_length(text) > block_size, blocks).otherwise(F.array(text))


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping blank ones. Line endings must already be normalized to LF."""
    return F.split(text, "\n")


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and tabs. Most lines short-circuit on the first byte."""
    return (line < "!") & ~line.rlike(r"[^ \t]")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with ``''`` for empty fields.

    Lines never contain a newline, so it is safe to use as a temporary delimiter while removing
    quotes. Most lines have no quotes and skip that step.
    """
    unquoted = F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_PATTERN, "\n$1$2")
    unescaped = F.replace(F.substr(unquoted, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def strict_cast(field: Column, data_type: DataType) -> Column:
    """Cast a string field, returning null if it is empty, malformed or out of range.

    A plain cast would also accept padding, plus signs, exponents and partial dates.
    """
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = DECIMAL_PATTERN
    elif isinstance(data_type, DateType):
        pattern = DATE_PATTERN
    else:
        raise TypeError(
            f"Deliveries have no written form for {data_type.simpleString()}."
        )
    return F.when(field.rlike(pattern), field.try_cast(data_type))
