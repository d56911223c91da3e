"""Parse JSON Lines deliveries into the same sales schema as CSV deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from tillbook import schemas
from tillbook.frames import compute_once
from tillbook.functions.delimited import strict_cast
from tillbook.operators.csv_lines import EXTRA_SEPARATOR, text_lines


def parse_json_text(
    blocks: DataFrame, required_schema: StructType = schemas.DELIVERED_SALE_SCHEMA
) -> DataFrame:
    """Parse and validate JSON Lines from blocks with ``path`` and ``text`` columns.

    Each line gets the required columns, ``additional_column`` and a ``reason``. The reason is
    null for a valid line. Otherwise it is ``not_an_object``, ``missing_keys`` or the name of the
    first required key whose value has the wrong JSON type or is malformed.

    An explicit schema preserves numeric precision but hides missing keys, extra keys and quoted
    numbers, so each line is also parsed as a variant to detect them.
    """
    line = F.col("raw_line")
    members = F.col("_members")
    raw_schema = StructType([_to_raw_field(field) for field in required_schema])
    parsed = compute_once(
        text_lines(blocks),
        _members=_parse_json_object(line),
        _sent=F.from_json(line, raw_schema),
    )
    typed = compute_once(
        parsed, **{field.name: _typed_value(field) for field in required_schema}
    )

    keys = F.map_keys(members)
    required_keys = F.lit(required_schema.names)
    reason = F.when(members.isNull(), "not_an_object")
    reason = reason.when(
        F.size(F.array_except(required_keys, keys)) > 0, "missing_keys"
    )
    for name in required_schema.names:
        reason = reason.when(
            F.col(name).isNull() & ~F.is_variant_null(members[name]), name
        )

    extra_keys = F.sort_array(F.array_except(keys, required_keys))
    extra_values = F.transform(
        extra_keys,
        lambda key: F.when(_is_string(members[key]), members[key].cast("string")),
    )
    joined_extras = F.array_join(F.array_remove(extra_values, ""), EXTRA_SEPARATOR)
    return typed.withColumns(
        {
            "reason": reason,
            "additional_column": F.when(F.size(extra_keys) > 0, joined_extras),
        }
    ).drop("_members", "_sent")


def _parse_json_object(line: Column) -> Column:
    """Parse a line into a map of variants, or null if it is not exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the line is wrapped in
    an object ending in a hash-derived sentinel key, which is reached only for a well-formed line.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit('{"line":['), line, F.lit('],"'), sentinel, F.lit('":[]}'))
    parsed = F.try_parse_json(wrapped).try_cast(
        "map<string,array<map<string,variant>>>"
    )
    is_valid = (
        (F.size(parsed) == 2)
        & F.map_contains_key(parsed, sentinel)
        & (F.size(parsed["line"]) == 1)
    )
    return F.when(is_valid, F.get(parsed["line"], 0))


def _to_raw_field(field: StructField) -> StructField:
    is_numeric = isinstance(field.dataType, NumericType)
    return field if is_numeric else StructField(field.name, schemas.STRING)


def _typed_value(field: StructField) -> Column:
    raw_value = F.col("_sent")[field.name]
    is_string = _is_string(F.col("_members")[field.name])
    if isinstance(field.dataType, NumericType):
        return F.when(~is_string, raw_value)
    if isinstance(field.dataType, DateType):
        return F.when(is_string, strict_cast(raw_value, field.dataType))
    return F.when(is_string, raw_value)


def _is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"
