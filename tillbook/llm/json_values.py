"""Strict parsing, canonical serialization and schema validation of individual JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any

REFERENCE_KEY = "$result"
JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema limit keyword to (applicable type, measure function, predicate).
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "multipleOf": (
        "number",
        str,
        lambda digits, divisor: Fraction(digits) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "pattern": ("string", str, lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
ASSERTION_KEYWORDS = {"type", "enum", "const", "uniqueItems", "anyOf", "oneOf", "not"}
STRUCTURAL_KEYWORDS = {
    "items",
    "properties",
    "required",
    "additionalProperties",
    "allOf",
    "$ref",
    "$defs",
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
LARGEST_EXACT_FLOAT = 2**53

type Schema = Mapping[str, Any] | bool


def parse(text: str) -> Any:
    """Parse JSON, reading whole numbers as ints. Reject duplicate keys and non-finite numbers."""
    return json.loads(
        text,
        object_pairs_hook=_parse_object,
        parse_float=_parse_number,
        parse_constant=_parse_number,
    )


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    serialized = json.dumps(
        value, ensure_ascii=False, separators=(",", ":"), sort_keys=True
    )
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return serialized.encode(errors="backslashreplace").decode()


def iter_references(value: Any) -> Iterator[str]:
    """Recursively yield the id of every ``{"$result": id}`` reference to a call's result."""
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def check_schema(schema: Schema, root: Schema | None = None) -> None:
    """Reject a schema with keywords ``iter_violations`` would ignore or refs it cannot resolve."""
    if isinstance(schema, bool):
        return
    root = root or schema
    if (
        unsupported := schema.keys()
        - LIMIT_KEYWORDS.keys()
        - ASSERTION_KEYWORDS
        - STRUCTURAL_KEYWORDS
        - ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    if "$ref" in schema:
        _resolve_ref(schema["$ref"], root)
    subschemas = [
        schema.get(keyword, True)
        for keyword in ("items", "additionalProperties", "not")
    ]
    subschemas += [
        subschema
        for keyword in ("allOf", "anyOf", "oneOf")
        for subschema in schema.get(keyword, [])
    ]
    subschemas += [
        *schema.get("properties", {}).values(),
        *schema.get("$defs", {}).values(),
    ]
    for subschema in subschemas:
        check_schema(subschema, root)


def iter_violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the path and keyword of each schema constraint that the value violates.

    A referenced call result is not known yet, so it matches any type and never fails ``oneOf`` or
    ``not`` by over-matching. ``$ref`` may point to the ``root`` schema or one of its ``$defs``.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    root = root or schema
    yield from (
        f"{path}: {keyword}"
        for keyword in schema
        if not _satisfies_keyword(value, keyword, schema, root)
    )
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_ref(schema["$ref"], root), path, root
        )
    for subschema in schema.get("allOf", []):
        yield from iter_violations(value, subschema, path, root)
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    elif isinstance(value, dict):
        missing = [name for name in schema.get("required", []) if name not in value]
        yield from (f"{path}.{name}: required" for name in missing)
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[name], property_schema, f"{path}.{name}", root
            )


def _resolve_ref(pointer: str, root: Mapping[str, Any]) -> Schema:
    schemas_by_ref = {"#": root} | {
        f"#/$defs/{name}": subschema
        for name, subschema in root.get("$defs", {}).items()
    }
    if pointer not in schemas_by_ref:
        raise ValueError(f"The schema does not define {pointer}")
    return schemas_by_ref[pointer]


def _satisfies_keyword(
    value: Any, keyword: str, schema: Mapping[str, Any], root: Schema
) -> bool:
    def matches_schema(subschema: Schema) -> bool:
        return not any(iter_violations(value, subschema, root=root))

    constraint = schema[keyword]
    if keyword in LIMIT_KEYWORDS:
        type_name, measure, predicate = LIMIT_KEYWORDS[keyword]
        return type(value) not in JSON_TYPES[type_name] or bool(
            predicate(measure(value), constraint)
        )
    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return any(type(value) in JSON_TYPES[type_name] for type_name in type_names)
        case "enum":
            return canonical(value) in {
                canonical(parse(json.dumps(option))) for option in constraint
            }
        case "const":
            return _satisfies_keyword(value, "enum", {"enum": [constraint]}, root)
        case "uniqueItems" if constraint and isinstance(value, list):
            return len(set(map(canonical, value))) == len(value)
        case "anyOf":
            return any(map(matches_schema, constraint))
        case "oneOf":
            match_count = sum(map(matches_schema, constraint))
            return match_count == 1 or (match_count > 1 and any(iter_references(value)))
        case "not":
            return not matches_schema(constraint) or any(iter_references(value))
    return True


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("A key is repeated.")
    return members


def _parse_number(digits: str) -> float | int:
    number = float(digits)
    if not math.isfinite(number):
        raise ValueError(f"{digits} is not a finite number.")
    return (
        int(number)
        if number.is_integer() and abs(number) <= LARGEST_EXACT_FLOAT
        else number
    )
