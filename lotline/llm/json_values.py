"""Strict parsing, schema validation and canonical serialisation for tool call JSON."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}

# Maps each constraint keyword to the JSON type it applies to and a predicate for valid values.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping[str, Any] | bool


def parse(text: str) -> Any:
    """Parse JSON strictly, normalising 2.0 to 2. Raises ``ValueError`` on duplicate keys or NaN."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        canonical(
            value
        ).encode()  # Reject escaped lone surrogates, which are not valid Unicode.
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialise to deterministic JSON, with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if a JSON Schema uses keywords that ``violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema(subschema)


def violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in a parsed value."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} unexpected"
        return
    value_types = _TYPE_NAMES[type(value)]
    expected = schema.get("type")
    if expected and value_types.isdisjoint(
        [expected] if isinstance(expected, str) else expected
    ):
        yield f"{path} type"
    if "enum" in schema and not _matches_enum(value, schema["enum"]):
        yield f"{path} enum"
    if "anyOf" in schema and all(
        any(violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, predicate) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and json_type in value_types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{i}]")
    if isinstance(value, dict):
        missing_keys = [key for key in schema.get("required", []) if key not in value]
        yield from (f"{path}.{key} required" for key in missing_keys)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(value[key], subschema, f"{path}.{key}")


def _matches_enum(value: Any, options: list) -> bool:
    """Check enum membership by comparing canonical JSON, because ``True == 1`` in Python."""
    return canonical(value) in map(canonical, parse(canonical(options)))


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is no JSON number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
