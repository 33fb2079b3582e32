"""Strict JSON parsing, canonical serialization and JSON Schema validation."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Each limit applies to one type, and bounds a number's value or a string's or array's length.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
KEYWORDS = frozenset(_LIMITS).union(
    "type enum const pattern anyOf items properties required additionalProperties".split(),
    "title description default examples format $schema".split(),
)


def parse(text: str) -> Any:
    """Parse JSON with whole numbers as ints, rejecting duplicate keys and non-finite numbers."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply.") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported_schema(schema: Schema) -> None:
    """Raise ``ValueError`` for keywords outside ``KEYWORDS``, which would not be validated."""
    if isinstance(schema, bool):
        return
    if unknown := sorted(schema.keys() - KEYWORDS):
        raise ValueError(f"Unsupported schema keywords: {', '.join(unknown)}.")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported_schema(subschema)


def violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of every rule in ``schema`` that ``value`` violates."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(value, keyword, rule)
    )
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name}: required" for name in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")


def _satisfies_keyword(value: Any, keyword: str, rule: Any) -> bool:
    match keyword:
        case "type":
            type_names = [rule] if isinstance(rule, str) else rule
            return any(type(value) in _TYPES[name] for name in type_names)
        case "enum":
            return any(_satisfies_keyword(value, "const", option) for option in rule)
        case "const":
            return value == rule and isinstance(value, bool) == isinstance(rule, bool)
        case "pattern":
            return not isinstance(value, str) or re.search(rule, value) is not None
        case "anyOf":
            return any(not any(violations(value, option)) for option in rule)
    type_name, compare = _LIMITS.get(keyword, (None, None))
    if type(value) not in _TYPES.get(type_name, ()):
        return True
    return compare(value if type_name == "number" else len(value), rule)


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number.")
    return int(number) if number.is_integer() else number


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("An object repeats a key.")
    return obj
