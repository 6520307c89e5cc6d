"""A plain-Python statement of the validation rules, used as a brute-force check."""

from __future__ import annotations

import json
import math

FIELDS = ["country", "year", "gdp", "family", "health", "freedom", "generosity", "corruption",
          "actual_happiness_score"]
NUMBERS = FIELDS[2:]
FEATURES = FIELDS[2:8]


class _Malformed(Exception):
    pass


def _reject_constant(_):
    raise _Malformed()


def _finite(value) -> bool:
    if isinstance(value, bool):
        return True
    if isinstance(value, float):
        return math.isfinite(value)
    if isinstance(value, int):
        try:
            float(value)
            return True
        except OverflowError:
            return False
    if isinstance(value, list):
        return all(_finite(v) for v in value)
    if isinstance(value, dict):
        return all(_finite(v) for v in value.values())
    return True


def parse(value: bytes | None):
    """(parsed, document) under the strict rules."""
    if value is None:
        return False, None
    try:
        text = value.decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError, _Malformed, RecursionError):
        return False, None
    if not _finite(doc):
        return False, None
    return True, doc


def kind(doc) -> str:
    if isinstance(doc, dict):
        return "object"
    if isinstance(doc, list):
        return "array"
    if isinstance(doc, str):
        return "string"
    if isinstance(doc, bool):
        return "boolean"
    if doc is None:
        return "null"
    return "number"


def validate(value: bytes | None):
    """(status, error_field, typed values or None)."""
    ok, doc = parse(value)
    if not ok:
        return "INVALID_SCHEMA", None, None
    present = doc if isinstance(doc, dict) else {}
    missing = [f for f in FIELDS if f not in present]
    if missing:
        return "INVALID_SCHEMA", ",".join(missing), None
    if not isinstance(doc["country"], str):
        return "INVALID_SCHEMA", "country", None
    if not isinstance(doc["year"], int):
        return "INVALID_SCHEMA", "year", None
    for f in NUMBERS:
        if not isinstance(doc[f], (int, float)):
            return "INVALID_SCHEMA", f, None
    year = int(doc["year"])
    values = {f: float(doc[f]) for f in NUMBERS}
    if not 2015 <= year <= 2019:
        return "INVALID_VALUES", "year", None
    for f in NUMBERS:
        if values[f] < 0:
            return "INVALID_VALUES", f, None
    if values["actual_happiness_score"] > 10:
        return "INVALID_VALUES", "actual_happiness_score", None
    return "VALID", None, {"country": doc["country"], "year": year, **values}
