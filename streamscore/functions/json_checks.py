"""Strict JSON parsing of message values with Spark's variant type.

``try_parse_json`` is lenient in one way: it stops after the first complete
document and ignores what follows. Two wrappers close that gap. ``[`` + text +
``]`` must parse as a one-element array, which rejects anything after the
document except text starting with ``]``; ``{"k":`` + text + ``}`` must parse,
which rejects text starting with ``]``. Both hold only when nothing but white
space follows the document. The second wrapper only runs when the text holds a
``]`` at all. Numbers beyond double range parse as infinite doubles, so texts
with three-digit exponents or very long digit runs get their number tokens
checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string token, with escapes; replaced before looking at number tokens.
_STRING_TOKEN = r'"(?:[^"\\]|\\.)*+"'
# A JSON number token.
_NUMBER_TOKEN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Texts that may hold a number beyond double range have a three-digit exponent or, with a shorter one, more than 200 digits.
_LONG_EXPONENT = r"[eE]\+?[0-9]{3}"
_LONG_NUMBER = r"[0-9]{200}"

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
INTEGER_LITERAL = r"^-?[0-9]+$"


def message_text(value: Column) -> Column:
    """The message bytes as text (the bytes are not checked here)."""
    return value.cast("string")


def is_utf8(text: Column) -> Column:
    """True when the bytes behind the text are valid UTF-8."""
    return F.is_valid_utf8(text)


def in_brackets(text: Column) -> Column:
    """The variant of ``[`` + text + ``]``, null when that is no strict JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def strict_document(text: Column, wrapped: Column) -> Column:
    """The parsed variant of a text holding exactly one strict JSON document, else null.

    ``wrapped`` holds ``in_brackets`` of the text. It is read several times, so it should be a column of an earlier projection.
    """
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closes_early = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNull()
    no_bracket_tail = F.when(F.instr(text, "]") > 0, ~closes_early).otherwise(F.lit(True))
    return F.when(single & no_bracket_tail, F.try_variant_get(wrapped, "$[0]", "variant"))


def has_non_finite_number(text: Column) -> Column:
    """True when a number token of the text lies beyond double range."""
    without_strings = F.regexp_replace(text, _STRING_TOKEN, '""')
    numbers = F.regexp_extract_all(without_strings, F.lit(_NUMBER_TOKEN), F.lit(0))
    huge = F.exists(numbers, lambda n: F.abs(n.try_cast("double")) == F.lit(float("inf")))
    maybe_huge = text.rlike(_LONG_EXPONENT) | ((F.length(text) >= 200) & text.rlike(_LONG_NUMBER))
    return F.when(maybe_huge, huge).otherwise(F.lit(False))


def json_kind(text: Column) -> Column:
    """Kind of a parsed document from its first non-blank character."""
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))


def object_fields(doc: Column, names: tuple[str, ...]) -> Column:
    """A struct of the values under top-level keys, found in one pass; each SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(doc, "$", f"struct<{','.join(f'`{name}`:variant' for name in names)}>")


def variant_type(value: Column) -> Column:
    """Type name of a variant value such as BIGINT, DECIMAL(4,0), STRING, VOID."""
    return F.schema_of_variant(value)
