"""Reading the free-form ``extra`` JSON features.

``extra`` holds a JSON object of more features. It can be null, truncated,
give numbers as strings or words, and vary the case and spacing of codes.
These helpers parse it into Spark's VARIANT type and read typed values from
it, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.columns import col

# VARIANT types that a JSON whole number parses to.
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A numeric string: optional spaces around an optionally signed run of digits.
_NUMERIC_TEXT = r"\A *[+-]?[0-9]+ *\z"
# Whitespace around a code, which does not count.
_EDGE_SPACE = r"^\s+|\s+$"


def parse_json(c: str | Column) -> Column:
    """Parse JSON text to VARIANT; null for null or invalid text, also if more text follows the value.

    The parser stops after the first value. Text that is whole stays valid inside a list and
    inside an object; no text after a value can close both.
    """
    parse = lambda *parts: F.call_function("try_parse_json", F.concat(*parts))
    whole = parse(F.lit("["), col(c), F.lit("]")).isNotNull() & parse(F.lit('{"v":'), col(c), F.lit("}")).isNotNull()
    return F.when(whole, F.call_function("try_parse_json", col(c)))


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. ``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID``."""
    return F.call_function("schema_of_variant", v)


def is_json_object(c: str | Column) -> Column:
    """True when the text is a valid JSON object (null text gives null)."""
    return F.when(col(c).isNotNull(), _is_object(parse_json(c)))


def _field(v: Column, key: str) -> Column:
    return F.call_function("variant_get", v, F.lit(f"$.{key}"))


def _typed_field(v: Column, key: str, target: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{key}"), F.lit(target))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(variant_type(v), F.lit("OBJECT")), F.lit(False))


def json_string_field(c: str | Column, key: str) -> Column:
    """Value of ``key`` when the text is a JSON object and the value is a JSON string."""
    v = parse_json(c)
    return F.when(
        _is_object(v) & (variant_type(_field(v, key)) == F.lit("STRING")),
        _typed_field(v, key, "string"),
    )


def normalized_code(c: str | Column) -> Column:
    """Trim surrounding whitespace and lower-case; empty becomes null."""
    cleaned = F.lower(F.regexp_replace(col(c), _EDGE_SPACE, ""))
    return F.when(cleaned != F.lit(""), cleaned)


def extra_lang(c: str | Column = "extra") -> Column:
    """Declared language code in ``extra``, normalized; null when absent or not a string."""
    return normalized_code(json_string_field(c, "lang"))


def json_int_field(c: str | Column, key: str, target: str = "int") -> tuple[Column, Column]:
    """Read ``key`` of a JSON object as an integer feature.

    Accepts a JSON whole number, or a JSON string of optional spaces around an
    optionally signed run of decimal digits, converted to ``target``. Returns
    ``(value, problem)``: ``problem`` is null, ``"missing"`` (null text, not an
    object, key absent or JSON null) or ``"bad_cast"`` (any other value,
    including one outside the target's range); ``value`` is null whenever
    ``problem`` is not.
    """
    v = parse_json(c)
    field = _field(v, key)
    ftype = variant_type(field)
    missing = ~_is_object(v) | field.isNull() | (ftype == F.lit("VOID"))
    as_text = _typed_field(v, key, "string")
    from_number = F.when(ftype.isin(*_INTEGER_VARIANTS), _typed_field(v, key, target))
    from_text = F.when(
        (ftype == F.lit("STRING")) & as_text.rlike(_NUMERIC_TEXT),
        F.trim(as_text).try_cast(target),
    )
    value = F.coalesce(from_number, from_text)
    problem = F.when(missing, F.lit("missing")).when(value.isNull(), F.lit("bad_cast"))
    return F.when(problem.isNull(), value), problem


def json_text_field(c: str | Column, key: str) -> tuple[Column, Column]:
    """Read ``key`` of a JSON object as a string feature; problem as in :func:`json_int_field`."""
    v = parse_json(c)
    field = _field(v, key)
    ftype = variant_type(field)
    missing = ~_is_object(v) | field.isNull() | (ftype == F.lit("VOID"))
    value = F.when(ftype == F.lit("STRING"), _typed_field(v, key, "string"))
    problem = F.when(missing, F.lit("missing")).when(value.isNull(), F.lit("bad_cast"))
    return F.when(problem.isNull(), value), problem
