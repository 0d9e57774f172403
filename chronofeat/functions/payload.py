"""Column expressions for the JSON event payload.

The payload is stored as JSON text. It is parsed once into a VARIANT, which keeps
JSON types (number, boolean, string, null), so the value conversion rules can be
expressed as built-in column logic that runs inside the JVM.

Conversion of the payload key ``value`` to a double:
  - JSON number: as is; true: 1.0; false: 0.0
  - text that, after trimming white space, reads as a finite decimal number: parsed
  - JSON null or an absent key: 0.0
  - anything else (other text, arrays, objects): invalid

A number beyond the range of doubles reads as infinite. An object that repeats a key is not
valid JSON here, as its meaning would depend on the reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by optional
# white space. Excludes NaN, infinities, hex floats and thousands separators.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# White space around a JSON text (RFC 8259), plus vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trimmed(payload: Column) -> Column:
    return F.btrim(payload, F.lit(WHITE_SPACE))


def is_blank(payload: Column) -> Column:
    """NULL or only white space: reads as the empty object."""
    return payload.isNull() | (trimmed(payload) == F.lit(""))


def parse(payload: Column) -> Column:
    """VARIANT of the trimmed payload, NULL when it is not valid JSON."""
    return F.try_parse_json(trimmed(payload))


def _value_variant(parsed: Column) -> Column:
    return F.variant_get(parsed, "$.value", "variant")


def value_kind(parsed: Column) -> Column:
    """'absent', 'null', 'boolean', 'number', 'text' or 'other' for payload.value."""
    return kind_of_type(value_type(parsed))


def value_type(parsed: Column) -> Column:
    """The type that payload.value is written in; NULL when absent, 'VOID' for a JSON null."""
    return F.schema_of_variant(_value_variant(parsed))


def kind_of_type(t: Column) -> Column:
    """``value_kind`` of a ``value_type``; give it as a column of its own, as it is read several times."""
    return (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit("number"))
        .when(t == "STRING", F.lit("text"))
        .otherwise(F.lit("other"))
    )


def _text_value(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.value", "string")


def value_is_valid(parsed: Column, kind: Column) -> Column:
    txt = _text_value(parsed)
    as_double = F.trim(txt).try_cast("double")
    text_ok = (
        txt.rlike(DECIMAL_TEXT)
        & as_double.isNotNull()
        & ~F.isnan(as_double)
        & (F.abs(as_double) != F.lit(float("inf")))
    )
    return (
        F.when(kind.isin("absent", "null", "boolean", "number"), F.lit(True))
        .when(kind == "text", F.coalesce(text_ok, F.lit(False)))
        .otherwise(F.lit(False))
    )


def value_double(parsed: Column, kind: Column) -> Column:
    """payload.value as a double under the conversion rules; NULL when invalid."""
    num = F.try_variant_get(parsed, "$.value", "double")
    txt = F.trim(_text_value(parsed)).try_cast("double")
    return (
        F.when(kind.isin("absent", "null"), F.lit(0.0))
        .when(kind.isin("boolean", "number"), num)
        .when(kind == "text", txt)
        .otherwise(F.lit(None).cast("double"))
    )


def has_value(kind: Column) -> Column:
    return ~kind.isin("absent", "null")


def canonical_json(payload: Column, written: Column) -> Column:
    """Key-sorted JSON text of the object, which Spark wrote as ``written``; '{}' for a blank payload.

    A parsed number beyond the range of doubles would be written as the text "Infinity".
    A payload with such a number keeps its own text.
    """
    infinite = '"-?Infinity"'
    lost = F.regexp_count(written, F.lit(infinite)) > F.regexp_count(payload, F.lit(infinite))
    return F.when(is_blank(payload), F.lit("{}")).when(written.contains('Infinity"') & lost, trimmed(payload)).otherwise(written)
