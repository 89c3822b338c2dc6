"""JSON typing of VARIANT fields parsed with a fixed payload schema.

A payload is parsed once with ``from_json`` into a struct of VARIANT fields.
A field is SQL NULL when the key is absent, a variant null for JSON ``null``,
and otherwise keeps its exact JSON type, so text ``"61.20"`` and the number
``61.20`` stay apart.  Bare ``NaN`` and ``Infinity`` tokens parse as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearwatch.schemas import CORRUPT

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


def with_parsed(messages: DataFrame, schema: T.StructType, out: str, payload: str = "payload") -> DataFrame:
    """Add ``out``: the JSON text as the fixed struct; null or a set corrupt-record field marks malformed text.

    The parser stops after the first complete value.  The text is therefore read as the first element of an array whose
    second one holds a checksum of the text.  Only one whole object leaves both in place: text that closes the array
    early or adds elements loses the checksum from second place.

    The elements come from a generator because Spark copies an ordinary expression into each field and filter that
    uses it, and would parse each text dozens of times."""
    text, first = F.col(payload), schema.fieldNames()[0]
    checksum = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{first}":"'), checksum, F.lit('"}]')), T.ArrayType(schema), {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true",
        "allowSingleQuotes": "false"})

    def only(found: Column) -> Column:
        second = F.try_variant_get(F.get(found, F.lit(1))[first], "$", "string")
        return F.when(text.rlike(r"^\s*\{") & (F.size(found) == 2) & (second == checksum), F.get(found, F.lit(0)))

    return messages.select("*", F.explode_outer(F.transform(F.array(elements), only)).alias(out))


def is_malformed(parsed: Column) -> Column:
    """True unless the text was one complete JSON object."""
    return parsed.isNull() | parsed[CORRUPT].isNotNull()


def json_type(field: Column) -> Column:
    return F.schema_of_variant(field)


def is_absent_or_null(field: Column) -> Column:
    return field.isNull() | F.is_variant_null(field)


def is_string(field: Column) -> Column:
    return field.isNotNull() & (json_type(field) == F.lit("STRING"))


def is_integer(field: Column) -> Column:
    return field.isNotNull() & json_type(field).isin(*_INTEGER_TYPES)


def is_number(field: Column) -> Column:
    return field.isNotNull() & (json_type(field).isin(*_NUMBER_TYPES) | json_type(field).startswith("DECIMAL"))


def as_double(field: Column) -> Column:
    return F.try_variant_get(field, "$", "double")


def is_finite_number(field: Column) -> Column:
    value = as_double(field)
    return is_number(field) & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def string_or_null(field: Column) -> Column:
    """The field as text when it is a JSON string, else null."""
    return F.when(is_string(field), F.try_variant_get(field, "$", "string"))


def integer_or_null(field: Column, dtype: str = "bigint") -> Column:
    """The field as an integer when it is a JSON integer that fits, else null."""
    return F.when(is_integer(field), F.try_variant_get(field, "$", dtype))


def number_or_null(field: Column) -> Column:
    """The field as a double when it is a JSON number, else null."""
    return F.when(is_number(field), as_double(field))
