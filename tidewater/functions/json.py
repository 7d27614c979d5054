"""Strict JSON checks on top of Spark's VARIANT type.

``try_parse_json`` is a strict parser (no single quotes, no NaN, no duplicate
keys) but it accepts trailing text after the first value; ``with_json`` closes
that gap. Field types are read with ``schema_of_variant``,
which tells an absent key (SQL NULL) from a JSON ``null`` (``VOID``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names schema_of_variant gives for JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the VARIANT of text that is exactly one JSON value, else NULL.

    The text is parsed once, as the first element of an array with an end
    mark. Trailing text moves the mark or closes the array before it. The mark
    is a digest of the text, so no text can hold its own mark.
    """
    parsed = df.withColumn("_array", F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))))
    single = get(F.col("_array"), "$[1]", "string") == F.md5(text)
    return parsed.withColumn(name, F.when(single, field(F.col("_array"), "$[0]"))).drop("_array")


def variant_type(value: Column) -> Column:
    """Type name of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, VOID, ..."""
    return F.schema_of_variant(value)


def field(value: Column, path: str) -> Column:
    """The VARIANT at a JSON path; SQL NULL when the key is absent."""
    return F.try_variant_get(value, path, "variant")


def field_type(value: Column, path: str) -> Column:
    """Type name at a path: NULL if absent, VOID if JSON null."""
    return variant_type(field(value, path))


def is_absent(value: Column, path: str) -> Column:
    return field(value, path).isNull()


def _type_or_absent(value: Column, path: str) -> Column:
    """Type name at a path, ``ABSENT`` when the key is missing.

    Each check below uses it exactly once, so the type is computed once.
    """
    return F.coalesce(field_type(value, path), F.lit("ABSENT"))


def is_text_or_null(value: Column, path: str) -> Column:
    """Absent, JSON null, or a JSON string."""
    return _type_or_absent(value, path).isin("ABSENT", "STRING", "VOID")


def is_number_or_null(value: Column, path: str) -> Column:
    """Absent, JSON null, or a JSON number."""
    return _type_or_absent(value, path).rlike(r"^(ABSENT|VOID|" + "|".join(_NUMBER_TYPES) + r"|DECIMAL\(.*)$")


def is_number(value: Column, path: str) -> Column:
    """A JSON number (not absent, not null)."""
    return _type_or_absent(value, path).rlike(r"^(" + "|".join(_NUMBER_TYPES) + r"|DECIMAL\(.*)$")


def is_object_or_absent(value: Column, path: str) -> Column:
    return _type_or_absent(value, path).rlike(r"^(ABSENT|OBJECT<.*)$")


def get(value: Column, path: str, type_name: str) -> Column:
    """Value at a path cast to a Spark type; NULL if absent, null or uncastable."""
    return F.try_variant_get(value, path, type_name)
