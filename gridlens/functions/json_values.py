"""Strict JSON decoding into Spark variants.

``try_parse_json`` reads the first JSON value of a string and ignores what
follows, so ``{"a":1} x`` would pass. :func:`strict_json` accepts a text
only when it is exactly one JSON value with optional surrounding JSON
white space: it parses the text wrapped as ``[t]`` and as ``[t,0]`` and
requires arrays of one and two elements. Both parses read the same
characters up to the end of ``t``, so if either stopped inside ``t`` both
would stop at the same place with the same length, which cannot be one and
two at once.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names of JSON integers that fit in 64 bits.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_TYPES = (*INTEGER_TYPES, "FLOAT", "DOUBLE")


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let a key given twice in one object take its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _element(v: Column, i: int) -> Column:
    return F.try_variant_get(v, f"$[{i}]", "variant")


def strict_json(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one JSON value, else null."""
    one = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    two = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    single = (
        _element(one, 0).isNotNull()
        & _element(one, 1).isNull()
        & _element(two, 1).isNotNull()
        & _element(two, 2).isNull()
    )
    return F.when(single, _element(one, 0))


def type_of(v: Column) -> Column:
    """Variant type name (``OBJECT...``, ``ARRAY...``, ``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.startswith(type_of(v), F.lit("OBJECT"))


def field(v: Column, key: str) -> Column:
    """The variant under ``key``; SQL null when the key is missing, variant null for JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def has_key(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(type_of(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_integer(v: Column) -> Column:
    """The value when it is a JSON integer without fraction or exponent within 64 bits."""
    return F.when(type_of(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def as_number(v: Column) -> Column:
    """Any JSON number as a double, else null."""
    t = type_of(v)
    return F.when(t.isin(*NUMBER_TYPES) | F.startswith(t, F.lit("DECIMAL")), F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(type_of(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_text(v: Column) -> Column:
    """Strings as they are, other values as JSON text, JSON null and missing as null."""
    t = type_of(v)
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )
