"""Typed access to JSON text, done with Spark's variant type.

A value read under a declared type is kept only when its JSON type matches:
an integer for BIGINT/INT fields (within range), any number for DOUBLE,
``true``/``false`` for BOOLEAN and a string for STRING. Anything else -- an
absent key, JSON ``null`` or a mistyped value -- reads as SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_SPACE = " \t\r\n"


#: Without this session setting Spark takes JSON with a repeated key for invalid.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse(text: Column) -> Column:
    """JSON text -> VARIANT; NULL when the text is not exactly one valid JSON value.

    A key may be repeated in an object; its last value counts. Spark reads such objects only with
    a session setting, which this call turns on.

    Spark's parser ignores what follows the first value. So the text is read as the first element of
    an array with a second one, a hash of the text. Anything behind the value takes the hash's place,
    and no text can hold its own hash there."""
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    mark = F.xxhash64(text)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))),
                             "$", "array<variant>")
    return F.when((F.size(pair) == 2) & (F.try_variant_get(pair[1], "$", "bigint") == mark), pair[0])


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later expressions use them.

    Spark would copy an expression into each of its uses, and parse a text hundreds of times for
    a wide schema; it does not do so across a generated row."""
    added = F.struct(*[column.alias(name) for name, column in columns.items()])
    one = df.select("*", added.alias("_once")).withColumn("_once", F.explode(F.array("_once")))
    return one.select(*df.columns, *[F.col("_once")[name].alias(name) for name in columns])


def is_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one complete JSON object: it parses, and its first and last
    characters other than JSON whitespace are the object's braces."""
    return (parsed.isNotNull()
            & F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{")
            & F.rtrim(text, F.lit(_JSON_SPACE)).endswith("}"))


def node(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON kind at ``path``: BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN, VOID (null),
    OBJECT<..> or ARRAY<..>; NULL when absent."""
    return F.schema_of_variant(node(v, path))


def is_integer(k: Column) -> Column:
    return k == F.lit("BIGINT")


def is_number(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def is_object(k: Column) -> Column:
    return k.startswith("OBJECT")


def matches_type(k: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return is_integer(k)
    if isinstance(dtype, T.DoubleType):
        return is_number(k)
    if isinstance(dtype, T.BooleanType):
        return k == F.lit("BOOLEAN")
    if isinstance(dtype, T.StringType):
        return k == F.lit("STRING")
    raise TypeError(f"no JSON typing rule for {dtype}")


def typed(v: Column, path: str, dtype: T.DataType) -> Column:
    """Value at ``path`` as ``dtype`` when its JSON type matches, else NULL."""
    return F.when(matches_type(kind(v, path), dtype),
                  F.try_variant_get(v, path, dtype.simpleString()))


def mistyped(v: Column, path: str, dtype: T.DataType) -> Column:
    """True when ``path`` holds a non-null value that ``typed`` would reject."""
    k = kind(v, path)
    ok = matches_type(k, dtype) & F.try_variant_get(v, path, dtype.simpleString()).isNotNull()
    return k.isNotNull() & (k != F.lit("VOID")) & ~ok


def integer_id(v: Column, path: str) -> Column:
    """An id given as a JSON integer or as a string of ASCII digits, as BIGINT."""
    k = kind(v, path)
    as_text = F.try_variant_get(v, path, "string")
    return (F.when(is_integer(k), F.try_variant_get(v, path, "bigint"))
             .when((k == F.lit("STRING")) & as_text.rlike(r"^[0-9]+\z"),
                   as_text.try_cast("bigint")))


def id_text(v: Column, path: str) -> Column:
    """An id as text: a JSON string as given, a JSON integer as its decimal text."""
    k = kind(v, path)
    return (F.when(k == F.lit("STRING"), F.try_variant_get(v, path, "string"))
             .when(is_integer(k), F.try_variant_get(v, path, "bigint").cast("string")))


def typed_struct(v: Column, prefix: str, fields) -> list[Column]:
    """One typed column per ``(name, type)`` under the JSON path ``prefix``."""
    return [typed(v, f"{prefix}.{name}", dtype).alias(name) for name, dtype in fields]


# Fast path for many fields of one object: cast the object once to a struct of VARIANT
# fields, then type-check each small value. (Looking every field up by its own path
# re-reads the document per field.)

def object_fields(v: Column, path: str, names) -> Column:
    """The object at ``path`` as ``STRUCT<name VARIANT, ...>``; NULL unless it is an object."""
    ddl = "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"
    return F.try_variant_get(v, path, ddl)


def value_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value (see ``kind``)."""
    return F.schema_of_variant(value)


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A VARIANT value as ``dtype`` when its JSON type matches, else NULL."""
    return F.when(matches_type(value_kind(value), dtype),
                  F.try_variant_get(value, "$", dtype.simpleString()))


def mistyped_value(value: Column, dtype: T.DataType) -> Column:
    """True when ``value`` is present, not JSON null, and not of ``dtype``'s JSON type."""
    k = value_kind(value)
    ok = matches_type(k, dtype) & F.try_variant_get(value, "$", dtype.simpleString()).isNotNull()
    return F.coalesce(k.isNotNull() & (k != F.lit("VOID")) & ~ok, F.lit(False))


def integer_value(value: Column) -> Column:
    """A VARIANT holding a JSON integer or a string of ASCII digits, as BIGINT."""
    k = value_kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(is_integer(k), F.try_variant_get(value, "$", "bigint"))
             .when((k == F.lit("STRING")) & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))


def id_text_value(value: Column) -> Column:
    """A VARIANT id as text: a JSON string as given, a JSON integer as its decimal text."""
    k = value_kind(value)
    return (F.when(k == F.lit("STRING"), F.try_variant_get(value, "$", "string"))
             .when(is_integer(k), F.try_variant_get(value, "$", "bigint").cast("string")))
