"""Types of the elements of JSON arrays, named as Python names them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


# A JSON string with valid escapes only.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'


def _without_keys(text: Column) -> Column:
    """JSON text with every object written as an array that starts with ``{}``, and strings emptied."""
    for pattern, new in [(_STRING, '""'), (r'""\s*:', '"",'), (r"\{\s*\}", "[\x01]"), (r"\{", "[\x01,"), (r"\}", "]"), ("\x01", "{}")]:
        text = F.regexp_replace(text, pattern, new)
    return text


def _kinds(text: Column, is_object: Callable[[Column, Column], Column]) -> Column:
    """Type names of a JSON array's elements; null for anything else.

    Variant parsing gives the kind of each element; it normalises decimals
    (2.0 parses like 2), so numbers are told apart by the element's JSON
    text, where a float token always keeps a '.' or an exponent.
    """
    def kind(v: Column, raw: Column) -> Column:
        t = F.schema_of_variant(v)
        return (F.when(t == "VOID", "null")
                .when(t == "STRING", "str")
                .when(t == "BOOLEAN", "bool")
                .when(is_object(v, t), "dict")
                .when(t.startswith("ARRAY"), "list")
                .when(raw.rlike(r"^-?[0-9]+$"), "int")
                .otherwise("float"))

    # The parser stops at the end of the first value.  Inside brackets and inside braces, whatever follows it is an error.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    closed = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    elements = F.when(closed & (F.size(alone) == 1), F.get(alone, F.lit(0)).try_cast("array<variant>"))
    return F.when(elements.isNotNull(), F.zip_with(elements, F.from_json(text, "array<string>"), kind))


def element_types(text: Column) -> Column:
    """Array of element type names for a JSON array held as text.

    'int' for a number written without fraction or exponent, 'float' for any
    other number, then 'str', 'bool', 'null', 'list' and 'dict'.  Null when
    the text is null, not valid JSON or not an array.

    An object may repeat a key.  Variants reject that unless the session allows it, so
    a text that does not parse is tried again without its keys.
    """
    plain = _kinds(text, lambda v, t: t.startswith("OBJECT"))
    keyless = _kinds(_without_keys(text), lambda v, t: F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant")).startswith("OBJECT"), F.lit(False)))
    return F.coalesce(plain, F.when(F.json_array_length(text).isNotNull(), keyless))


def numbers_or_nulls(text: Column) -> Column:
    """Elements of a JSON array as doubles when every element is a number or null.

    Null when any element has another type (booleans are not numbers), or
    when the text is null, invalid or not an array.
    """
    arr = F.try_parse_json(text).try_cast("array<variant>")
    ok = F.forall(arr, lambda v: F.schema_of_variant(v).isin(
        "VOID", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | F.schema_of_variant(v).startswith("DECIMAL"))
    vals = F.transform(arr, lambda v: F.variant_get(v, "$", "double"))
    return F.when(ok, vals)
