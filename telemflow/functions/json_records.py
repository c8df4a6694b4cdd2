"""Strict reading of JSON objects from message text.

Spark's parser stops after the first value of a text and also takes single quotes, so text
behind an object or a look-alike of one would pass. Here a text counts only if it is one JSON
object and nothing else. Each text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false"}


def json_object(text: Column, ddl: str) -> Column:
    """The fields ``ddl`` of a JSON object; null if the text is anything else."""
    # A parse ends with the first value; as the only element of a list, the object must be all there is.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{ddl}>>", STRICT)
    closed = F.rtrim(F.translate(text, "\t\r\n", "   ")).endswith("}")
    only = F.transform(F.array(listed), lambda found: F.when(closed & (F.size(found) == 1), F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


def json_objects(text: Column, ddl: str) -> Column:
    """The fields ``ddl`` of each object in a JSON array; null if the text is anything else, or
    the array holds anything but objects."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<array<struct<{ddl}>>>", STRICT)
    closed = F.rtrim(F.translate(text, "\t\r\n", "   ")).endswith("]")
    whole = lambda found: F.when(closed & (F.size(found) == 1) & F.forall(F.get(found, F.lit(0)), lambda x: x.isNotNull()), F.get(found, F.lit(0)))
    return F.get(F.transform(F.array(listed), whole), F.lit(0))


def untyped(names: list[str]) -> str:
    """Field list for :func:`json_object` that keeps each value with the type it is written in."""
    return ", ".join(f"`{n}` variant" for n in names)


def as_written(value: Column, kind: str) -> Column:
    """An untyped JSON value as ``string``, ``int`` or ``double``, null if it isn't written as one.

    Text isn't a number and a number isn't text. Integers have no fraction or exponent and fit
    32 bits.
    """
    written = F.schema_of_variant(value)
    if kind == "string":
        return F.when(written == "STRING", value.cast("string"))
    if kind == "int":
        return F.when(written == "BIGINT", F.try_variant_get(value, "$", "int"))
    if kind == "double":
        return F.when(written.isin("BIGINT", "DOUBLE", "FLOAT") | written.startswith("DECIMAL"), value.cast("double"))
    raise ValueError(f"unknown kind {kind!r}")
