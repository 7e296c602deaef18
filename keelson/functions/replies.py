"""Parsing of key-value store replies.

A reply is JSON array text ``[reserve, add, expire]`` such as ``["OK", 1, 1]``.  The array is
parsed once into variant elements, so element types (string versus integer literal) can be
checked exactly: ``1.0``, ``1e0``, ``"1"`` and integers beyond 64 bits are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.payload import STRICT_JSON_OPTIONS, is_one_value, wrap_json

_REPLY_WRAPPED = "v array<variant>, e string, _corrupt_record string"


def parse_reply(reply: Column) -> Column:
    """Struct with ``is_array`` and the first three elements' types and values.

    Fields: ``is_array`` (the text is exactly one JSON array), ``n`` (element count),
    ``t1..t3`` (variant type names such as STRING or BIGINT, null when missing) and
    ``s1`` (element 1 as a string), ``i2``, ``i3`` (elements 2 and 3 as integers).
    """
    parsed = F.from_json(wrap_json(reply), _REPLY_WRAPPED, STRICT_JSON_OPTIONS)
    arr = parsed["v"]
    is_array = reply.rlike(r"^[ \t\n\r]*\[") & is_one_value(reply, parsed)

    def elem(i: int) -> Column:
        return F.get(arr, i)

    def kind(i: int) -> Column:
        return F.schema_of_variant(elem(i))

    return F.struct(
        F.coalesce(is_array, F.lit(False)).alias("is_array"),
        F.size(arr).alias("n"),
        kind(0).alias("t1"),
        kind(1).alias("t2"),
        kind(2).alias("t3"),
        F.try_variant_get(elem(0), "$", "string").alias("s1"),
        F.try_variant_get(elem(1), "$", "bigint").alias("i2"),
        F.try_variant_get(elem(2), "$", "bigint").alias("i3"),
    )


def is_integer(kind: Column) -> Column:
    """The element is an integer literal within 64 bits (no quotes, fraction or exponent)."""
    return F.coalesce(kind == "BIGINT", F.lit(False))


def is_string(kind: Column) -> Column:
    """The element is a JSON string."""
    return F.coalesce(kind == "STRING", F.lit(False))
