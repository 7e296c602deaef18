"""Column expressions over log payloads: UTF-8 decoding, the user-record rule and payload kinds.

Every expression is a native Spark expression, so it stays inside whole-stage code generation
and works the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Parser options that make Spark's JSON reader follow RFC 8259 instead of its lenient defaults.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

#: The fields of a payload the upsert job reads.  Ids are 64-bit, follower counts 32-bit.
USER_TYPE = "struct<id:bigint,followers_count:int>"

_USER_WRAPPED = f"v struct<user:{USER_TYPE}>, e string, _corrupt_record string"
_KIND_WRAPPED = "v map<string,string>, e string, _corrupt_record string"
_OPENS_OBJECT = r"^[ \t\n\r]*\{"


def decode_utf8(value: Column) -> Column:
    """Bytes -> text; each maximal invalid UTF-8 sequence becomes one U+FFFD, nulls stay null."""
    return F.make_valid_utf8(value.cast("string"))


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def wrap_json(text: Column) -> Column:
    """The text as property ``v`` of an object that ends with a hash of the text as ``e``.

    Spark's parser ignores what follows a complete value.  Here, text after the value would close
    the object early, so that ``e`` is lost, or add properties to it.
    """
    return F.concat(F.lit('{"v":'), text, F.lit(',"e":"'), _seal(text), F.lit('"}'))


def is_one_value(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; ``parsed`` has ``v``, ``e`` and the corrupt record."""
    return (
        text.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & parsed["v"].isNotNull()
        & (parsed["e"] == _seal(text))
        & (F.json_object_keys(wrap_json(text)) == F.array(F.lit("v"), F.lit("e")))
    )


def _is_one_object(text: Column, parsed: Column) -> Column:
    return text.rlike(_OPENS_OBJECT) & is_one_value(text, parsed)


def parse_user(text: Column) -> tuple[Column, Column]:
    """Apply the user-record rule to decoded payload text.

    Returns ``(good, user)``.  A record is good when it is exactly one JSON object in which
    ``user`` (when present and not null) is an object whose ``id`` is an integer literal within
    64 bits and whose ``followers_count`` is an integer literal within 32 bits (each may be
    absent or null).  Quoted numbers, fractions and exponents make the whole record bad;
    unknown fields are ignored.  ``user`` is null for bad records.
    """
    parsed = F.from_json(wrap_json(text), _USER_WRAPPED, STRICT_JSON_OPTIONS)
    good = F.coalesce(_is_one_object(text, parsed), F.lit(False))
    user = F.when(good, parsed["v"]["user"])
    return good, user


def payload_kind(text: Column) -> Column:
    """Classify decoded payload text as delete, limit, user_update, status, other or invalid.

    The first matching rule wins: invalid (null, empty or not exactly one JSON object), a
    top-level ``delete`` property, a top-level ``limit`` property, ``event`` equal to the string
    ``user_update``, both ``text`` and ``user`` properties (a status), else other.  One parse
    reads the top level as a map, so a property is present even when its value is null.
    """
    parsed = F.from_json(wrap_json(text), _KIND_WRAPPED, STRICT_JSON_OPTIONS)
    valid = F.coalesce(_is_one_object(text, parsed), F.lit(False))
    top = parsed["v"]

    def has(name: str) -> Column:
        return F.coalesce(F.map_contains_key(top, name), F.lit(False))

    return (
        F.when(~valid, "invalid")
        .when(has("delete"), "delete")
        .when(has("limit"), "limit")
        .when(F.coalesce(top["event"] == "user_update", F.lit(False)), "user_update")
        .when(has("text") & has("user"), "status")
        .otherwise("other")
    )


def unknown_fields(text: Column, known: list[str]) -> Column:
    """Top-level property names of a JSON object that are not in ``known`` (null if not an object).

    With :func:`parse_user` this gives a strict mode that also rejects unexpected fields:
    ``good & (size(unknown_fields(text, ["user"])) == 0)``.
    """
    return F.array_except(F.json_object_keys(text), F.array(*[F.lit(k) for k in known]))
