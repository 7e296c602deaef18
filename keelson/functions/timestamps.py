"""Strict parsers for date-time text.

Spark's own casts accept many loose forms (a space instead of ``T``, date-only text, a missing
zone).  Each parser below first checks the exact shape with a regular expression and only then
lets Spark's strict formatter validate the field values, so anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar date, upper-case T, hh:mm, optional :ss with an optional 1-9 digit fraction after
# '.' or ',', then Z or +/- followed by hh, hhmm or hh:mm.
ISO_ZONED_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
)
ISO_ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"

# yyyy-MM-dd HH:mm:ss.SSS with exactly three digits of milliseconds.
LOCAL_MILLIS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
LOCAL_MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS VV"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time with a zone -> instant, with the fraction cut to whole milliseconds."""
    normal = F.regexp_replace(text, ",", ".")
    normal = F.regexp_replace(normal, r"([+-]\d{2})(\d{2})$", "$1:$2")
    normal = F.regexp_replace(normal, r"([+-]\d{2})$", "$1:00")
    parsed = F.try_to_timestamp(normal, F.lit(ISO_ZONED_PATTERN))
    return F.when(text.rlike(ISO_ZONED_SHAPE), F.date_trunc("millisecond", parsed))


def parse_local_timestamp(text: Column, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` local text read in ``zone`` (an offset or region id)."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(LOCAL_MILLIS_PATTERN))
    return F.when(text.rlike(LOCAL_MILLIS_SHAPE), parsed)
