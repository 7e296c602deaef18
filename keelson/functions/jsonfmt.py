"""Compact JSON text from columns, leaving out null properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_json(*cols: str | Column) -> Column:
    """A JSON object of the given columns in order; null properties are left out."""
    return F.to_json(F.struct(*cols))


def map_json(m: Column) -> Column:
    """A JSON object of a map column; entries with a null value are left out.

    ``to_json`` keeps null map values, so they are filtered first.
    """
    return F.to_json(F.map_filter(m, lambda k, v: v.isNotNull()))
