"""Normalisation of the six descriptive dimensions of an event.

A ``|`` becomes ``/`` (it would break the line layout), country, device and
resolution are upper-cased, language, OS version and app version lower-cased,
and a missing value (NULL, empty, or the text ``NULL`` in any case) becomes
``UNKNOWN`` or ``unknown``, a group of its own.  Nothing is trimmed, so
``" X"`` and ``"X"`` stay different values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sdkpulse.schema import DIMENSIONS, UNKNOWN_LOWER, UNKNOWN_UPPER, UPPER_DIMENSIONS


def normalize_dimension(value: Column, name: str) -> Column:
    piped = F.translate(value, "|", "/")
    upper = F.upper(piped)
    missing = value.isNull() | (piped == "") | (upper == "NULL")
    if name in UPPER_DIMENSIONS:
        return F.when(missing, F.lit(UNKNOWN_UPPER)).otherwise(upper)
    return F.when(missing, F.lit(UNKNOWN_LOWER)).otherwise(F.lower(piped))


def normalized_dimensions() -> list[Column]:
    """One normalising expression per dimension column, aliased to its name."""
    return [normalize_dimension(F.col(d), d).alias(d) for d in DIMENSIONS]
