"""Strict parsing and validation of string fields from the feeds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# A decimal with optional sign, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def to_number(text: Column) -> Column:
    """Parse a finite decimal, or return null. A plain cast would also accept ``NaN`` and ``1d``."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")
