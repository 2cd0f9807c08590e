"""The two rounding rules used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, scale: int = 3) -> Column:
    """SQL ROUND: halves go away from zero."""
    return F.round(c, scale)


def round_half_even(c: Column, scale: int = 3) -> Column:
    """Python's round(): halves go to the even neighbour."""
    return F.bround(c, scale)
