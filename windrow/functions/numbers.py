"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive number and take the floor."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive number and take the ceiling."""
    return -floor_div(-dividend, divisor)


def shift_left(value: Column, num_bits: Column) -> Column:
    """Left-shift a value as a 64-bit integer by a per-row number of bits."""
    return F.call_function("shiftleft", value.cast("long"), num_bits)


def shift_right(value: Column, num_bits: Column) -> Column:
    """Right-shift a value as an unsigned 64-bit integer (zero-filled) by a per-row number of bits."""
    return F.call_function("shiftrightunsigned", value.cast("long"), num_bits)


def percentile_rank(count: Column, percent: int) -> Column:
    """Return the 1-based nearest rank of a percentile among ``count`` values in ascending order."""
    return ceil_div(count * percent, 100)
