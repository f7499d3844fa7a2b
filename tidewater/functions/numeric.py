"""Integer arithmetic widened to 64 bits so no value wraps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def plus_one(value: Column) -> Column:
    """``value + 1`` as a 64-bit integer."""
    return value.cast("bigint") + F.lit(1)


def square(value: Column) -> Column:
    """``value * value`` as a native 64-bit expression; exact for every 32-bit value."""
    wide = value.cast("bigint")
    return wide * wide


def _square_row_udf():
    # Defined inside a function so it travels to the Python workers by value and they
    # need not have this package installed.
    def square_one(value):
        return None if value is None else value * value

    return F.udf(square_one, LongType(), useArrow=True)


def square_udf(value: Column) -> Column:
    """``value * value`` computed by a row-wise Python function. Null stays null.

    Arrow carries the values between the JVM and Python in batches. This is the slow path,
    kept to compare user code with ``square``; jobs that only need the square use the
    native expression.
    """
    return _square_row_udf()(value.cast("bigint"))
