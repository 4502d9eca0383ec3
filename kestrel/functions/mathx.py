"""Numeric column expressions missing from Spark's built-ins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_factorial(n) -> Column:
    """ln(n!) for integers n >= 0: exact table up to 20, Stirling series above.

    The series n ln n - n + ln(2 pi n)/2 + 1/(12n) - 1/(360n^3) + 1/(1260n^5)
    is accurate to far below 1e-10 for n > 20.
    """
    n = F.col(n) if isinstance(n, str) else n
    x = n.cast("double")
    # One logarithm and no powers, as this runs several times for each pair of stations.
    stirling = ((x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
                + (1 / 12 - (1 / 360 - 1 / 1260 / (x * x)) / (x * x)) / x)
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")).cast("double"))).otherwise(stirling)


def array_dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products; NULL elements count as 0."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda s, v: s + v)


def array_sum_squares(a: Column) -> Column:
    """Sum of squares of the non-NULL elements."""
    return F.aggregate(a, F.lit(0.0), lambda s, v: s + F.coalesce(v * v, F.lit(0.0)))


def zero_fill(a: Column) -> Column:
    return F.transform(a, lambda v: F.coalesce(v, F.lit(0.0)))
