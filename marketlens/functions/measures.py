"""Exact money and rating arithmetic.

Money stays decimal until the last projection.  Ratings are rounded with
integer arithmetic so that a mean that lies exactly on a half rounds the same
way whatever the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING = "decimal(3,1)"


def line_total(amount: Column | str = "order_amount", price: Column | str = "product_price") -> Column:
    """Quantity times the current unit price: int x decimal(10,2) is decimal(21,2)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    price = F.col(price) if isinstance(price, str) else price
    return amount.cast("decimal(10,0)") * price


def rating(star_sum: Column | str, star_count: Column | str) -> Column:
    """Mean stars rounded half away from zero to one decimal, 0 when there are none."""
    s = F.col(star_sum) if isinstance(star_sum, str) else star_sum
    n = F.col(star_count) if isinstance(star_count, str) else star_count
    safe_n = F.when(n > 0, n).otherwise(F.lit(1)).cast("long")
    a = F.abs(s).cast("long") * 20 + safe_n
    b = safe_n * 2
    # exact integer division: a - (a mod b) is a multiple of b
    tenths_abs = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    tenths = F.when(s < 0, -tenths_abs).otherwise(tenths_abs)
    value = (tenths.cast("decimal(20,0)") / F.lit(10)).cast(RATING)
    return F.when(n > 0, value).otherwise(F.lit(0).cast(RATING))


def whole_stars(avg: Column | str) -> Column:
    """A rating rounded half to even to whole stars (4.5 gives 4)."""
    avg = F.col(avg) if isinstance(avg, str) else avg
    return F.bround(avg, 0).cast("int")
