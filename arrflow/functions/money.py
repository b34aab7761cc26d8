"""Exact money: doubles become decimals once, on entry, and every later sum
is a decimal sum, so results do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


#: The least size of a value that does not fit the 18 digits of clean money.
TOO_LARGE = 1e16


def out_of_range(value: Column | str) -> Column:
    """Whether a double is infinite or too large for clean money; never NULL."""
    col = F.col(value) if isinstance(value, str) else value
    size = F.abs(col.cast("double"))
    return F.coalesce(~F.isnan(size) & (size >= TOO_LARGE), F.lit(False))


def value_problem(value: Column | str) -> Column:
    """``missing_value``, ``not_a_number``, ``out_of_range`` or NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return (F.when(col.isNull(), F.lit("missing_value"))
            .when(F.isnan(col.cast("double")), F.lit("not_a_number"))
            .when(out_of_range(col), F.lit("out_of_range")))


def exact_money(value: Column | str, decimal_type: str = MONEY) -> Column:
    """Round a double half away from zero to cents, from its shortest text.

    NaN and infinities become NULL. Spark's double-to-decimal cast rounds the
    shortest decimal text of the double half up, so 1.005 gives 1.01.
    """
    col = F.col(value) if isinstance(value, str) else value
    finite = ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return F.when(finite, col.cast(decimal_type))


def round_ratio_to_cents(amount: Column, numerator: Column,
                         denominator: Column) -> Column:
    """``amount * numerator / denominator`` rounded half away from zero to
    cents, computed exactly on whole cents.

    All three inputs are cent-exact decimals and the denominator is positive.
    The product is formed on decimal(38,0) cents, split into quotient and
    remainder, and the remainder decides the rounding, so no intermediate
    rounding happens.
    """
    cents = "decimal(38,0)"
    a = (amount * 100).cast(cents)
    n = (numerator * 100).cast(cents)
    d = (denominator * 100).cast(cents)
    product = (a * n).cast(cents)
    remainder = (product % d).cast(cents)
    quotient = ((product - remainder) / d).cast(cents)
    bump = F.when(F.abs(remainder) * 2 >= d, F.signum(product).cast(cents)) \
        .otherwise(F.lit(0).cast(cents))
    return ((quotient + bump) / 100).cast(TOTAL)
