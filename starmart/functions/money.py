"""Money and ratio columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def gross_margin(amount: Column | str = "sales_amount", quantity: Column | str = "quantity",
                 unit_cost: Column | str = "unit_cost") -> Column:
    """``amount - quantity * unit_cost`` in exact decimals, null if any input is null.

    With ``decimal(12,2)`` money and integer quantities the result is
    ``decimal(24,2)``, wide enough that no value can overflow.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    c = F.col(unit_cost) if isinstance(unit_cost, str) else unit_cost
    return (a - q * c).cast("decimal(24,2)")


def total(c: Column | str) -> Column:
    """Sum of a money column as ``decimal(38,2)``; nulls skipped, null if all null."""
    return F.sum(c).cast(TOTAL)


def total_or_zero(c: Column | str) -> Column:
    """Sum as ``decimal(38,2)`` that is 0 when no value qualifies."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def mean_as_double(c: Column | str) -> Column:
    """Average of non-null values as a double, from an exact sum and a count."""
    return F.sum(c).cast("double") / F.count(c)


def relative_difference(ours: Column | str, other: Column | str) -> Column:
    """``|ours - other| / max(|ours|, 1)`` as a double; null when either is null."""
    o = F.col(ours) if isinstance(ours, str) else ours
    t = F.col(other) if isinstance(other, str) else other
    return F.abs(o - t).cast("double") / F.greatest(F.abs(o).cast("double"), F.lit(1.0))


def round_half_up_cents(c: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(12,2)``."""
    return F.round(c, 2).cast("decimal(12,2)")
