"""Exact, order-independent sums and means of floating-point money amounts.

Summing doubles gives results that depend on the order of the additions, so the same job
could print different last digits on different partitionings. Amounts are summed as
DECIMAL(38,10) instead: decimal addition is exact, so partial sums combined on any number
of executors give one answer. The few amounts that this type can't hold (infinite, huge, or with
more than ten decimals) are summed as doubles beside them. NaN counts as missing, like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,10)"


def is_present(amount: Column) -> Column:
    """Whether an amount is neither NULL nor NaN."""
    return amount.isNotNull() & ~F.isnan(amount.cast("double"))


def amount_or_null(amount: Column) -> Column:
    """The amount as an exact decimal; NULL when it is NULL, NaN or no such decimal."""
    exact = amount.try_cast(EXACT_TYPE)
    return F.when(exact.cast("double") == amount.cast("double"), exact)


def rest_or_null(amount: Column) -> Column:
    """The amount as DOUBLE where :func:`amount_or_null` can't hold it; NULL for NULL and NaN."""
    return F.when(amount_or_null(amount).isNull() & is_present(amount), amount.cast("double"))


def total_of(exact: Column, rest: Column) -> Column:
    """The DOUBLE total of a sum of exact amounts and one of the rest; NULL when both are."""
    return F.coalesce(exact.cast("double") + rest, exact.cast("double"), rest)


def exact_sum(amount: Column) -> Column:
    """Sum of the amounts that are exact decimals; NULL when none."""
    return F.sum(amount_or_null(amount))


def present_count(amount: Column) -> Column:
    """Number of non-NULL, non-NaN amounts."""
    return F.count(F.when(is_present(amount), 1))


def total_amount(amount: Column) -> Column:
    """Sum of the non-NULL, non-NaN amounts as DOUBLE; NULL when none."""
    return total_of(exact_sum(amount), F.sum(rest_or_null(amount)))


def mean_of(total: Column, count: Column) -> Column:
    """``total / count`` as DOUBLE, NULL when ``count`` is zero."""
    return F.when(count > 0, total.cast("double") / count)


def exact_mean(amount: Column) -> Column:
    """Mean of the non-NULL, non-NaN amounts as DOUBLE; NULL when none."""
    return mean_of(total_amount(amount), present_count(amount))
