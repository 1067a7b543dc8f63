"""Combinators for boolean columns under SQL's three-valued logic."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND: true if all are true, false if any is false, else null."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR: true if any is true, false if all are false, else null."""
    return reduce(or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows where the condition is true; 0 if none match."""
    return F.sum(when(condition, amount).otherwise(0))
