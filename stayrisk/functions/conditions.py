"""Helpers for building predicates and CASE WHEN expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_match(rules: Iterable[tuple[Column, Any]], default: Any) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``. Null conditions never match."""
    first_rule, *remaining_rules = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), remaining_rules, F.when(*first_rule)
    ).otherwise(default)
