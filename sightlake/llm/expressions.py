"""Helpers for expressions built from higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in the body uses it.

    Aggregating an empty array passes the initial value straight to the finish function without allocating.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))
