"""Let bindings for reusing an expensive value within a single expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An intermediate column is not enough: predicate pushdown inlines its expression at every
    reference, so a document would be parsed several times.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
