"""Let-binding for reusing an expensive column expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
