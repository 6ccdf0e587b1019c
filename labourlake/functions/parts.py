"""Column functions in Python that take a batch's values in small parts.

Spark hands Python up to 10,000 rows at a time. Parsed pages and documents take
far more memory as Python objects than as Arrow data, so only a part of them
exists at any time, however many rows a task has.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

ROWS_AT_ONCE = 64


def converted(batches: Iterator[pa.Array], convert: Callable, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    """``convert`` of each value, in arrays of few values."""
    for values in batches:
        for start in range(0, len(values), ROWS_AT_ONCE):
            yield pa.array([convert(value) for value in values.slice(start, ROWS_AT_ONCE).to_pylist()], arrow_type)


def value_udf(convert: Callable, returns, arrow_type: pa.DataType):
    """A column function that applies ``convert`` to one value after the other."""

    @F.arrow_udf(returns)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return converted(batches, convert, arrow_type)

    return column


# Executors may not have this package on their path; ship the helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
