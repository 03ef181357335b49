"""Select the top row per group using an aggregate.

Map-side partial aggregation avoids sending all rows of a skewed group to one task, as a window
would. The aggregate only orders ascending with nulls first, so these sort keys encode other orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc_numeric_sort_keys(value: Column) -> list[Column]:
    """Return descending, nulls-last sort keys. Unlike negation, bitwise NOT cannot overflow."""
    return [value.isNull(), F.bitwise_not(value)]


def desc_date_sort_keys(date_col: Column) -> list[Column]:
    return [F.coalesce(-F.unix_date(date_col), F.lit(2**31 - 1))]


def winner(sort_keys: Sequence[Column], columns: Sequence[str]) -> Column:
    """Aggregate to a struct with the ``columns`` of the first row in ``sort_keys`` order.

    Ties are broken by the values of ``columns``, in the order given.
    """
    return F.min(F.struct(*sort_keys, *columns))
