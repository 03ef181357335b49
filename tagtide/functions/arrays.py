"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    An expression referenced directly inside an array lambda is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_terms(tokens: Column) -> Column:
    """Return each row's term frequencies as ``array<struct<term, tf>>``."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        indices = F.transform(sorted_tokens, lambda _, i: i)
        run_ends = F.filter(
            indices, lambda i: ~sorted_tokens[i].eqNullSafe(F.get(sorted_tokens, i + 1))
        )
        return bind_once(
            run_ends,
            lambda ends: F.transform(
                ends, lambda _, i: encode_run(sorted_tokens, ends, i)
            ),
        )

    def encode_run(sorted_tokens: Column, run_ends: Column, i: Column) -> Column:
        length = run_ends[i] - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        return F.struct(
            sorted_tokens[run_ends[i]].alias("term"), length.cast("long").alias("tf")
        )

    return bind_once(F.sort_array(tokens), run_length_encode)
