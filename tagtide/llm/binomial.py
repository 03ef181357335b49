"""Column expressions for the binomial distribution."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_tail_p_value(events: Column, trials: Column, rate: float) -> Column:
    """Return the exact p-value P(X <= events) for the null hypothesis "true rate >= ``rate``".

    The p-value is at most ``d`` if and only if the Clopper-Pearson upper bound at confidence
    ``1 - d`` is at most ``rate``. Counts above the expected value are no evidence against the
    null hypothesis and return 1.

    Terms are summed in descending order, scaled by the largest. Terms beyond twelve standard
    deviations are negligible in double precision, so the cost is O(sqrt(trials)).
    """
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )

    def add_next_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * count / (trials - count + 1) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    tail_width = F.ceil(12 * F.sqrt(trials * (rate * (1 - rate)))) + 50
    counts = F.sequence(events, F.greatest(events - tail_width, F.lit(0)))
    initial_state = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    p_value = (
        F.exp(log_max_term) * F.aggregate(counts, initial_state, add_next_term)["total"]
    )
    return F.when(events <= trials * rate, p_value).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Return ln(n!), using Stirling's series (accurate to 13 digits) when n! overflows a long."""
    x = n.cast("double")
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
