"""Arithmetic on ``array<double>`` vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.arrays import bind_once


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. The zero vector is returned unchanged."""

    def divide_by_norm(norm: Column) -> Column:
        return F.when(norm > 0, F.transform(vector, lambda x: x / norm)).otherwise(
            vector
        )

    return bind_once(F.sqrt(squared_norm(vector)), divide_by_norm)


def is_valid_vector(vector: Column, dims: int) -> Column:
    """Return whether a vector consists of exactly ``dims`` finite, non-null values."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (F.array_size(vector) == dims) & all_finite
