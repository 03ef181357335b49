"""Union DataFrames with different schemas."""

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
