"""Row numbering, top-k and exact percentiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import materialize

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row number in the given order.

    The sort is distributed, and only one count per partition is collected to the driver.
    """
    sorted_df = _sort_with_partition_positions(df, order_by, output_col)
    sizes = dict(sorted_df.groupBy("stretch").count().collect())
    counts = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = F.lit(list(accumulate(counts, initial=0))).cast("array<long>")
    return sorted_df.withColumn(
        output_col, offsets[F.col("stretch")] + F.col(output_col)
    ).drop("stretch")


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number within each group in the given order, and the ``group_size``.

    The sort is distributed, so a large group spans many partitions. The only window runs over one
    count per group and partition. The group columns must not be null.
    """
    sorted_df = _sort_with_partition_positions(df, [*group_cols, *order_by], output_col)
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("rows").over(group_window.orderBy("stretch")) - F.col("rows")
    partition_offsets = (
        sorted_df.groupBy(*group_cols, "stretch")
        .agg(F.count("*").alias("rows"), F.min(output_col).alias("start"))
        .select(
            *group_cols,
            "stretch",
            (rows_before - F.col("start")).alias("shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    numbered = sorted_df.join(partition_offsets, [*group_cols, "stretch"])
    return numbered.withColumn(output_col, F.col(output_col) + F.col("shift")).drop(
        "stretch", "shift"
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's ``group_size`` and the named nearest-rank percentiles of ``value_col``.

    Any other columns break ties, which lets a heavily skewed value span several partitions.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in (*group_cols, value_col)
    ]
    numbered = add_group_row_number(
        df, group_cols, [value_col, *tiebreak_cols], "place"
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_rank = (F.col("place") + 1) * 100 >= F.col("group_size") * percentile
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return numbered.groupBy(*group_cols, "group_size").agg(
        *(
            compute_percentile(percentile).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _sort_with_partition_positions(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort and materialize, adding each row's partition id (``stretch``) and position within it."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    return sorted_df.withColumns(
        {"stretch": partition_id, output_col: F.col(output_col) % (1 << _ROW_BITS)}
    )
