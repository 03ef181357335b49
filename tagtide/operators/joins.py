"""Skew-resistant joins.

Adaptive query execution balances a join by input size, and only in some plans and configurations.
In a many-to-many join output size dominates, so hot keys must be split under any session config.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, fits_broadcast, materialize

# Average number of rows per tile from each side, for a single join key.
TILE = 1024
# A key is hot if its row count exceeds both ROWS_PER_SALT and total rows / MAX_HOT_KEYS.
ROWS_PER_SALT, MAX_HOT_KEYS = 100_000, 20_000


def salted_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a materialized table with few rows per key.

    A small ``lookup`` is broadcast. Otherwise ``df``, which must be cheap to re-read, is counted
    by key. Rows with a hot key are salted by a hash of their content, so that task retries are
    deterministic, and the lookup rows are replicated for each salt. Only the hot keys are
    broadcast, and there are at most ``MAX_HOT_KEYS`` of them.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_key_threshold = max(ROWS_PER_SALT, df.count() / MAX_HOT_KEYS)
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / hot_key_threshold).alias("n_salts")
    )
    hot_keys = F.broadcast(salt_counts.filter(F.col("n_salts") > 1))
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def bounded_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner-join at full parallelism on keys that are known to have few rows each.

    An explicit partition count prevents Spark from coalescing partitions with little input.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(num_partitions, *keys) for side in (left, right))
    return left.join(right.hint("merge"), list(keys))


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on an arbitrarily skewed ``key``, which must be the only shared column.

    Each hot key is split into a grid of tiles: a left row is replicated across one grid row and a
    right row across one grid column, so every pair is matched in exactly one tile.
    """
    join_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    grid_sizes = materialize(
        join_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / TILE).alias("lines"),
            F.ceil(F.count_if(~F.col("is_left")) / TILE).alias("columns"),
        )
        .filter(F.greatest("lines", "columns") > 1)
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            side.join(broadcast_if_small(grid_sizes), key, "left")
            .fillna(1, ["lines", "columns"])
            .filter(F.col(replica_axis) > 0)
            .withColumn(hash_axis, F.pmod(F.xxhash64(*side.columns), F.col(hash_axis)))
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
            )
        )

    left_tiles = assign_tiles(left, "lines", "columns")
    right_tiles = assign_tiles(right, "columns", "lines")
    return bounded_join(left_tiles, right_tiles, key, "lines", "columns").drop(
        "lines", "columns"
    )
