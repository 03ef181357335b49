import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagtide.operators.ranking import (
    exact_percentiles,
    add_global_row_number,
    add_group_row_number,
)
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key that spans all partitions and sorts between small groups."""
    return spark.range(1000).selectExpr(
        "id", "if(id % 10 = 0, id % 7, 3) AS team", "id % 13 AS x"
    )


def test_global_row_number_matches_unpartitioned_window(skewed):
    order_by = [F.desc("x"), "id"]
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)) - 1
    )
    assert rows(add_global_row_number(skewed, order_by, "place")) == rows(expected_df)


def test_group_row_number_matches_partitioned_window(skewed):
    order_by = [F.desc("x"), "id"]
    team_window = Window.partitionBy("team")
    row_number = F.row_number().over(team_window.orderBy(*order_by)) - 1
    expected_df = skewed.select("id", row_number, F.count("*").over(team_window))
    actual_df = add_group_row_number(skewed, ["team"], order_by, "place")
    assert rows(actual_df, "id", "place", "group_size") == rows(expected_df)


def test_percentiles_use_nearest_rank_method(spark):
    values_df = spark.range(1, 22).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS x"
    )
    result_df = exact_percentiles(values_df, ["n"], "x", {"p50": 50, "p90": 90})
    assert rows(result_df) == [
        (n, n, -(-n // 2), -(-9 * n // 10)) for n in range(1, 22)
    ]
