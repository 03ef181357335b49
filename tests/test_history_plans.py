"""Tests that full-history jobs avoid map-side sorts and shuffle the history at most once."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from tagtide import execution
from tagtide.operators.history import get_latest_questions
from tagtide.plans import history, ingestion
from tests.compare import rows
from tests.executed import capture_executed_plans
from tests.tables import day


def capture_write_plan_steps(spark, action, table_name: str) -> list[str]:
    """Return the physical operators of the query that wrote the table, from last to first."""
    target_pattern = rf"Arguments: file:\S*/{table_name}\.parquet[,/]"
    (plan,) = (
        plan
        for plan in capture_executed_plans(spark, action)
        if re.search(target_pattern, plan)
    )
    tree = plan.partition("\n\n")[0].partition("== Initial Plan ==")[0]
    return re.findall(r"(\w+) +\(\d+\)", tree)


def test_repair_shuffles_and_sorts_history_once(spark, odd_dir, out):
    steps = capture_write_plan_steps(
        spark,
        lambda: history.repair_doubled_snapshots(spark, odd_dir, out),
        "repaired_questions",
    )
    assert [step for step in steps if step in ("Sort", "Exchange")] == [
        "Sort",
        "Exchange",
    ]


def test_enable_concurrent_writers_is_idempotent_and_respects_session_config(
    spark, settings
):
    for _ in range(2):
        execution.enable_concurrent_writers(spark)
        assert spark.conf.get(execution.MAX_WRITERS_CONFIG_KEY) == str(
            execution.OPEN_FILES
        )
    settings({execution.MAX_WRITERS_CONFIG_KEY: "0"})
    execution.enable_concurrent_writers(spark)
    assert spark.conf.get(execution.MAX_WRITERS_CONFIG_KEY) == "0"
    assert spark.conf.get(execution.MAX_WRITERS_CONFIG_KEY, None) == "0"


def test_latest_questions_aggregate_before_sort_and_preserve_extreme_view_counts(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    snapshots = [
        (1, 1, max_long),
        (1, 2, None),
        (2, 2, None),
        (2, 2, min_long),
        (3, 1, max_long),
        (3, 1, max_long - 1),
    ]
    columns = zip(
        *(
            (key, "a", "title", day(day_number), views)
            for key, day_number, views in snapshots
        )
    )
    names = ["question_id", "queried_tag", "title", "snapshot_date", "view_count"]
    latest_df = get_latest_questions(
        spark.createDataFrame(pa.table(list(columns), names))
    )
    plan = latest_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange") :]
    assert rows(latest_df, "question_id", "first_seen", "last_seen", "view_count") == [
        (1, day(1), day(2), None),
        (2, day(2), day(2), min_long),
        (3, day(1), day(1), max_long),
    ]


@pytest.fixture
def one_large_file(odd_dir, monkeypatch):
    """Set the row group size just below the size of the single question history file."""
    size = Path(odd_dir, "questions.parquet").stat().st_size
    monkeypatch.setattr(execution, "ROW_GROUP_BYTES", size - 1)


def test_snapshot_replacement_gives_same_result_without_shuffle(
    spark, odd_dir, out, request
):
    def replace_snapshots(output_dir: str) -> None:
        results.append(
            rows(ingestion.replace_question_snapshots(spark, odd_dir, output_dir))
        )

    results = []
    replace_snapshots(f"{out}/shuffled")
    request.getfixturevalue("one_large_file")
    steps = capture_write_plan_steps(
        spark, lambda: replace_snapshots(f"{out}/as_scanned"), "questions"
    )
    assert not {"Exchange", "Sort"} & set(steps)
    assert results[0] and results[0] == results[1]
