"""Helpers for inspecting executed Spark queries."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Call ``action`` and return the physical plan of each query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    action()
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(start_id + 1, run_marker_query())
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
