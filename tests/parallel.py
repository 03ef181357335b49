"""Helpers for simulating cluster execution and running test cases concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor

# Disable partition coalescing and automatic broadcast joins so that small tables keep multiple
# partitions and are shuffled like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


def run_cases_concurrently(run_case: Callable, cases: Iterable[Hashable]) -> Callable:
    """Run all cases in a thread pool, since a single job on small tables leaves most cores idle.

    Returns a lookup function that returns a case's result or re-raises its exception.
    """
    with ThreadPoolExecutor(8) as pool:
        futures = {case: pool.submit(run_case, case) for case in cases}
    return lambda case: futures[case].result()
