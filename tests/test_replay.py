"""Test that recorded fetches are replayed in tasks of bounded size."""

import json

from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.feeds import CRAWL_KEYS, QUESTION_FEED
from tagtide.sources import service
from tests.compare import rows
from tests.tables import day


def test_large_replay_is_split_into_bounded_tasks(spark, monkeypatch):
    # Synthetic payload: an empty last page, padded to a known size.
    payload = json.dumps({"items": [], "has_more": False}).ljust(1000)
    monkeypatch.setattr(service, "REPLAY_TASK_BYTES", 20 * len(payload))
    constants = {
        "queried_tag": "a",
        "snapshot_date": day(1),
        "page_no": 1,
        "payload": payload,
    }
    fetches_df = spark.range(1000).selectExpr("id AS fetch_id", "id AS crawl_id")
    fetches_df = materialize(
        fetches_df.withColumns({key: F.lit(value) for key, value in constants.items()})
    )
    cursors_df = fetches_df.selectExpr(*CRAWL_KEYS, "1L AS first_page", "250 AS pages")
    distributed_df = service.RecordedPageService(fetches_df, QUESTION_FEED).distribute(
        cursors_df
    )
    tasks_df = distributed_df.select(
        F.spark_partition_id().alias("task"), F.size("recorded").alias("pages")
    )
    pages_per_task = [count for _, count in rows(tasks_df.groupBy("task").sum("pages"))]
    assert sum(pages_per_task) == 1000 and max(pages_per_task) <= 40
