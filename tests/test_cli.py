import json
from datetime import UTC, datetime

from tagtide.cli import build_parser, main
from tagtide.plans.trends import daily_view_delta
from tests.compare import rows
from tests.tables import day


def test_runs_job_with_options_and_saves_result(spark, odd_dir, out):
    main(
        [
            "daily_view_delta",
            "--data-dir",
            odd_dir,
            "--day",
            "2024-01-03",
            "--save-to",
            out,
        ]
    )
    expected = rows(daily_view_delta(spark, odd_dir, day=day(3)))
    assert expected and rows(spark.read.parquet(out)) == expected


def test_options_are_converted_to_parameter_types():
    def parse_args(*args: str):
        return build_parser().parse_args([*args, "--data-dir", "tables"])

    crawl_args = parse_args(
        "crawl_watchlist", "--fetch", "json:dumps", "--retry-failed"
    )
    assert (crawl_args.fetch, crawl_args.retry_failed) == (json.dumps, True)
    assert parse_args("community_share", "--roster", "A B", "C").roster == ["A B", "C"]
    assert parse_args("analyze_text", "--synonyms", '{"a": "b"}').synonyms == {"a": "b"}
    since = parse_args("assign_new_questions", "--new-since", "2023-05-01").new_since
    assert since == datetime(2023, 5, 1, tzinfo=UTC)
    assert "clusters" not in parse_args("cluster_topics")
