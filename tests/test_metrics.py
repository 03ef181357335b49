"""Test the daily metrics against hand-computed results."""

import pytest

from tagtide.plans import community, expertise, trends
from tagtide.sources.inputs import read_table
from tests.compare import rows
from tests.tables import single_column_rows, day, write_tables

# Question view counts per tag for three snapshots: the day before the baseline date,
# the baseline date, and the run date.
VIEWS = {
    "grows": ([1], [10, 20], [15, 25, 5]),
    "shrinks": ([], [40, 60], [45]),
    "blank": ([], [None], [7]),
    "new": ([], [], [9]),
    "gone": ([], [3, 4], []),
    "gap": ([2], [], [8]),
}


def history(input_dir, lag: int) -> str:
    questions = [
        {
            "question_id": 1,
            "view_count": views,
            "queried_tag": tag,
            "snapshot_date": day(day_number),
        }
        for tag, snapshots in VIEWS.items()
        for day_number, counts in zip((1, 2, 2 + lag), snapshots)
        for views in counts
    ]
    return write_tables(
        input_dir,
        questions=questions,
        watchlist=single_column_rows("tag", [*VIEWS, "grows"]),
    )


def test_view_deltas_are_absolute_skip_gaps_and_overwrite_only_their_date(
    spark, tmp_path, out
):
    input_dir = history(tmp_path / "in", lag=1)
    earlier_rows = [("grows", day(1), 29)]
    latest_rows = [("blank", day(2), 7), ("grows", day(2), 15), ("shrinks", day(2), 55)]
    assert (
        rows(trends.daily_view_delta(spark, input_dir, out, day=day(2))) == earlier_rows
    )
    for _ in range(2):
        assert rows(trends.daily_view_delta(spark, input_dir, out)) == latest_rows
    stored_df = read_table(spark, out, trends.VIEW_DELTA)
    assert rows(stored_df, "tag", "date", "delta") == sorted(earlier_rows + latest_rows)


def test_rerun_with_empty_input_deletes_rows_for_its_date(
    spark, tmp_path, empty_dir, out
):
    trends.view_delta_backfill(spark, history(tmp_path / "in", lag=1), out)
    assert rows(trends.daily_view_delta(spark, empty_dir, out, day=day(3))) == []
    assert rows(read_table(spark, out, trends.VIEW_DELTA), "date") == [(day(1),)]


def test_tag_missing_from_latest_snapshot_has_zero_questions(spark, tmp_path, out):
    input_dir = history(tmp_path / "in", lag=7)
    expected = [("blank", 0, 1), ("gone", 2, 0), ("grows", 1, 3), ("shrinks", 1, 1)]
    for _ in range(2):
        assert rows(trends.weekly_question_delta(spark, input_dir, out)) == [
            (tag, day(2), delta, total, day(9)) for tag, delta, total in expected
        ]


def test_community_share_accepts_staff_options_and_preserves_other_tags(
    spark, tmp_path, out
):
    names = [
        "ann",
        "ann",
        "ann",
        "bo",
        "corp fan",
        "Pat",
        "Pat",
        "cy (CORP)",
        None,
        None,
    ]
    answers = [
        {"owner_display_name": name, "queried_tag": tag, "snapshot_date": day(1)}
        for tag, authors in {"mixed": names, "nameless": [None]}.items()
        for name in authors
    ]
    input_dir = write_tables(tmp_path / "in", answers=answers)

    def compute_share(tag: str) -> list[tuple]:
        staff_options = {"roster": ["Pat"], "markers": ["CORP"]}
        return rows(
            community.community_share(spark, input_dir, out, tag=tag, **staff_options)
        )

    assert compute_share("nameless") == [(day(1), "nameless", None, 0.0, 0)]
    assert (
        compute_share("mixed")
        == compute_share("mixed")
        == [(day(1), "mixed", 60.0, 50.0, 3)]
    )
    assert read_table(spark, out, community.COMMUNITY_SHARE).count() == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_user_lookups_are_batched_by_daily_quota(spark, tmp_path):
    user_ids = range(-3, 200, 7)
    input_dir = write_tables(
        tmp_path,
        answers=single_column_rows("owner_user_id", [*user_ids, *user_ids, None]),
    )
    plan = rows(
        expertise.user_lookup_plan(spark, input_dir, quota=4),
        "user_id",
        "day_no",
        "slot",
    )
    assert plan == [
        (user_id, *divmod(index, 4)) for index, user_id in enumerate(user_ids)
    ]
