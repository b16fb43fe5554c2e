"""Tests for measuring the late data lost by finalizing days early, using synthetic posts."""

from datetime import timedelta

from moodtape.plans.sentiment.jobs import settling_losses
from tests.support import assert_same_rows, utc, write_study

CREATED_AT = utc("2024-08-01 12:00")


def fetch(
    post_id: str, title: str, delay_days: int, microseconds: int = 0, score: int = 0
) -> tuple:
    fetched_at = CREATED_AT + timedelta(delay_days, microseconds=microseconds)
    return post_id, title, None, score, 0, CREATED_AT, "hub", fetched_at


def test_losses_for_late_posts_edits_and_reverted_edits(spark, tmp_path):
    posts = [fetch("prompt", "a", 0), fetch("prompt", "a", 3, score=9)]
    posts += [fetch("just late", "a", 1, 1)] * 2
    posts += [fetch("edited", "a", 1), fetch("edited", "b", 3)]
    posts += [
        fetch("restored", "a", 0),
        fetch("restored", "b", 2),
        fetch("restored", "a", 9),
    ]
    posts += [fetch("too early", "a", 0, -1)]
    expected = [
        (1, 6, 1, 1, 0.5),
        (2, 3, 0, 2, 0.5),
        (3, 1, 0, 1, 0.75),
        (9, 0, 0, 0, 1.0),
    ]
    assert_same_rows(
        settling_losses(spark, write_study(tmp_path, posts=posts)), expected
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert settling_losses(spark, write_study(tmp_path)).isEmpty()
