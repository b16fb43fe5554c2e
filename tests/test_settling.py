"""Tests for streaming state expiry, using synthetic posts and hand-computed expected results."""

import pytest

from moodtape.errors import StudyError
from moodtape.streaming.daily import stream_settled_sentiment
from moodtape.streaming.source import StreamSource
from tests.support import (
    assert_same_rows,
    day,
    report_rows,
    utc,
    write_study,
    write_table,
)

GOOD, BAD = 0.4588, -0.5423


def make_post(post_id: str, word: str, created_at: str, fetched_at: str) -> tuple:
    return (
        post_id,
        f"aaa {word}",
        None,
        0,
        0,
        utc(f"2024-{created_at}"),
        "hub",
        utc(f"2024-{fetched_at}"),
    )


@pytest.fixture
def study(tmp_path) -> str:
    lexicon = [("good", 2.0), ("bad", -2.5)]
    return write_study(
        tmp_path / "study", assets=[("A", "T", ["hub"], ["aaa"])], lexicon=lexicon
    )


def test_settled_posts_are_evicted_from_state_and_daily_results_persist(
    spark, study, tmp_path
):
    landing_dir = tmp_path / "landing"
    out_dir = f"{tmp_path}/out"

    def process_batch(batch_id: int, *posts: tuple):
        write_table(landing_dir / "posts" / f"{batch_id}.parquet", "posts", posts)
        return stream_settled_sentiment(
            spark, study, out_dir, StreamSource(str(landing_dir)), 2
        )

    def read_state_ids() -> set[str]:
        state = spark.read.format("statestore").load(f"{out_dir}/checkpoint/posts")
        return {row.id for row in state.select("key.id").dropna().collect()}

    original = make_post("p", "good", "08-01", "08-01")
    future_dated = make_post("x", "bad", "12-01", "08-02")
    result = process_batch(
        0, original, future_dated, make_post("q", "good", "08-03", "08-03")
    )
    assert_same_rows(
        result, [("A", day(1), 1, GOOD, False), ("A", day(3), 1, GOOD, False)]
    )
    assert read_state_ids() == {"p", "q"}

    edit_at_cutoff = make_post("p", "bad", "08-01", "08-03")
    late_edit = make_post("p", "good", "08-01", "08-03 00:00:00.000001")
    result = process_batch(
        1, edit_at_cutoff, late_edit, make_post("r", "good", "08-04", "08-04")
    )
    expected = [
        ("A", day(1), 1, BAD, True),
        *[("A", day(n), 1, GOOD, False) for n in (3, 4)],
    ]
    assert_same_rows(result, expected)
    assert read_state_ids() == {"q", "r"}

    assert_same_rows(
        process_batch(2, original, make_post("s", "good", "08-01 23:59:59", "08-02")),
        expected,
    )
    ignored_counts = [("early", "1"), ("late", "1"), ("out_of_order", "2")]
    assert report_rows(spark, out_dir, "ignored") == ignored_counts
    with pytest.raises(StudyError, match="after 2 days"):
        stream_settled_sentiment(
            spark, study, out_dir, StreamSource(str(landing_dir)), 3
        )


def test_empty_input_returns_empty_result(spark, study):
    assert stream_settled_sentiment(spark, study).isEmpty()
