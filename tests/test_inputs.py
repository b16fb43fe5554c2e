"""Tests for incomplete inputs and for jobs that read the output of upstream jobs."""

import random

import pytest
from pyspark.sql import functions as F

from moodtape.catalog import JOBS
from moodtape.config import Setting
from moodtape.errors import StudyError
from moodtape.sources import feed
from moodtape.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    day,
    to_sorted_pandas,
    report_rows,
    utc,
    write_study,
    write_table,
)

DUMP_COLUMNS_SQL = (
    "'p' id, 'aaa good' title, '' selftext, 1L score, 0L num_comments, 'hub' subreddit"
)
PERIOD = ("p", day(1), day(90), 1)


@pytest.mark.parametrize("kind", ["parquet", "json", "csv"])
def test_dump_requires_key_columns_but_not_fetched_at(spark, tmp_path, kind):
    posts = spark.sql(
        f"SELECT {DUMP_COLUMNS_SQL}, timestamp_seconds(1722556799) created_utc"
    )
    posts.write.save(f"{tmp_path}/posts.{kind}", kind, header=True)
    write_table(tmp_path / "lexicon.parquet", "lexicon", [("good", 2.0)])
    write_table(tmp_path / "word_lists.parquet", "word_lists", [])
    assert_same_rows(JOBS["score_posts"](spark, str(tmp_path)), [("p", 0.4588)])
    posts.drop("subreddit").write.save(
        f"{tmp_path}/lacking/posts.{kind}", kind, header=True
    )
    with pytest.raises(StudyError, match="subreddit"):
        Inputs(spark, f"{tmp_path}/lacking").table("posts")


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_missing_fetched_at_column_defaults_to_epoch_per_file(spark, tmp_path, kind):
    dump_df = spark.sql(
        f"SELECT {DUMP_COLUMNS_SQL}, timestamp_seconds(100) created_utc"
    )
    edited_df = dump_df.withColumns(
        {"title": F.lit("edit"), "fetched_at": F.timestamp_seconds(F.lit(200))}
    )
    for df in (dump_df, edited_df, dump_df):
        df.write.save(f"{tmp_path}/posts.{kind}", kind, "append")
    actual = Inputs(spark, str(tmp_path)).table("posts")
    expected = [("aaa good", 0), ("aaa good", 0), ("edit", 200)]
    assert_same_rows(actual.select("title", F.unix_seconds("fetched_at")), expected)

    valid_files = set(tmp_path.glob("*/part-*"))
    partially_null_df = edited_df.unionByName(
        dump_df, allowMissingColumns=True
    ).coalesce(1)
    partially_null_df.write.save(f"{tmp_path}/posts.{kind}", kind, "append")
    (invalid_file,) = set(tmp_path.glob("*/part-*")) - valid_files
    with pytest.raises(
        StudyError, match=f"{invalid_file.name} has rows without .*fetched_at"
    ):
        Inputs(spark, str(tmp_path)).table("posts")


def test_csv_input_parses_arrays_and_rejects_invalid_numbers(spark, tmp_path):
    assets = 'asset,ticker,subreddits,keywords\nA,,a;b,"[""s&p, 5""]"\n'
    (tmp_path / "assets.csv").write_text(assets)
    (tmp_path / "lexicon.csv").write_text("token,valence\ngood,much\n")
    inputs = Inputs(spark, str(tmp_path))
    assert_same_rows(inputs.table("assets"), [("A", None, ["a", "b"], ["s&p, 5"])])
    with pytest.raises(StudyError, match="Record 1 of lexicon.csv .* valence is much"):
        inputs.table("lexicon")


def test_high_precision_fractional_seconds_are_truncated(spark):
    payload = '{"id": "p", "subreddit": "hub", "created_utc": 1722556799.99999999}'
    lines = spark.sql("SELECT 1L line_id, now() fetched_at, ? payload", [payload])
    assert_same_rows(
        feed.parse_lines(lines).select("created_utc"), [(utc("2024-08-01 23:59:59"),)]
    )


def test_empty_period_name_is_preserved_on_write_and_rebuild(spark, tmp_path):
    data_dir = write_study(
        tmp_path,
        posts=[("p", "aaa", None, 0, 0, utc("2024-08-02"), "hub", utc("2024-08-02"))],
        assets=[("A", "A", ["hub"], ["aaa"])],
        study_periods=[("", *PERIOD[1:])],
    )
    row = ("A", "", day(2), 1, 0.0)
    out_dir = f"{tmp_path}/out"
    assert_same_rows(JOBS["build_sentiment"](spark, data_dir, out_dir), [row])
    assert_same_rows(JOBS["rebuild_period"](spark, data_dir, out_dir), [(*row, True)])


def test_dashboard_export_retires_files_of_removed_assets(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    for i, assets in enumerate(["AB", "A", "A"]):
        archive = [(asset, "p", day(1), 0.5) for asset in assets]
        tables = {"study_periods": [PERIOD], "sentiment_archive": archive}
        JOBS["export_dashboard_files"](
            spark, write_study(tmp_path / str(i), **tables), out_dir
        )
    assert report_rows(spark, out_dir, "retired_files") == [
        ("daily_sentiment_B_full.csv",)
    ]
    assert_same_rows(
        JOBS["list_assets"](spark, "", f"{out_dir}/dashboard"), [("A", False, 1)]
    )


def test_backtest_raises_when_merged_periods_have_no_sentiment(spark, tmp_path):
    archive = [("A", "unmerged", day(1), 0.5)]
    data_dir = write_study(tmp_path, study_periods=[PERIOD], sentiment_archive=archive)
    with pytest.raises(StudyError, match="no sentiment"):
        JOBS["backtest_daily"](spark, data_dir)


def test_post_files_to_dashboard_and_reports_end_to_end(spark, tmp_path):
    rng = random.Random(1)
    out_dir = f"{tmp_path}/out"
    folder = tmp_path / "files"
    dates = [day(i) for i in range(1, 41)]
    texts = [rng.choice(["good", "bad\r\n", ' a, "b"\rgood good']) for _ in dates]
    closes = [rng.uniform(90, 110) for _ in dates]
    escaped_texts = [text.replace('"', '""') for text in texts]
    folder.mkdir()
    (folder / "posts_A_p.csv").write_text(
        "title,created_utc\ngood,\n"
        + "".join(f'"{t}",{d} 12:00:00\n' for t, d in zip(escaped_texts, dates))
    )
    (folder / "a_prices.csv").write_text(
        "Date,Close,High,Low,Open,Volume\n"
        + "".join(f"{date},{close},1,1,1,1\n" for date, close in zip(dates, closes))
    )
    data_dir = write_study(
        tmp_path / "data",
        assets=[("A", "A", [], []), ("B", "B", [], [])],
        price_bars=[
            ("A", d, c, c, c, c, 1, utc("2025-01-01")) for d, c in zip(dates, closes)
        ],
        study_periods=[PERIOD],
        strategy_params=[(1, -0.3, 0.6, True, True, -0.5)],
        lexicon=[("good", 2.0), ("bad", -2.5)],
    )

    JOBS["score_post_files"](spark, data_dir, out_dir, str(folder))
    assert report_rows(spark, out_dir, "file_scores") == [("41", "1", "40")]
    output_csv = "".join(
        p.read_bytes().decode() for p in tmp_path.glob("out/scored_post_files/*.csv")
    )
    assert all(f'"{text}"' in output_csv for text in escaped_texts)

    job_kwargs = {"sentiment_path": f"{out_dir}/file_sentiment", "asset": "A"}
    metrics = JOBS["backtest_metrics"](spark, data_dir, **job_kwargs).first()
    params = Setting(enable_short=True, short_threshold=-0.5)
    dashboard = to_sorted_pandas(
        JOBS["dashboard_report"](spark, data_dir, setting=params, **job_kwargs), "date"
    )
    assert len(dashboard) == metrics.n_days == 39 and set(dashboard.position) == {
        -1,
        0,
        1,
    }
    assert (
        dashboard.total_return[0]
        == metrics.total_return
        == dashboard.cum_strategy.iloc[-1] - 1
    )
    assert (dashboard.position_level.notna() == (dashboard.position != 0)).all()
    with pytest.raises(StudyError, match="B is empty"):
        JOBS["backtest_daily"](spark, data_dir, **job_kwargs | {"asset": "B"})

    JOBS["aggregate_daily_sentiment"](
        spark, "", out_dir, f"{out_dir}/scored_post_files"
    )
    input_paths = f"{out_dir}/market_sentiment", f"{folder}/a_prices.csv"
    report = to_sorted_pandas(
        JOBS["file_reports"](spark, "", out_dir, *input_paths), "date"
    )
    assert (
        report.ret.tolist() == dashboard.ret.tolist()
        and (report.anomaly == -1).sum() == 4
    )
    assert report.pearson_ret[0] == pytest.approx(
        dashboard.avg_sentiment.corr(dashboard.ret)
    )


def test_collector_folder_to_period_backtest_end_to_end(spark, tmp_path):
    rng = random.Random(2)
    out_dir = f"{tmp_path}/out"
    folder = tmp_path / "files"
    titles = {day(i): rng.choice(["good", "bad"]) for i in range(1, 32)}
    closes = {date: rng.uniform(90, 110) for date in list(titles)[:30]}
    posts = "id,title,created_utc,clean_text,sentiment,date\n"
    posts += "".join(
        f"x,{title},{date} 12:00:00,stale,9,{date}\n" for date, title in titles.items()
    )
    bars = "".join(f"{date},{close},1\n" for date, close in closes.items())
    files = {
        **{
            f"forum.{series}.csv": posts
            for series in ("A_p", "A_ready", "A_void", "B_p")
        },
        "daily_sentiment_A_ready.csv": f"date,avg_sentiment\n{day(1)},0.5\n{day(1)},\n",
        "daily_sentiment_A_void.csv": "",
        "daily_sentiment_A_full.csv": f"date,avg_sentiment\n{day(1)},0.5\n",
        "a_prices.csv": f"Date,Close,Volume\n,A,A\n{bars}{day(30)},1,\n",
    }
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(content)
    data_dir = write_study(tmp_path / "data", lexicon=[("good", 2.0), ("bad", -2.5)])

    result = JOBS["post_files_to_backtest"](
        spark, data_dir, out_dir, str(folder), "forum."
    )
    scores = {
        date: {"good": 0.4588, "bad": -0.5423}[title] for date, title in titles.items()
    }
    expected = [
        (asset, "p", date, score, asset == "A" and day(1) < date < day(30))
        for asset in "AB"
        for date, score in scores.items()
    ]
    expected.append(("A", "ready", day(1), None, False))
    assert_same_rows(result.select(result.columns[:5]), expected)
    complete_days = to_sorted_pandas(result.where("complete"), "date")
    assert complete_days.cum_buy_hold.iloc[-1] == pytest.approx(
        closes[day(29)] / closes[day(1)]
    )
    skipped = [("A", "ready", "unusable"), ("A", "void", "empty"), ("B", "p", "empty")]
    assert report_rows(spark, out_dir, "skipped_series") == skipped

    paths = {
        "sentiment_path": f"{out_dir}/folder_sentiment",
        "prices_path": f"{out_dir}/folder_prices",
    }
    single_period_df = JOBS["period_backtest"](
        spark, "", asset="A", period="p", **paths
    )
    assert_same_rows(
        single_period_df.drop("alert", "strategy_return"),
        result.dropna().drop("complete"),
    )
    with pytest.raises(StudyError, match="Z in p is empty"):
        JOBS["period_backtest"](spark, "", asset="Z", period="p", **paths)
