"""Invalid input files mixed with valid ones. All posts and file corruption are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodtape.catalog import JOBS
from moodtape.errors import StudyError
from moodtape.sources.inputs import Inputs
from moodtape.streaming.source import StreamSource
from tests.support import (
    assert_same_rows,
    day,
    report_rows,
    stop_before_publishing,
    utc,
    write_study,
    write_table,
)

NOON = utc("2024-08-01 12:00")
ROWS = {
    "posts": ("p", "good", None, 1, 0, NOON, "hub", NOON),
    "price_bars": ("T", day(1), 1.0, None, 1.0, 1.0, 1, NOON),
    "assets": ("A", None, ["hub"], ["aaa"]),
    "strategy_params": (1, -0.3, 0.6, True, False, -0.7),
    "study_periods": ("p", day(1), day(9), 1),
    "sentiment_archive": ("A", "p", day(1), 0.5),
}


def write_without_column(path: Path, table: str, column: str) -> None:
    write_table(path, table, [ROWS[table]])
    pq.write_table(pq.ParquetFile(path).read().drop_columns(column), path)


def read_reported_faults(spark, out_dir: str) -> dict[str, str]:
    rows = report_rows(spark, out_dir, "faulty_files")
    assert len(rows) == len({row[0] for row in rows})
    return {Path(file).name: problem for file, problem, _ in rows}


@pytest.mark.parametrize(
    "table, column",
    [
        ("posts", "selftext"),
        ("posts", "score"),
        ("price_bars", "high"),
        ("assets", "keywords"),
        ("strategy_params", "use_alerts"),
        ("study_periods", "priority"),
        ("sentiment_archive", "date"),
    ],
)
def test_missing_column_error_names_the_file(spark, tmp_path, table, column):
    folder = tmp_path / f"{table}.parquet"
    for i in range(3):
        write_table(folder / f"day {i}.parquet", table, [ROWS[table]])
    assert_same_rows(Inputs(spark, str(tmp_path)).table(table), [ROWS[table]] * 3)
    last_listed = max(list(folder.iterdir())[1:])
    write_without_column(last_listed, table, column)
    with pytest.raises(StudyError, match=f"{last_listed.name} .*{column}"):
        Inputs(spark, str(tmp_path)).table(table)


def test_extreme_values_and_partition_columns_pass_validation(spark, tmp_path):
    post = ("p", "\U0010ffff", None, 1 - 2**63, 7, NOON, "hub", NOON)
    write_table(
        path := tmp_path / "posts.parquet/num_comments=7/a.parquet", "posts", [post]
    )
    pq.write_table(pq.ParquetFile(path).read().drop_columns("num_comments"), path)
    actual = (
        Inputs(spark, str(tmp_path))
        .table("posts")
        .select("title", "score", "num_comments")
    )
    assert_same_rows(actual, [(post[1], post[3], 7)])


def test_stream_reports_invalid_files_once_and_ingests_corrected_files(spark, tmp_path):
    data_dir = write_study(tmp_path, lexicon=[("good", 2.0)])
    out_dir = f"{tmp_path}/out"
    folder = tmp_path / "landing" / "posts"
    other_fields = ROWS["posts"][1:]
    write_table(folder / "sound.parquet", "posts", [("a", *other_fields)])
    write_table(
        folder / "no id.parquet", "posts", [("b", *other_fields), (None, *other_fields)]
    )
    write_without_column(folder / "untitled.parquet", "posts", "title")
    args = (
        spark,
        data_dir,
        out_dir,
        StreamSource(str(folder.parent), skip_faulty_files=True),
    )
    with stop_before_publishing("faulty_files/batches"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS["stream_market_sentiment"](*args)
    assert_same_rows(JOBS["stream_market_sentiment"](*args), [(day(1), 1, 0.4588)])

    write_table(
        folder / "mended.parquet", "posts", [("b", *other_fields), ("p", *other_fields)]
    )
    assert_same_rows(JOBS["stream_market_sentiment"](*args), [(day(1), 3, 0.4588)])
    assert read_reported_faults(spark, out_dir) == {
        "no id.parquet": "has rows without a valid value in ['id']",
        "untitled.parquet": "lacks the columns ['title']",
    }


def test_malformed_json_raises_or_is_skipped(spark, tmp_path):
    data_dir = write_study(tmp_path, lexicon=[("good", 2.0)])
    out_dir = f"{tmp_path}/out"
    (folder := tmp_path / "landing" / "posts").mkdir(parents=True)
    post = {"id": "p", "title": "good", "subreddit": "hub", "created_utc": 1722556799}
    (folder / "sound.json").write_text(json.dumps(post))
    (folder / "cut.json").write_text(
        json.dumps(post | {"id": "q"}) + '\n{"id": "r", "tit'
    )
    (folder / "typed.json").write_text(json.dumps(post | {"id": "s", "score": "many"}))
    source_options = {"landing_dir": str(folder.parent), "landing_format": "json"}
    with pytest.raises(StudyError, match="cut.json has malformed"):
        JOBS["stream_market_sentiment"](
            spark, data_dir, out_dir, StreamSource(**source_options)
        )
    lenient_source = StreamSource(**source_options, skip_faulty_files=True)
    result = JOBS["stream_market_sentiment"](spark, data_dir, out_dir, lenient_source)
    assert_same_rows(result, [(day(1), 1, 0.4588)])
    assert set(read_reported_faults(spark, out_dir)) == {"cut.json", "typed.json"}


def test_csv_scoring_overwrites_only_its_own_output(spark, tmp_path):
    data_dir = write_study(tmp_path / "study", lexicon=[("good", 2.0)])
    input_csv = tmp_path / "texts.csv"
    input_csv.write_text("clean_text\ngood\n")
    for path, message in (
        (tmp_path, "the input"),
        (input_csv, "the input"),
        (data_dir, "holds assets"),
    ):
        with pytest.raises(StudyError, match=message):
            JOBS["score_clean_csv"](spark, data_dir, str(input_csv), str(path))
    for _ in range(2):
        JOBS["score_clean_csv"](spark, data_dir, str(input_csv), f"{tmp_path}/scored")
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/scored", header=True), [("good", "0.4588")]
    )
