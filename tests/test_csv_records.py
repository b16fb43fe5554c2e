"""Test that CSV parsing is consistent across split sizes. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from moodtape.cluster import session_settings
from moodtape.errors import StudyError
from moodtape.functions import csv_text
from moodtape.plans.files import jobs
from moodtape.sources import csv_splits, formats
from tests.support import assert_same_rows, traffic, write_study

FAULTY_FILES = {
    "a_prices.csv": (
        "Date,Close\r\n,A\r\n2024-08-01,1\n\n2024-08-02 00:30:00+01:00,\r,2\nsoon,1,2\n",
        [(3, "repeated_date"), (3, "no_value"), (4, "bad_date")]
        + [(5, "bad_date"), (5, "field_count")],
    ),
    "b_prices.csv": (
        'date,Close\nx\n"1,2\n3\n',
        [(0, "no_date_column"), (1, "field_count"), (2, "open_quote")],
    ),
    "c_prices.csv": ("\n\nClose\r\n\r\n", [(0, "empty_file")]),
    "d_prices.csv": (",Open\n2024-08-01,1", [(1, "no_value")]),
    "daily_sentiment_A_p.csv": (
        'avg_sentiment,date\n1,\n"0.5","2024-08-01"\nNaN,2024-08-02\n1,2024-08-03 00:00:00\n',
        [(1, "bad_date"), (3, "no_value"), (4, "bad_date")],
    ),
    "notes 50%.csv": ('a,b\n5" disk,"x\r""y"",\n"z\n1\n', [(2, "field_count")]),
    "open.csv": ('"a,b\n1,2\n', [(0, "open_quote")]),
    "nothing.csv": ("", [(0, "empty_file")]),
    "other.CSV": ("", []),
}


@pytest.fixture(params=[7, 1 << 20])
def any_size(request, spark, monkeypatch):
    """Run each test with files treated as large (many splits) and as small (a single split)."""
    monkeypatch.setattr(csv_splits, "_ROW_BYTES", request.param)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_read_csv_handles_all_line_endings(spark, tmp_path, any_size):
    files = ["id,t\r1,x\r2,y\r", "id,t\n3,x\r\n", 'id,t\r\n4,"a\r\nb\r"\r\n']
    for i, content in enumerate(files):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    expected = [(1, "x"), (2, "y"), (3, "x"), (4, "a\r\nb\r")]
    assert_same_rows(
        formats.read_csv(spark, str(tmp_path), "id int, t string"), expected
    )


@pytest.mark.parametrize(
    "record, fault", [('2,"y', "open_quote"), ("2,y,z", "field_count")]
)
def test_error_identifies_malformed_record(spark, tmp_path, any_size, record, fault):
    (tmp_path / "part.csv").write_text(f'id,t\n1,"x\nx"\n{record}\n3,z\n')
    with pytest.raises(StudyError, match=f"Record 2 of part.csv .*{fault}"):
        formats.read_csv(spark, str(tmp_path), "id int, t string")


def test_records_and_numbering_match_csv_module(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "_ROW_BYTES", 0)
    rng, expected = random.Random(5), []
    for i in range(6):
        tokens = ['"', '"', '""', ",", ',"', "\n", "\r\n", "a", "b c", *"\r" * i]
        content = "".join(rng.choices(tokens, k=300)) + 'a"a\n'
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
        records = filter(None, csv.reader(io.StringIO(content, newline="")))
        expected += [(f"{i}.csv", *record) for record in enumerate(records)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        result = csv_splits.read_records(spark, str(tmp_path))
    cells = csv_text.parse_cells(result.line)
    assert_same_rows(result.select("file_name", "record_no", cells), expected)


def test_reports_same_faults_for_live_and_archived_files(spark, tmp_path):
    expected = [
        (name, *fault) for name, (_, faults) in FAULTY_FILES.items() for fault in faults
    ]
    files = [(name, content) for name, (content, _) in FAULTY_FILES.items()]
    study_dir = write_study(tmp_path / "study", csv_files=files)
    assert_same_rows(jobs.csv_record_faults(spark, study_dir), expected)
    (tmp_path / "live").mkdir()
    for name, content in files:
        (tmp_path / "live" / name).write_bytes(content.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 20}):
        assert_same_rows(
            jobs.csv_record_faults(spark, "", f"{tmp_path}/live"), expected
        )


@pytest.mark.parametrize("last", ["sentiment", "a.b"])
def test_scoring_preserves_other_csv_columns(spark, awkward_dir, tmp_path, last):
    header = ["", last, "a.b", "clean_text"]
    special_chars = ' "x",\\\r\n\rnull \U0001f680'
    scores = {
        "Very\xa0GOOD": 0.5095,
        "rock-solid a :)": 0.743,
        "good!": 0.0,
        " ": 0.0,
        "": 0.0,
    }
    records = [["NaN", "old", special_chars, text] for text in [*scores, ""]]
    with open(tmp_path / "texts.txt", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *records])
    for _ in range(2):
        total = jobs.score_clean_csv(
            spark, awkward_dir, f"{tmp_path}/texts.txt", f"{tmp_path}/out"
        )
    assert_same_rows(total, [(6,)])

    def with_score(cells: list, score: object) -> list:
        return (
            [cells[0], str(score), *cells[2:]]
            if last == "sentiment"
            else [*cells, str(score)]
        )

    actual = []
    for path in tmp_path.glob("out/*.csv"):
        output_header, *rows = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert output_header == with_score(header, "sentiment")
        actual += rows
    assert sorted(actual) == sorted(
        with_score(cells, scores[cells[3]]) for cells in records
    )


def test_scoring_rejects_csv_without_clean_text_column(spark, awkward_dir, tmp_path):
    (tmp_path / "texts.csv").write_text("title\ngood\n")
    with pytest.raises(StudyError, match="no clean_text column"):
        jobs.score_clean_csv(
            spark, awkward_dir, f"{tmp_path}/texts.csv", f"{tmp_path}/out"
        )


def test_writes_records_once_and_shuffles_only_split_boundaries(spark, tmp_path):
    records = [(n, f'line {n}\r\n"quoted",\n\nend') for n in range(5000)]
    with open(tmp_path / "part.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "t"), *records])
    settings = {
        "spark.sql.files.maxPartitionBytes": 50_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 101,
    }
    with session_settings(spark, settings), traffic(spark) as metrics:
        assert_same_rows(
            formats.read_csv(spark, str(tmp_path), "id int, t string"), records
        )
    assert (
        metrics["shuffled_rows"] < 100 and metrics["written_rows"] < len(records) + 100
    )
