"""Test the corpus jobs against their SQL definitions and the pipeline on synthetic cases."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodtape.cli import main
from moodtape.llm.jobs import JOBS, fit_quality_model, read_table
from moodtape.sources import scratch
from moodtape.sql_definitions import list_definitions, build_sql
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, random_text, table
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", sorted(set(JOBS) & set(list_definitions())))
def test_job_matches_sql_definition(spark, tiny_dir, name):
    with duckdb.connect() as db:
        for source in ("documents", "benchmark", "embeddings", "pages"):
            db.read_parquet(f"{tiny_dir}/{source}.parquet").create_view(source)
        expected = db.sql(build_sql(name)).to_arrow_table()
    result = JOBS[name](spark, tiny_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_cli_saves_result(spark, tiny_dir, tmp_path):
    assert (
        main(["exact_top_k", tiny_dir, "--k", "2", "--save", f"{tmp_path}/top"], JOBS)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").agg(F.max("rank")).first()[0] == 2


def test_each_stage_handles_its_synthetic_case_and_preserves_schema(spark, sample_dir):
    positive_labels = read_table(spark, sample_dir, "labels").filter("quality = 1")
    pipeline_output = corpus_pipeline.run(spark, sample_dir)
    unchanged = read_table(spark, sample_dir, "documents").join(
        pipeline_output, "doc_id"
    )
    unchanged = unchanged.filter("sha2(text, 256) = decoded_sha256 AND n_chars > 2000")
    clean_docs = unchanged.join(positive_labels, "doc_id").sort("doc_id")
    first, second, third = (row.text for row in clean_docs.take(3))
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    # The credential is made up for this test.
    input_texts = [
        first,
        "BUY!! NOW!! " * 200,
        f"Also {first}",
        f"{second} {benchmark_text}",
    ]
    input_texts += [f"{third} password=madeup123"]
    docs = table(
        spark, [*enumerate(input_texts), *EDGE_CASE_ROWS], "doc_id long, text string"
    )
    docs = docs.withColumns(
        {"n_chars": F.length("text"), **{n: F.lit(n) for n in CONFLICTING_COLUMNS}}
    )

    remaining_ids, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        docs = scratch.store(stage(spark, docs, sample_dir))
        remaining_ids.append(
            sorted(row.doc_id for row in docs.filter("doc_id < 100").collect())
        )
    assert remaining_ids == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    expected_texts = {0: first, 4: f"{third} password=<SECRET>"}
    assert_same_rows(
        docs.filter("doc_id < 100").select("doc_id", "decoded_sha256"),
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text in expected_texts.items()
        ],
    )


def test_each_stage_handles_empty_input(spark, tiny_dir):
    docs = scratch.store(read_table(spark, tiny_dir, "documents").limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny_dir).collect() == []


def test_each_stage_handles_null_empty_duplicate_and_very_long_rows(spark, tiny_dir):
    rows = [*EDGE_CASE_ROWS, (1, random_text("long", 150_000))]
    docs = scratch.store(table(spark, rows, "doc_id long, text string"))
    outputs = {
        name: stage(spark, docs, tiny_dir) for name, stage in corpus_pipeline.STAGES
    }
    scored = fit_quality_model(spark, tiny_dir).score(docs).collect()
    assert_same_rows(
        outputs["quality"], [row[:2] for row in scored if row.score >= 0.7]
    )
    assert_same_rows(outputs["near_dedup"], [rows[i] for i in (0, 3, 5, 7, 8, 9)])
    assert_same_rows(outputs["decontamination"], rows)
    assert_same_rows(outputs["secrets"], rows)
    digests = [
        (n, hashlib.sha256((text or "").encode()).hexdigest()) for n, text in rows
    ]
    assert_same_rows(outputs["bpe"].select("doc_id", "decoded_sha256"), digests)
