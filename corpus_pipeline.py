"""Five-stage pipeline that converts raw documents into training tokens.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `documents`,
`labels` and `benchmark`, and processes all of `docs`. All stages except the last preserve the input
columns. Null text is treated as empty, every row is a document regardless of its id, and empty
input produces empty output. Each text is processed whole, using up to 50 times its size in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import repartition_small_scan
from moodtape.llm.bpe import Tokenizer
from moodtape.llm.decontamination import remove_contaminated
from moodtape.llm.jobs import (
    QUALITY_THRESHOLD,
    encode_documents,
    fit_quality_model,
    read_table,
)
from moodtape.llm.near_duplicates import drop_near_duplicates
from moodtape.llm.secret_scan import redact_secrets
from moodtape.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return fit_quality_model(spark, sf_dir).keep_good(docs, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for modified documents."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    redacted_df = redact_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("doc"))
    )
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    doc = F.when(F.col("text") != F.col("doc.text"), updated_doc).otherwise(
        F.col("doc")
    )
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and the decoded text."""
    return encode_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch.temporary_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return scratch.store(final_stage(spark, docs, sf_dir))
