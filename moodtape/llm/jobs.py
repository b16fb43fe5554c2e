"""Jobs that run the corpus operators on a data directory. Each returns a compact audit DataFrame.

The directory holds the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import new_scratch_folder, repartition_small_scan
from moodtape.llm.batches import SLICE_BYTES
from moodtape.llm.bpe import Tokenizer
from moodtape.llm.corpus import semi_join_docs, anti_join_docs
from moodtape.llm.decontamination import mark_contamination
from moodtape.llm.importance import Gains, Resampling, fit_and_rank, rank_by_gains
from moodtape.llm.near_duplicates import find_duplicate_clusters
from moodtape.llm.order_minhash import OrderMinHash
from moodtape.llm.quality import MAX_EXAMPLES, QualityModel
from moodtape.llm.secret_scan import BASE_RULES, find_secrets
from moodtape.llm.sharding import assign_shards, write_shards
from moodtape.llm.simhash import MAX_HAMMING_DISTANCE, SHINGLE_WORDS, find_components
from moodtape.llm.substrings import remove_duplicate_substrings
from moodtape.llm.token_counts import length_histogram
from moodtape.llm.top_k import quantise, top_inner_products
from moodtape.llm.vector_codes import ProductQuantiser
from moodtape.llm.warc import WebArchive
from moodtape.operators.joins import salted_join
from moodtape.sources import scratch
from moodtape.sources.outputs import Outputs

QUALITY_THRESHOLD = 0.7

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, setting the session's Arrow batch size to `SLICE_BYTES` if it is unset."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SLICE_BYTES)
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the quality model, holding out a deterministic quarter of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityModel.fit(
        _read_documents(spark, data_dir), train_labels, max_examples
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's packed token ids, token count, and digests of ids and decoded bytes."""
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        "trip.n_tokens",
        F.sha2("trip.packed_ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.packed_ids",
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove duplicate substrings and return each document's word counts and output digest."""
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count documents by token length, with quantiles and totals for every context limit."""
    return length_histogram(
        _read_documents(spark, data_dir), Tokenizer(spark, rank_file)
    )


def decontamination(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Count, per document, the words that overlap the benchmark and the items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(
        _read_documents(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Fit the quality model on the labels and score every document."""
    scored = fit_quality_model(spark, data_dir, max_examples).score(
        _read_documents(spark, data_dir)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the top k inner products for each vector whose id is a multiple of `every`."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    return encode_documents(
        _read_documents(spark, data_dir), Tokenizer(spark, rank_file)
    ).drop("packed_ids")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed web archive, and read each back by its URL."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, output_dir or new_scratch_folder(spark))
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def even_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Bin-pack documents into shards of similar byte size, and write them if `output_dir` is set.

    `law` names the balancing metric. `grown_shard` is always null: unlike key-based partitioning,
    bin packing doesn't determine where a row would go if a shard were added.
    """
    docs = read_table(spark, data_dir, "documents")
    assignment = assign_shards(docs, n_shards)
    if output_dir:
        write_shards(docs, assignment, output_dir)
    metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with a count for each kind in `BASE_RULES`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_listed(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return find_duplicate_clusters(_read_documents(spark, data_dir), method).drop(
        "digest"
    )


def compress_vectors(
    spark: SparkSession,
    data_dir: str,
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    output_dir: str | None = None,
    codebooks_path: str | None = None,
) -> DataFrame:
    """Product-quantise vectors to one byte per subvector and report error per vector and label.

    If `output_dir` is set, writes the `codes` and `codebooks` tables. Pass `codebooks_path` to
    reuse saved codebooks instead of fitting, so that new codes are compatible with existing ones.
    """
    vectors = repartition_small_scan(read_table(spark, data_dir, "embeddings"))
    if codebooks_path:
        quantiser = ProductQuantiser.from_table(spark.read.parquet(codebooks_path))
    else:
        quantiser = ProductQuantiser.fit(vectors, n_parts, n_entries, rounds)
    # Wrap the label in a struct to make the join key null-safe.
    label_key = F.struct("label").alias("label")
    codes = scratch.store(
        quantiser.encode(vectors).select("vec_id", "code", "error", label_key)
    )
    if output_dir:
        outputs = Outputs(spark, output_dir)
        outputs.store("codebooks", quantiser.as_table(spark))
        outputs.store("codes", codes.select("vec_id", "code"))
    totals = codes.groupBy("label").agg(
        F.count("*").alias("n"), F.sum("error").alias("label_error")
    )
    totals = scratch.store(totals)
    codebooks_csv = ",".join(map(str, quantiser.codebooks.ravel().tolist()))
    return salted_join(
        codes, totals, "label", sizes=totals.select("label", "n")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def importance_draw(
    spark: SparkSession,
    data_dir: str,
    method: Resampling = Resampling(),
    output_dir: str | None = None,
    gains_path: str | None = None,
) -> DataFrame:
    """Weight every document by its similarity to the benchmark and rank the sampled documents.

    If `output_dir` is set, writes the sample with all its columns as `drawn_documents`, along with
    the `gains`. Pass `gains_path` to reuse saved gains instead of fitting, so that new scores are
    comparable with those of previous runs.
    """
    docs = _read_documents(spark, data_dir)
    if gains_path:
        gains = Gains.from_table(spark.read.parquet(gains_path))
        ranked = rank_by_gains(docs, gains, method)
    else:
        gains, ranked = fit_and_rank(
            docs, read_table(spark, data_dir, "benchmark"), method
        )
    if output_dir:
        sampled = semi_join_docs(
            read_table(spark, data_dir, "documents"), ranked.dropna(subset="rank")
        )
        outputs = Outputs(spark, output_dir)
        outputs.store("drawn_documents", sampled)
        outputs.store("gains", gains.as_table(spark))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def simhash_components(
    spark: SparkSession,
    data_dir: str,
    distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    output_dir: str | None = None,
    fingerprints_path: str | None = None,
) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component of similar fingerprints.

    If `output_dir` is set, writes the first document of each connected component with all its
    columns as `distinct_documents`, along with the `fingerprints`. Pass `fingerprints_path` to
    deduplicate incrementally against previous documents without reading their texts: a new
    document is kept only if it is connected to none of them.
    """
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    previous = spark.read.parquet(fingerprints_path) if fingerprints_path else None
    components = find_components(
        _read_documents(spark, data_dir), distance, shingle_words, previous
    )
    if output_dir:
        outputs = Outputs(spark, output_dir)
        docs = read_table(spark, data_dir, "documents")
        outputs.store(
            "distinct_documents",
            anti_join_docs(docs, components.filter("NOT is_first")),
        )
        components = outputs.store("fingerprints", components)
    return components.select("doc_id", fingerprint_hex, "component_id")


JOBS = {
    job.__name__: job
    for job in (
        substring_dedup,
        token_counts,
        decontamination,
        quality_scores,
        exact_top_k,
        bpe_round_trip,
        warc_round_trip,
        even_shards,
        near_duplicate_classes,
        secret_spans,
        compress_vectors,
        importance_draw,
        simhash_components,
    )
}
