"""Parse posts from a collector's raw JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.schemas import POST_FIELDS

ACCEPTED = "accepted"

# The year 2100 in epoch seconds. Larger timestamps are almost certainly in milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_800

# Read fields as variants, because a typed read would silently coerce 7 to "7".
_LINE_SCHEMA = "struct<" + ", ".join(f"{name}: variant" for name in POST_FIELDS) + ">"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cast_variant(value: Column, type_pattern: str, data_type: str) -> Column:
    """Cast a variant to `data_type` if its type matches `type_pattern`; otherwise return null."""
    return F.when(
        F.schema_of_variant(value).rlike(f"^({type_pattern})"),
        value.try_cast(data_type),
    )


def _parse_json_payload(lines_df: DataFrame) -> DataFrame:
    """Add `post`: the payload's fields if it is exactly one JSON object, else null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the
    payload is wrapped in an array whose second element must be a sentinel holding its hash.
    """
    payload_hash = F.xxhash64("payload")
    wrapped_payload = F.concat(
        F.lit("["),
        "payload",
        F.lit(',{"id":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    parsed_df = lines_df.withColumn(
        "values", F.from_json(wrapped_payload, f"array<{_LINE_SCHEMA}>", _STRICT_JSON)
    )
    sentinel_matches = F.get("values", 1)["id"].try_cast("long") == payload_hash
    return parsed_df.withColumn("post", F.when(sentinel_matches, F.get("values", 0)))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into the post's typed fields and a validation `status`.

    The status is 'accepted' or the first rejection reason. Only rejected lines keep their
    `payload`. Malformed lines never raise an error.
    """
    post = F.col("post")
    string_fields = ("id", "title", "selftext", "subreddit")
    typed_df = _parse_json_payload(lines_df).select(
        "line_id",
        "fetched_at",
        "payload",
        post.isNotNull().alias("well_formed"),
        *[
            _cast_variant(post[name], "STRING", "string").alias(name)
            for name in string_fields
        ],
        *[
            _cast_variant(post[name], "BIGINT", "long").alias(name)
            for name in ("score", "num_comments")
        ],
        _cast_variant(post["created_utc"], "BIGINT|DECIMAL|DOUBLE", "double").alias(
            "seconds"
        ),
        # Casting to double could round a high-precision fraction up to the next second.
        _cast_variant(post["created_utc"], "BIGINT|DECIMAL|DOUBLE", "long").alias(
            "whole_seconds"
        ),
    )
    whole_seconds = F.col("whole_seconds")
    is_valid_time = (
        whole_seconds.isNotNull()
        & (F.col("seconds") >= 0)
        & (whole_seconds < MAX_EPOCH_SECONDS)
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.coalesce("id", F.lit("")) == "", "no_id")
        .when(F.coalesce("subreddit", F.lit("")) == "", "no_subreddit")
        .when(~is_valid_time, "bad_time")
        .otherwise(ACCEPTED)
    )
    validated_df = typed_df.withColumns(
        {
            "status": status,
            "created_utc": F.timestamp_seconds(F.when(is_valid_time, whole_seconds)),
            "payload": F.when(status != ACCEPTED, F.col("payload")),
        }
    )
    return validated_df.select(
        *POST_FIELDS, "fetched_at", "line_id", "status", "payload"
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the posts from all accepted lines."""
    return parsed_df.filter(F.col("status") == ACCEPTED).drop("status", "payload")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw payload and rejection `reason`."""
    rejected_df = parsed_df.filter(F.col("status") != ACCEPTED)
    return rejected_df.select(
        "line_id", "fetched_at", "payload", F.col("status").alias("reason")
    )


def current_posts(parsed_df: DataFrame) -> DataFrame:
    """Return each post's latest accepted line by `fetched_at`; the highest `line_id` breaks ties."""
    accepted_df = accepted_lines(parsed_df)
    latest_record = F.max_by(
        F.struct(*accepted_df.drop("id").columns), F.struct("fetched_at", "line_id")
    )
    return (
        accepted_df.groupBy("id")
        .agg(latest_record.alias("last"))
        .select("id", "last.*")
    )


def line_counts(parsed_df: DataFrame, n_posts: int) -> DataFrame:
    """Count lines per `outcome`: accepted (`n_posts` lines), superseded, or a rejection reason."""
    status = F.col("status")
    line_count = F.col("count")
    accepted_counts = F.create_map(
        F.lit(ACCEPTED), F.lit(n_posts), F.lit("superseded"), line_count - n_posts
    )
    outcome_counts = F.when(status == ACCEPTED, accepted_counts).otherwise(
        F.create_map(status, line_count)
    )
    return (
        parsed_df.groupBy("status")
        .count()
        .select(F.explode(outcome_counts).alias("outcome", "n_lines"))
    )
