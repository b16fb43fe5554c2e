"""The current state of every post and every price bar.

Merges select versions by `fetched_at` rather than arrival order, so batches can be replayed or
arrive out of order. Writing a batch does not read earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.operators import versions
from moodtape.sources.batches import split_into_fetch_spans
from moodtape.stores.batch_table import BatchTable


class PostStore:
    """Stores one row per post, with its latest version and first fetch time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.POSTS_SCHEMA}, first_fetched_at timestamp"
        self.table = BatchTable(spark, path, schema, versions.merge_post_history)

    def absorb(self, posts: DataFrame, label: str = "") -> None:
        """Upsert posts, matching existing ones even if a fetch has corrected their timestamp."""
        merged = versions.merge_post_history(versions.as_post_history(posts))
        self.table.write(merged, self.table.last_batch() + 1, label)

    def read(self) -> DataFrame:
        """Return the stored posts."""
        return self.table.read()


class BarStore:
    """Stores one row per ticker and date, with the latest bar and the first published close."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.PRICE_BARS_SCHEMA}, first_close double, first_fetched_at timestamp"
        self.table = BatchTable(spark, path, schema, versions.merge_bar_history)

    def absorb(self, bars: DataFrame, label: str = "") -> None:
        """Upsert new and revised bars."""
        merged = versions.merge_bar_history(versions.as_bar_history(bars))
        self.table.write(merged, self.table.last_batch() + 1, label)

    def read(self) -> DataFrame:
        """Return the stored bars; `restated` flags a close that differs from the original one."""
        restated = ~F.col("close").eqNullSafe(F.col("first_close"))
        return (
            self.table.read().drop("first_fetched_at").withColumn("restated", restated)
        )


def load_in_batches(
    store: PostStore | BarStore, df: DataFrame, n_batches: int, compact: bool = False
) -> None:
    """Load a table in batches by `fetched_at` range. A restart skips ranges already loaded."""
    spans = split_into_fetch_spans(df, n_batches)
    labels = [span.label for span in spans]
    last_label = store.table.last_label()
    for span in spans[labels.index(last_label) + 1 if last_label in labels else 0 :]:
        store.absorb(span.of(df), span.label)
    if compact:
        store.table.rewrite()
