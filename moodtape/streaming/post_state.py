"""Convert fetched posts into deltas to sentiment totals, using state keyed by post."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import repartition_small_scan
from moodtape.functions.text import normalize_post_text
from moodtape.functions.valence import to_score_units
from moodtape.operators.routing import Router
from moodtape.operators.versions import earliest_fetch, latest_fetch
from moodtape.plans.shared import build_scorer
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs
from moodtape.streaming.steps import StagingFolder

TOTALS_SCHEMA = "n_posts bigint, units bigint"

_VERSION_SCHEMA = "id string, fetched_at timestamp, created_utc timestamp, units bigint, assets array<string>"


def add_up(changes: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `n_posts` and `units` by `keys` (default: all other columns), dropping all-zero totals."""
    grouped = changes.groupBy(*keys or changes.drop("n_posts", "units").columns)
    totals = grouped.agg(*[F.sum(name).alias(name) for name in ("n_posts", "units")])
    return totals.filter("n_posts != 0 OR units != 0")


class PostState:
    """Tracks the contribution of each post's latest or `earliest` fetch, in any arrival order.

    Only new rows are scored, and no text is kept in state. The assets and word tables must not
    change for the lifetime of an output directory; use a new directory after changing them.
    """

    _post_key = ("id",)

    def __init__(
        self, inputs: Inputs, outputs: Outputs, earliest: bool = False
    ) -> None:
        self._inputs = inputs
        self._scorer = build_scorer(inputs)
        self._versions = StagingFolder(outputs, "versions", _VERSION_SCHEMA)
        self._earliest = earliest

    @cached_property
    def _router(self) -> Router:
        return Router(self._inputs.table("assets"))

    def _scored(self, posts: DataFrame) -> DataFrame:
        return self._scorer.score_matches(self._router.match(posts))

    def _stream(self) -> DataFrame:
        return self._versions.stream()

    def add(self, posts: DataFrame) -> None:
        """Route and score a batch, then stage one version of each post for `changes`.

        Posts that match no asset are staged too, because they can still supersede other fetches.
        """
        scored = self._scored(repartition_small_scan(posts))
        units = F.when(F.col("asset").isNotNull(), to_score_units(F.col("sentiment")))
        versions = scored.groupBy("id", "fetched_at", "created_utc").agg(
            F.max(units).alias("units"), F.collect_set("asset").alias("assets")
        )
        deduplicate = earliest_fetch if self._earliest else latest_fetch
        self._versions.append(deduplicate(versions, *self._post_key))

    def changes(self) -> DataFrame:
        """Return a changelog stream of `asset`, `created_utc`, `n_posts`, `units` and `is_new`.

        Each row adds a post to an asset (`n_posts` = 1) or retracts it (-1). The score `units` are
        multiplied by the same sign, so totals can be maintained by summing. `is_new` marks posts
        seen for the first time.

        The state holds each post's versions with the timestamp of the batch they arrived in. Spark
        fixes that timestamp per batch, even across restarts, so it identifies the prior versions.
        """
        select_version = F.array_min if self._earliest else F.array_max
        timestamped = self._stream().withColumn("stamp", F.current_timestamp())
        version = F.struct("fetched_at", "created_utc", "units", "assets", "stamp")
        posts = timestamped.groupBy(*self._post_key).agg(
            F.collect_set(version).alias("versions")
        )
        prior_versions = F.filter("versions", lambda v: v["stamp"] != F.col("stamp"))
        compared = posts.withColumn("stamp", F.current_timestamp()).select(
            select_version("versions").alias("now"),
            select_version(prior_versions).alias("was"),
        )
        signed_versions = F.explode(
            F.create_map(F.lit(1), "now", F.lit(-1), "was")
        ).alias("sign", "version")
        changed = compared.filter("NOT now.fetched_at <=> was.fetched_at").select(
            "was", signed_versions
        )
        return changed.select(
            F.explode("version.assets").alias("asset"),
            "version.created_utc",
            F.col("sign").cast("long").alias("n_posts"),
            (F.col("sign") * F.col("version.units")).alias("units"),
            F.isnull("was").alias("is_new"),
        )


class MarketState(PostState):
    """A `PostState` that assigns every post to the single asset 'market'."""

    def _scored(self, posts: DataFrame) -> DataFrame:
        return self._scorer.score(posts, normalize_post_text()).withColumn(
            "asset", F.lit("market")
        )
