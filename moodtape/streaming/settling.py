"""Per-post state with a TTL, so that state size scales with throughput rather than stream age.

A post settles (becomes final) a fixed number of days after creation: later fetches are ignored, and
a watermark on creation time evicts it from the state store. Watermarks drop late rows silently, so
they are never relied on for filtering. Instead, each batch is filtered up front against the maximum
event time stored with the previous batch, and ignored rows are counted by reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import collect_aggregates
from moodtape.errors import StudyError
from moodtape.functions.dates import to_utc_midnight
from moodtape.sources.inputs import Inputs
from moodtape.sources.literals import create_literal_df
from moodtape.sources.outputs import Outputs
from moodtape.stores.batch_table import BatchTable
from moodtape.streaming.post_state import PostState
from moodtape.streaming.steps import StagingFolder

SETTLE_DAYS = 7

_DAY_SECONDS = 24 * 3600


def _sum_by_reason(counts: DataFrame) -> DataFrame:
    return counts.groupBy("reason").agg(F.sum("n_rows").alias("n_rows"))


class SettlingState(PostState):
    """Tracks the contribution of each post's latest fetch within `days` of its creation.

    Posts are keyed by id and creation time. The maximum event time is the latest creation time of
    any accepted row. The `ignored` table holds row counts by `reason`:

        early         fetched before the post was created, or missing a fetch time
        late          fetched more than `days` after the post was created
        out_of_order  created more than `days` before the maximum event time on arrival; this
                      can't happen when rows arrive in fetch order
    """

    _post_key = ("id", "created_utc")

    def __init__(
        self, inputs: Inputs, outputs: Outputs, days: int = SETTLE_DAYS
    ) -> None:
        if days < 1:
            raise StudyError("Posts take at least one day to settle.")
        super().__init__(inputs, outputs)
        self._days = days
        self._span = days * _DAY_SECONDS * 1_000_000
        self._ticks = StagingFolder(outputs, "clock", "micros bigint")
        self.ignored = BatchTable(
            outputs.spark,
            outputs.path("ignored"),
            "reason string, n_rows bigint",
            _sum_by_reason,
        )
        if (stored_days := self._progress()[0]) != days:
            raise StudyError(
                f"This stream settles posts after {stored_days} days. Start a new one."
            )

    def _progress(self) -> tuple[int, int | None]:
        """Return `days` and the maximum event time (microseconds) as of the last committed batch."""
        days, _, max_event_time = (
            self.ignored.last_label() or str(self._days)
        ).partition(" ")
        return int(days), int(max_event_time) if max_event_time else None

    def _settled_before(self) -> Column:
        return F.lit(self._progress()[1]).cast("long") - self._span

    def take_in(self, batch_id: int, posts: DataFrame) -> None:
        """Stage a batch's accepted rows, advance the maximum event time, and count ignored rows."""
        if batch_id <= self.ignored.last_batch():
            return
        event_time = F.unix_micros("created_utc")
        fetch_delay = F.unix_micros("fetched_at") - event_time
        reason = F.when(fetch_delay < 0, "early").when(fetch_delay > self._span, "late")
        reason = reason.when(event_time < self._settled_before(), "out_of_order").alias(
            "reason"
        )
        accepted = posts.filter(reason.isNull())
        previous_max = F.lit(self._progress()[1]).cast("long")
        self.add(accepted)
        max_event_time = collect_aggregates(
            accepted, clock=F.greatest(F.max(event_time), previous_max)
        )["clock"]
        if max_event_time is not None:
            self._ticks.append(
                create_literal_df(
                    posts.sparkSession, [(max_event_time,)], "micros bigint"
                )
            )
        ignored_counts = _sum_by_reason(
            posts.select(reason, F.lit(1).alias("n_rows")).dropna()
        )
        self.ignored.write(
            ignored_counts,
            batch_id,
            f"{self._days} {'' if max_event_time is None else max_event_time}",
        )

    def _stream(self) -> DataFrame:
        """Union the post versions with heartbeat rows that only advance the watermark.

        Spark uses the minimum of the two watermarks. Each heartbeat is written after its batch, so
        reading only some of a batch's files can't cause its remaining rows to be treated as late.
        """
        heartbeats = self._ticks.stream().select(
            F.timestamp_micros("micros").alias("created_utc")
        )
        versions, heartbeats = (
            df.withWatermark("created_utc", f"{self._days * _DAY_SECONDS + 1} seconds")
            for df in (super()._stream(), heartbeats)
        )
        return versions.unionByName(heartbeats, allowMissingColumns=True)

    def is_settled(self, day: Column) -> Column:
        """Return whether a UTC day is final, meaning that no future row can change it."""
        return (
            F.unix_micros(to_utc_midnight(F.date_add(day, 1))) <= self._settled_before()
        )
