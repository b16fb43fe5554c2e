"""Stateful streaming sessionization of closely spaced posts per asset.

Spark's session windows only emit a session after a watermark closes it. This module emits a session
as soon as it changes, and a later post may still extend it or merge it with another.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from moodtape.cluster import register_module_by_value

register_module_by_value(__name__)

GAP_MICROS = 30 * 60_000_000

_FIELDS = ("first_post", "last_post", "n_posts", "units")
# Timestamps are epoch microseconds here to avoid time zone conversion in pandas.
PARTIAL_SESSION_SCHEMA = "asset string, " + ", ".join(
    f"{name} bigint" for name in _FIELDS
)
SESSION_SCHEMA = "asset string, first_post timestamp, last_post timestamp, n_posts bigint, units bigint"


def aggregate_partial_sessions(mentions: DataFrame) -> DataFrame:
    """Pre-aggregate posts into 30-minute windows, each within one session, to reduce asset skew."""
    micros = F.unix_micros("created_utc")
    by_window = mentions.groupBy(
        "asset", (micros - F.pmod(micros, F.lit(GAP_MICROS))).alias("slot")
    )
    partial_sessions = by_window.agg(
        F.min(micros), F.max(micros), F.sum("n_posts"), F.sum("units")
    )
    return partial_sessions.drop("slot").toDF("asset", *_FIELDS)


def _merge_sessions(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new partial sessions into the asset's existing sessions (at most 48 per day)."""
    existing = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, len(_FIELDS)
    )
    intervals = np.vstack(
        [existing, *(frame[list(_FIELDS)].to_numpy(np.int64) for frame in frames)]
    )
    order = np.argsort(intervals[:, 0])
    first, last, n_posts, units = intervals[order].T
    starts = np.flatnonzero(
        np.r_[True, first[1:] - np.maximum.accumulate(last)[:-1] > GAP_MICROS]
    )
    sums = [np.add.reduceat(values, starts) for values in (n_posts, units)]
    sessions = np.column_stack(
        [first[starts], np.maximum.reduceat(last, starts), *sums]
    )
    state.update((sessions.tobytes(),))
    is_changed = np.maximum.reduceat(order, starts) >= len(existing)
    yield pd.DataFrame(sessions[is_changed], columns=_FIELDS).assign(asset=key[0])


def sessionize_stream(partial_sessions: DataFrame) -> DataFrame:
    """Merge a stream from `aggregate_partial_sessions`, emitting each new or updated session."""
    sessions = partial_sessions.groupBy("asset").applyInPandasWithState(
        _merge_sessions, PARTIAL_SESSION_SCHEMA, "runs binary", "update", "NoTimeout"
    )
    return sessions.withColumns(
        {name: F.timestamp_micros(name) for name in _FIELDS[:2]}
    )


def grown_runs(runs: DataFrame) -> DataFrame:
    """Filter `sessionize_stream` output to sessions that are not contained in a larger one."""
    window = Window.partitionBy("asset").orderBy("first_post", F.desc("n_posts"))
    max_prior_end = F.max("last_post").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_end = runs.withColumn("reached", max_prior_end)
    return with_prior_end.where("reached IS NULL OR first_post > reached").drop(
        "reached"
    )
